"""Sequence packing: concatenate document tokens and split them into fixed-length sequences.

Token ids are stored as ``binary``, four little-endian bytes each, so Spark can slice them directly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from paceline.llm.batches import (
    broadcast_model,
    lengths_to_offsets,
    with_memory_release,
    slice_rows_by_bytes,
    valid_utf8_text,
)
from paceline.llm.storage import materialize
from paceline.llm.token_ids import ID_BYTES, TextEncoder

_BATCH_BYTES = 2 << 20


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate the documents' token ids, with ``end_id`` after each, and split into sequences.

    Returns one boundary record per document segment: ``doc_id``, ``start`` (token offset in the
    document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and
    ``ids``. Only the last sequence can be short. An empty text yields only ``end_id``, and
    duplicate rows are packed separately. The input's partition and row order is preserved.

    The first pass tokenises each document and stores its offset within its partition. Prefix sums
    over the partition totals convert these to global offsets, so no tokens are shuffled.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoded = materialize(
        _encode(documents, TextEncoder(tokenizer_path, end_id)), "token-ids"
    )
    total = col("total")
    partition_offsets = (
        encoded.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("total"))
        .select(
            "partition",
            (F.sum(total).over(Window.orderBy("partition")) - total).alias("base"),
        )
    )
    # Safe to broadcast: there is only one row per input partition.
    with_offsets = encoded.join(broadcast(partition_offsets), "partition")

    doc_start = col("base") + col("local_offset")
    doc_end = doc_start + col("doc_tokens")
    sequence_ids = sequence(
        *(
            call_function("div", pos, lit(sequence_length))
            for pos in (doc_start, doc_end - 1)
        )
    )
    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - segment_start
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate segments into rows of ``sequence_id``, ``n_tokens``, ``boundaries`` and ``ids``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    sorted_segments = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    pad_hex = lit(pad_id.to_bytes(ID_BYTES, "little").hex())
    ids = aggregate(
        "pieces", lit(b""), lambda acc, segment: concat(acc, segment["ids"])
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
        concat(ids, unhex(repeat(pad_hex, pad_length.cast("int")))).alias("ids"),
    )


def _encode(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    broadcast_encoder = broadcast_model(documents, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        next_offset = 0
        for batch in with_memory_release(batches):
            for rows in slice_rows_by_bytes(batch["text"], _BATCH_BYTES):
                ids = broadcast_encoder.value.encode(batch["text"][rows])
                offsets = next_offset + lengths_to_offsets(
                    pc.binary_length(ids).to_numpy() // ID_BYTES
                )
                next_offset = offsets[-1]
                columns = {
                    "ids": ids,
                    "doc_tokens": np.diff(offsets),
                    "local_offset": offsets[:-1],
                }
                yield pa.record_batch(columns | {"doc_id": batch["doc_id"][rows]})

    texts = documents.select("doc_id", valid_utf8_text().alias("text"))
    schema = StructType.fromDDL("ids binary, doc_tokens long, local_offset long")
    encoded = texts.mapInArrow(encode_partition, schema.add(texts.schema["doc_id"]))
    return encoded.withColumn("partition", spark_partition_id())
