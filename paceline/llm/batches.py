"""Helpers for processing text in Python workers as size-bounded Arrow batches and NumPy arrays."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from paceline.llm.columns import text_or_empty, expand_struct

BATCH_BYTES = 1 << 20


def valid_utf8_text() -> Column:
    """Return ``text`` in a form Python can decode: null as empty, and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(text_or_empty())


def broadcast_model(documents: DataFrame, model: object) -> Broadcast:
    """Broadcast a size-bounded model with its code, so executors don't need this package.

    Each worker deserialises the model once, so anything it caches is reused by later tasks.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return documents.sparkSession.sparkContext.broadcast(CloudpickleWrapper())


def with_memory_release[Batch](batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield a task's batches, releasing unused memory to the OS before and after iteration.

    Spark reuses workers across stages, and their allocators would otherwise retain peak memory.
    """
    _release_memory()
    yield from batches
    _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's heap, which NumPy and the tokenizers also use.
    pa.system_memory_pool().release_unused()


def map_texts[Model](
    documents: DataFrame,
    model: Model,
    batch_fn: Callable[[Model, pa.Array], dict[str, pa.Array]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns returned by ``batch_fn(model, texts)`` for each batch of texts.

    Only the text column is sent to Python. The model is shipped with :func:`broadcast_model`.
    """
    model_broadcast = broadcast_model(documents, model)

    @arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in with_memory_release(batches):
            for row_slice in slice_rows_by_bytes(texts, batch_bytes):
                yield pa.record_batch(
                    batch_fn(model_broadcast.value, texts[row_slice])
                ).to_struct_array()

    # Mark the UDF nondeterministic so a filter on a result column doesn't evaluate it twice.
    return expand_struct(
        documents, process_batches.asNondeterministic()(valid_utf8_text())
    )


def slice_rows_by_bytes(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``max_bytes`` by at most one text."""
    starts = flatten_bytes(texts)[1][:-1]
    split_indices = np.flatnonzero(np.diff(starts // max_bytes, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*split_indices, len(texts)]))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated Unicode code points and offsets, analogous to :func:`flatten_bytes`."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Decode code points and offsets into strings. The inverse of :func:`to_code_points`."""
    joined = code_points.tobytes().decode("utf-32-le")
    return [joined[start:end] for start, end in pairwise(offsets.tolist())]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`to_code_points`, but lowercased, space-padded and with non-letters as spaces."""
    code_points, offsets = to_code_points(
        [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    )
    lookup_table = np.arange(code_points.max(initial=0) + 1, dtype="<u4")
    lookup_table[~np.strings.isalpha(lookup_table.view("<U1"))] = ord(" ")
    return lookup_table.take(code_points), offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Return a list array of the slices of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
