"""Self-join documents on the Jaccard similarity of their word shingles, using an LSH forest.

1. Documents with identical shingle sets are deduplicated into a single *node*.
2. The forest is truncated at the shortest prefix a search may need. A node that shares no subtree
   with another node has no candidates.
3. The remaining nodes are partitioned into bounded-size *blocks*, co-locating nodes that share
   subtrees.
4. A *tile* is a pair of blocks that share a subtree, or a block paired with itself. Each tile builds
   sorted tries of its nodes, searches them bottom-up to the target recall, and verifies the
   candidates with exact Jaccard similarity.
5. Tiles emit link counts and a spanning forest instead of pairs. A connected components pass merges
   the results.

Each pair of nodes belongs to one tile, so links are counted once and group sizes are never capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from paceline.llm.batches import to_list_array, with_memory_release, slice_rows_by_bytes
from paceline.llm.columns import (
    document_key,
    deduplicate_by_key,
    unique_column_name,
    text_or_empty,
)
from paceline.llm.components import connected_components
from paceline.llm.lsh_forest import LSHForest, pairwise_intersection_sizes, shingle_sets
from paceline.llm.storage import materialize, materialize_summary


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Settings for linking documents whose Jaccard similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability at least ``target_recall``; recall is
    higher for more similar pairs. A block holds about ``block_nodes`` nodes or ``block_shingles``
    shingles, whichever is reached first. These two limits affect performance but not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.99999
    forest: LSHForest = LSHForest()
    block_nodes: int = 256
    block_shingles: int = 400_000


def similarity_join(
    documents: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each document.

    ``n_links`` counts the other documents that meet the similarity threshold. ``class_id`` is the
    minimum id in the document's connected component. Repeated rows count as duplicates of each
    other. A text shorter than one shingle links only to its duplicates, and a text with no words
    has no links.
    """
    sketches, classes = _compute_sketches_and_classes(documents, settings)
    return sketches.join(classes, "digest", "left").select(
        "key.doc_id",
        coalesce("keeper", "key")["doc_id"].alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep one row with the minimum id from each similarity class, preserving all columns."""
    key_col = unique_column_name(documents, "_key")
    sketches, classes = _compute_sketches_and_classes(documents, settings)
    duplicate_keys = (
        sketches.join(classes, "digest")
        .where("key != keeper")
        .select(col("key").alias(key_col))
    )
    deduplicated = deduplicate_by_key(
        documents.withColumn(key_col, document_key()), key_col
    )
    return deduplicated.join(duplicate_keys.distinct(), key_col, "left_anti").drop(
        key_col
    )


def _compute_sketches_and_classes(
    documents: DataFrame, settings: SimilarityJoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return document sketches and the similarity classes of linked digests.

    Sketches include ``key`` and ``digest``. Classes map ``digest`` to ``keeper`` and ``n_links``.
    """
    texts = documents.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    sketches = materialize(_compute_sketches(texts, settings), "sketches")
    first_sketch = F.min(struct("key", "size", "subtrees")).alias("first")
    nodes = materialize_summary(
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(count("*").alias("copies"), first_sketch)
        .select(
            monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
        ),
        "shingle-sets",
    )
    tile_members = (
        _assign_tiles(nodes, settings)
        .join(nodes.select("node", "key", "copies"), "node")
        .join(deduplicate_by_key(texts, "key"), "key")
        .select(explode("tiles").alias("tile"), "block", "node", "copies", "text")
    )
    links = materialize(
        tile_members.groupBy("tile").applyInArrow(
            lambda tile: _link_tile(tile, settings), "node long, root long, links long"
        ),
        "links",
    )

    roots = connected_components(links.where("root < node"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked_nodes = materialize_summary(
        nodes.join(roots, "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "digest",
            "key",
            coalesce("root", "node").alias("root"),
            n_links.alias("n_links"),
        )
        .where("n_links > 0"),
        "linked-sets",
    )
    canonical_keys = materialize_summary(
        linked_nodes.groupBy("root").agg(F.min("key").alias("keeper")), "keepers"
    )
    return sketches, linked_nodes.drop("key").join(canonical_keys, "root")


def _compute_sketches(texts: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    forest = settings.forest
    prefix_length = forest.shortest_prefix(settings.threshold, settings.target_recall)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_memory_release(batches):
            for row_slice in slice_rows_by_bytes(batch["text"]):
                sets = list(
                    shingle_sets(batch["text"][row_slice], settings.shingle_words)
                )
                subtrees = forest.subtrees(sets, prefix_length).ravel()
                yield pa.record_batch(
                    {
                        "digest": [
                            xxhash.xxh3_128_digest(shingles) for shingles in sets
                        ],
                        "size": [len(shingles) for shingles in sets],
                        "subtrees": to_list_array(
                            subtrees, np.arange(len(sets) + 1) * forest.trees
                        ),
                        "key": batch["key"][row_slice],
                    }
                )

    schema = StructType.fromDDL("digest binary, size long, subtrees array<long>")
    return texts.mapInArrow(sketch_batches, schema.add(texts.schema["key"]))


def _assign_tiles(nodes: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Return the ``block`` and ``tiles`` of each ``node`` that shares a subtree with another."""
    leaves = nodes.select("node", "size", explode("subtrees").alias("subtree"))
    subtree_stats = leaves.groupBy("subtree").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    leaders = materialize_summary(
        subtree_stats.where("n > 1").drop("n"), "subtree-leaders"
    )
    shared_leaves = materialize(leaves.join(leaders, "subtree"), "shared-leaves")

    subtree_blocks = materialize_summary(
        shared_leaves.join(_assign_blocks(shared_leaves, settings), "node")
        .groupBy("subtree", "block")
        .agg(sort_array(collect_list("node")).alias("nodes")),
        "subtree-blocks",
    )
    block = col("block")
    other_block = col("other")
    tile = array(least(block, other_block), greatest(block, other_block))
    return (
        subtree_blocks.join(
            subtree_blocks.select("subtree", block.alias("other")), "subtree"
        )
        .where((block != other_block) | (size("nodes") > 1))
        .groupBy(tile.alias("tile"), "block")
        .agg(array_distinct(flatten(collect_set("nodes"))).alias("nodes"))
        .select("tile", "block", explode("nodes").alias("node"))
        .groupBy("node")
        .agg(F.min("block").alias("block"), collect_list("tile").alias("tiles"))
    )


def _assign_blocks(
    shared_leaves: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Group nodes into blocks by the minimum node they share a subtree with, salting large groups."""
    load = greatest(F.max("size"), lit(settings.block_shingles // settings.block_nodes))
    node_leaders = shared_leaves.groupBy("node").agg(
        F.min("leader").alias("leader"), load.alias("load")
    )
    node_leaders = materialize_summary(node_leaders, "followers")
    num_blocks = ceil(F.sum("load") / settings.block_shingles).alias("parts")
    block_counts = materialize_summary(
        node_leaders.groupBy("leader").agg(num_blocks), "parts"
    )
    salt = pmod(xxhash64("node"), col("parts"))
    return node_leaders.join(block_counts, "leader").select(
        "node", xxhash64("leader", salt).alias("block")
    )


def _link_tile(tile: pa.Table, settings: SimilarityJoinSettings) -> pa.Table:
    """Return each linked node's document link count and the minimum node in its tile-local component."""
    node, block, copies = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    sets = list(shingle_sets(tile["text"].combine_chunks(), settings.shingle_words))
    sizes = np.array([len(shingles) for shingles in sets])
    join_side = node if block.min() == block.max() else block
    size_ratio = np.minimum.outer(sizes, sizes) / np.maximum.outer(sizes, sizes)
    eligible = (join_side[:, None] != join_side) & (size_ratio >= settings.threshold)

    adjacency = settings.forest.candidates(
        sets, eligible, settings.threshold, settings.target_recall
    )
    if len(candidates := np.flatnonzero(adjacency.any(axis=1))):
        intersections = pairwise_intersection_sizes([sets[i] for i in candidates])
        similarity = intersections / (
            np.add.outer(sizes[candidates], sizes[candidates]) - intersections
        )
        adjacency[np.ix_(candidates, candidates)] &= similarity >= settings.threshold

    root, prev_root = node, None
    while not np.array_equal(root, prev_root):
        root, prev_root = np.where(adjacency, root, root[:, None]).min(axis=1), root
    link_counts = adjacency @ copies
    return pa.table({"node": node, "root": root, "links": link_counts}).filter(
        link_counts > 0
    )
