"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in seeded order into a word stream, repeated once per
allowed epoch and split into blocks. Output blocks are allocated to sources by highest quotient, so
every shard gets a whole number of blocks from each source. A source fills its quotas from the start
of its stream. The implementation uses only the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from paceline.llm.columns import (
    pack_passthrough_columns,
    restore_passthrough_columns,
    unique_column_name,
    text_or_empty,
    split_words,
)
from paceline.llm.storage import materialize, materialize_summary

# Targets are computed in a single task, with one row per source.
MAX_SOURCES = 1_000_000

type Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixSettings:
    """Size and partitioning settings for a mix.

    The mix contains ``volume`` times the corpus word count, and uses no word more than
    ``max_epochs`` times. Each source is hashed into ``buckets`` separately sorted buckets, so that
    no task has to hold an entire source.
    """

    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 32
    shards: int = 16
    buckets: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_words, self.shards, self.buckets) < 1
        ):
            raise ValueError(
                "the volume must not be negative, and the counts must be positive"
            )


def plan_mix(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many words the mix samples from each document.

    ``weights`` maps each ``source`` to its weight; unlisted sources get 0. A sequence of weights is
    cycled over the sources in code point order. Null counts as a source and sorts last.

    Adds ``size`` (word count), ``source_size``, ``target`` (per source), ``taken`` (words sampled,
    including repeats) and ``draws`` (the ``epoch``, ``shard`` and ``words`` of each draw). Only a
    source's last draw can be a partial document. Texts with no words are never drawn. Duplicate
    rows are treated as separate documents. The result is deterministic given the rows and seed.
    """
    draw_key = xxhash64(lit(settings.seed), "doc_id", "text")
    cell_key = struct("source", pmod(draw_key, lit(settings.buckets)).alias("bucket"))
    sized_df = documents.withColumn(
        "size", F.size(split_words(text_or_empty())).cast("long")
    )
    cell_sizes_df = sized_df.groupBy(cell_key.alias("cell")).agg(
        F.sum("size").alias("size")
    )

    cell_col, order_col, allocation_col, start_col = (
        unique_column_name(sized_df, n) for n in ("_at", "_order", "_share", "_start")
    )
    allocations_df = _compute_cell_allocations(
        materialize_summary(cell_sizes_df, "mix-cells"), weights, settings
    ).toDF(cell_col, allocation_col)
    cell_window = Window.partitionBy(cell_col).orderBy(order_col, "doc_id", "size")
    with_offsets_df = (
        sized_df.withColumns({cell_col: cell_key, order_col: draw_key})
        .join(allocations_df, cell_col)
        .withColumn(
            start_col,
            col(allocation_col)["start"] + _exclusive_cumsum(col("size"), cell_window),
        )
    )
    return (
        with_offsets_df.withColumns(
            {
                "source_size": col(allocation_col)["source_size"],
                "target": col(allocation_col)["target"],
                "draws": _document_draws(
                    col(start_col), col("size"), col(allocation_col), settings
                ),
            }
        )
        .withColumn(
            "taken",
            aggregate("draws", lit(0).cast("long"), lambda acc, draw: acc + draw.words),
        )
        .drop(cell_col, order_col, allocation_col, start_col)
    )


def mix_documents(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each document, unchanged, once per draw planned by :func:`plan_mix`.

    Texts are never truncated: a source's partial draw is included only if it covers at least half
    of the document. Each partition is sorted by shard, then in seeded order.
    """
    plan_df = plan_mix(
        pack_passthrough_columns(documents, "doc_id", "source"), weights, settings
    )
    included_draws = F.filter("draws", lambda draw: 2 * draw["words"] >= col("size"))
    sampled_df = plan_df.select("row", "doc_id", "text", inline(included_draws))
    shuffle_key = xxhash64(lit(settings.seed), "epoch", "doc_id")
    return restore_passthrough_columns(
        sampled_df.repartition(shuffle_key).sortWithinPartitions("shard", shuffle_key),
        col("text"),
    )


def compute_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add a ``target`` word count to rows of ``rank``, ``source_size`` and ``weight``.

    Uses water-filling: each target is the source's weight times a common level, limited to its cap.
    Sources saturate in order of cap / weight. Treating any prefix of that order as capped gives a
    lower bound on the level, and the maximum of these bounds is the exact level.
    """
    weight = col("weight")
    cap = (col("source_size") * settings.max_epochs).cast("double")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "rank")
    word_budget = settings.volume * F.sum("source_size").over(global_window)
    uncapped_weight = F.sum(weight).over(global_window) - _exclusive_cumsum(
        weight, saturation_window
    )
    level = when(
        weight > 0,
        try_divide(
            word_budget - _exclusive_cumsum(cap, saturation_window), uncapped_weight
        ),
    )
    target = least(cap, weight * coalesce(F.max("level").over(global_window), lit(0.0)))
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def apportion(votes_df: DataFrame) -> DataFrame:
    """Allocate seats by highest quotient ``votes / (2 * seat - 1)``, breaking ties by lowest rank.

    ``votes_df`` has one row per ``house`` (an independent allocation) and ``rank`` (a party), with
    the party's ``votes`` and the seat total, ``house_size``. Returns ``house``, ``rank``, ``seats``.

    Rounding the proportional shares with one seat fewer per party gives a lower bound on each
    party's seats, and with one more per party, an upper bound. Only the quotients between the
    bounds are ranked, so the cost is independent of ``house_size``.
    """
    house_window = Window.partitionBy("house")
    vote_share = coalesce(
        try_divide("votes", F.sum("votes").over(house_window)), lit(0.0)
    )
    total_seats = col("house_size")
    num_parties = count("*").over(house_window)
    bounds_df = votes_df.withColumns(
        {
            "sure": floor(
                vote_share * greatest(total_seats - num_parties, lit(0)) + 0.5
            ),
            "possible": floor(vote_share * (total_seats + num_parties) + 0.5) + 1,
        }
    ).withColumn("open_seats", total_seats - F.sum("sure").over(house_window))
    candidates_df = bounds_df.withColumn(
        "seat", explode(sequence(col("sure") + 1, "possible"))
    )
    quotient = col("votes") / (2 * col("seat") - 1)
    quotient_rank = row_number().over(
        house_window.orderBy(quotient.desc(), "rank", "seat")
    )
    return (
        candidates_df.withColumn(
            "won", (quotient_rank <= col("open_seats")) & (col("votes") > 0)
        )
        .groupBy("house", "rank")
        .agg((F.max("sure") + count_if("won")).alias("seats"))
    )


def compute_shard_quotas(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``blocks`` and cumulative ``blocks_so_far`` for each ``shard`` and source ``rank``.

    For each k, the first k shards are apportioned together as one ``house``. The method is house
    monotone (adding seats never reduces an allocation), so consecutive differences give the quotas.
    """
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / settings.block_words
    )
    shard_targets_df = targets.select(
        "rank", "target", total_blocks.cast("long").alias("blocks")
    ).withColumn("house", explode(sequence(lit(0), lit(settings.shards - 1))))
    cumulative_blocks = call_function(
        "div", col("blocks") * (col("house") + 1), lit(settings.shards)
    )
    seats_df = apportion(
        shard_targets_df.withColumns(
            {"votes": col("target"), "house_size": cumulative_blocks}
        )
    )
    previous_seats = lag("seats", 1, 0).over(
        Window.partitionBy("rank").orderBy("house")
    )
    return seats_df.select(
        col("house").alias("shard"),
        "rank",
        (col("seats") - previous_seats).alias("blocks"),
        col("seats").alias("blocks_so_far"),
    )


def _compute_cell_allocations(
    cell_sizes_df: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Return each (source, bucket) cell's start offset and its source's size, target and shard ends."""
    source_sizes_df = cell_sizes_df.groupBy("cell.source").agg(
        F.sum("size").alias("source_size")
    )
    if source_sizes_df.count() > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    rank = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weighted_df = source_sizes_df.withColumn("rank", rank).withColumn(
        "weight", _source_weight(weights)
    )
    targets_df = materialize(
        compute_source_targets(weighted_df, settings), "mix-targets"
    )
    end_offsets = sort_array(collect_list(col("blocks_so_far") * settings.block_words))
    shard_ends_df = (
        compute_shard_quotas(targets_df, settings)
        .groupBy("rank")
        .agg(end_offsets.alias("shard_ends"))
    )
    source_window = Window.partitionBy("cell.source").orderBy("cell.bucket")
    return (
        cell_sizes_df.withColumn("start", _exclusive_cumsum(col("size"), source_window))
        .join(
            targets_df.join(shard_ends_df, "rank"),
            col("cell.source").eqNullSafe(col("source")),
        )
        .select("cell", struct("start", "source_size", "target", "shard_ends"))
    )


def _document_draws(
    start: Column, size: Column, allocation: Column, settings: MixSettings
) -> Column:
    def build_draw(epoch: Column) -> Column:
        offset = start + epoch * allocation["source_size"]
        shard = F.size(F.filter(allocation["shard_ends"], lambda end: end <= offset))
        num_words = least(size, element_at(allocation["shard_ends"], -1) - offset)
        return struct(
            epoch.alias("epoch"), shard.alias("shard"), num_words.alias("words")
        )

    epochs = sequence(lit(0), lit(settings.max_epochs - 1))
    return F.filter(transform(epochs, build_draw), lambda draw: draw["words"] > 0)


def _source_weight(weights: Weights) -> Column:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if not isinstance(weights, Mapping):
        return lit(values)[col("rank") % len(values)]
    is_source = array(*(col("source").eqNullSafe(name) for name in weights))
    return lit([0.0, *values])[array_position(is_source, True).cast("int")]


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
