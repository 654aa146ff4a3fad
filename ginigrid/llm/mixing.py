"""Mix data sources to target weights using fixed-size token blocks.

Each source's documents are concatenated in a seeded order. The resulting token stream (``tape`` in
column names) is repeated for additional epochs and split into blocks. Sainte-Lague apportionment
determines the number of blocks per source and per shard, so every shard matches the overall mix.
Each shard reads its quota as one contiguous range of the stream, so the seed determines its content.

Blocks are counted but never materialized. A document's pieces are computed from its overlap with the
shard ranges, so the work per document is bounded by the number of shards and epochs, regardless of
its length. Planning runs in Spark, and the data collected to the driver does not grow with the
number of sources.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.functions.intervals import count_at_most
from ginigrid.limits import shuffle_partitions
from ginigrid.llm.apportionment import (
    compute_capped_shares,
    allocate_sainte_lague,
    with_votes,
)
from ginigrid.llm.columns import unique_column_names, text_or_empty
from ginigrid.operators.joins import lookup_join
from ginigrid.operators.sequences import sort_with_positions
from ginigrid.operators.slices import exclusive_running_sum
from ginigrid.workspace import materialize, store

# The block size is reduced until the average source has this many blocks, to limit rounding error.
_BLOCKS_PER_SOURCE = 1000
_PIECE_FIELDS = ("shard", "tape_offset", "first_token", "n_tokens")

Weights = Mapping[str | None, float] | Callable[[Column], Column]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a function
    that computes the weight from a struct of the source's ``name``, ``size`` and ``position``
    (1-based, in code point order with nulls last). For example,
    ``lambda source: source["size"] ** 0.3`` applies temperature sampling.

    The total token budget is ``budget`` times the corpus size. Each source is repeated at most
    ``max_epochs`` times, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 3
    n_shards: int = 16
    max_block_tokens: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.n_shards, self.max_block_tokens) < 1
        ):
            raise ValueError(
                "the budget must not be negative, and the counts must be at least 1"
            )
        explicit_weights = () if callable(self.weights) else self.weights.values()
        if not all(0 <= weight < math.inf for weight in explicit_weights):
            raise ValueError("weights must be finite and not negative")


def cyclic_weights(*weights: float) -> Weights:
    """Return a weight function that assigns ``weights`` to the sources in round-robin order."""
    weight_cycle = [float(weight) for weight in weights or (0,)]
    return lambda source: F.get(
        F.lit(weight_cycle), (source["position"] - 1) % len(weight_cycle)
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the token ranges sampled from each row (``doc_id``, ``source``, ``size`` in tokens).

    Adds the following columns:

    - ``source_size`` and ``target``: the total and target token counts of the row's source.
    - ``pieces``: the sampled ranges, each with its ``shard``, its ``tape_offset``, and its
      ``first_token`` and ``n_tokens`` within the document.
    - ``taken``: the total number of tokens in ``pieces``.

    Only the document in which a source's last block ends is partially sampled.

    All rows are counted and returned, including duplicates, and empty input gives empty output. A
    null source is treated as a separate source. A null or negative size is treated as 0, so nothing
    is sampled from that row. The result does not depend on partitioning.
    """
    bucket_col, shuffle_key_col, length_col, start_col, plan_col = unique_column_names(
        docs, "stretch", "draw", "length", "start", "plan"
    )
    # Bucket by the high bits of the shuffle key so that even the largest source spans all tasks.
    shift_bits = 64 - (8 * shuffle_partitions(docs.sparkSession)).bit_length()
    bucketed = (
        docs.withColumn(length_col, _length(F.col("size")))
        .withColumn(shuffle_key_col, _shuffle_key(config, length_col))
        .withColumn(
            bucket_col,
            F.struct(
                _source_column(),
                F.shiftright(shuffle_key_col, shift_bits).alias("number"),
            ),
        )
    )
    bucket_sizes = materialize(
        bucketed.groupBy(bucket_col).agg(F.sum(length_col)).toDF("stretch", "size")
    )
    source_sizes = bucket_sizes.groupBy("stretch.source").agg(
        F.sum("size").alias("size")
    )
    plans = plan_source_allocations(source_sizes, config).select(
        F.struct("*").alias("plan")
    )

    source_window = Window.partitionBy("stretch.source").orderBy("stretch.number")
    bucket_offsets = bucket_sizes.select(
        "stretch", exclusive_running_sum("size", source_window)
    )
    bucket_plans = bucket_offsets.join(plans, F.expr("stretch.source <=> plan.source"))
    offset_in_bucket = exclusive_running_sum(
        length_col, Window.partitionBy(bucket_col).orderBy(shuffle_key_col, "doc_id")
    )
    joined = bucketed.join(
        bucket_plans.toDF(bucket_col, start_col, plan_col).hint("shuffle_hash"),
        bucket_col,
    )
    output_columns = {
        "source_size": F.col(plan_col)["size"],
        "target": F.col(plan_col)["target"],
        "pieces": _split_into_pieces(
            F.col(start_col), F.col(length_col), F.col(plan_col), config
        ),
    }
    return (
        joined.withColumn(start_col, F.col(start_col) + offset_in_bucket)
        .withColumns(output_columns)
        .withColumn("taken", F.expr("aggregate(pieces.n_tokens, 0L, (a, b) -> a + b)"))
        .drop(bucket_col, shuffle_key_col, length_col, start_col, plan_col)
    )


def write_mixed_shards(mixed: DataFrame, output_path: str) -> None:
    """Write the result of :func:`mix_sources` to a new directory as Parquet, partitioned by ``shard``.

    Each output row contains the fields of one piece and the remaining columns of its document.
    Every shard contains its quota of each source, with the sources randomly interleaved.
    """
    (piece_col,) = unique_column_names(mixed, "piece")
    exploded = mixed.withColumn(piece_col, F.explode("pieces"))
    flattened = exploded.withColumns(
        {name: F.col(piece_col)[name] for name in _PIECE_FIELDS}
    ).drop(piece_col, "pieces")
    interleaved = flattened.orderBy("shard", F.xxhash64("source", "tape_offset"))
    interleaved.write.partitionBy("shard").parquet(output_path)


def mix_documents(docs: DataFrame, config: MixConfig, size: Column) -> DataFrame:
    """Return one row of ``docs`` per sampled copy, for consumers that need whole documents.

    Each source's partial copy is included if at least half of it is sampled. The mix is planned on
    ids and sizes only, which yields one cutoff in each source's seeded order. Each document's
    shuffle key is compared with that cutoff, so no text is shuffled as long as the cutoffs can be
    broadcast.

    A row with a null id is identified by a hash of its ``text``. Rows with the same id and ``size``
    get the same number of copies, and rows whose size is null or 0 are dropped. Empty input gives
    empty output.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))
    packed = docs.select(F.struct("*"), doc_key, _source_column(), _length(size))
    packed = packed.toDF("row", "doc_id", "source", "size").withColumn(
        "tape", F.struct("source")
    )
    mixed = mix_sources(store(packed.drop("row"), "sizes"), config).filter("size > 0")
    n_copies = F.expr("int((2 * taken + size) DIV (2 * size)) AS n_copies")
    cutoff = F.max(
        F.struct(n_copies, _shuffle_key(config, "size").alias("draw"))
    ).alias("cut")
    cutoffs = materialize(
        mixed.groupBy("tape").agg(cutoff, F.count("*").alias("n_rows"))
    )
    max_name_bytes = cutoffs.agg(F.max(F.octet_length("tape.source"))).first()[0] or 0
    with_cutoffs = lookup_join(
        packed, cutoffs, ["tape"], "inner", "n_rows", 1 + max_name_bytes // 50
    )
    repeat_count = F.col("cut.n_copies") - (
        _shuffle_key(config, "size") > F.col("cut.draw")
    ).cast("int")
    copies = F.array_repeat(F.lit(0), F.when(F.col("size") > 0, repeat_count))
    return with_cutoffs.select("row", F.explode(copies)).select("row.*")


def plan_source_allocations(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``target`` and ``shard_ends`` from one row per ``source`` with its ``size``.

    ``shard_ends`` holds the source's cumulative token count at the end of each shard. The counts
    are multiples of the block size, except for the last block of a source that reaches its cap.
    """
    ordered = sort_with_positions(source_sizes, [], F.asc_nulls_last("source"))
    weighted = with_votes(materialize(_with_weights(ordered, config.weights)))
    sources = weighted.withColumn("cap", config.max_epochs * F.col("size"))
    n_sources, corpus_size = sources.agg(F.count("*"), F.sum("size")).first()
    shares = compute_capped_shares(
        sources, Fraction(config.budget) * (corpus_size or 0)
    )
    ideal_block_tokens = (shares.capped_total + shares.open_total) // (
        _BLOCKS_PER_SOURCE * max(n_sources, 1)
    )
    block_tokens = min(max(ideal_block_tokens, 1), config.max_block_tokens)

    # Capped sources contribute all their blocks. The remainder is apportioned among the others.
    with_targets = sources.withColumns(
        {"target": shares.share, "is_capped": shares.is_capped}
    )
    uncapped_votes = with_targets.withColumn("votes", F.expr("if(is_capped, 0, votes)"))
    allocated_blocks = allocate_sainte_lague(
        uncapped_votes, [round(shares.open_total / block_tokens)]
    )[0]
    available_blocks = F.expr(f"(cap + {block_tokens - 1}) DIV {block_tokens}")
    source_blocks = F.least(
        F.when(~F.col("is_capped"), allocated_blocks), available_blocks
    )
    apportioned = materialize(uncapped_votes.withColumn("votes", source_blocks))

    # Allocations never shrink as the total grows, so consecutive differences are the shard quotas.
    n_blocks = apportioned.agg(F.sum("votes")).first()[0] or 0
    cumulative_totals = [
        n_blocks * (shard + 1) // config.n_shards for shard in range(config.n_shards)
    ]
    cumulative_blocks = allocate_sainte_lague(apportioned, cumulative_totals)
    shard_ends = F.transform(
        cumulative_blocks, lambda count: F.least(count * block_tokens, "cap")
    )
    return materialize(
        apportioned.select("source", "size", "target", shard_ends.alias("shard_ends"))
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        source = F.struct(F.col("source").alias("name"), "size", "position")
        return sources.withColumn("weight", weights(source))
    columns = [
        pa.array(list(weights), pa.string()),
        pa.array(weights.values(), pa.float64()),
    ]
    weights_df = sources.sparkSession.createDataFrame(
        pa.table(columns, names=["name", "weight"])
    )
    return sources.join(weights_df, F.expr("source <=> name"), "left").drop("name")


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _length(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(0))


def _shuffle_key(config: MixConfig, length_col: str) -> Column:
    """Return the seeded hash that orders the documents within a source."""
    return F.xxhash64(F.lit(config.seed), "doc_id", length_col)


def _split_into_pieces(
    start: Column, size: Column, plan: Column, config: MixConfig
) -> Column:
    """Intersect each epoch's copy of the document at offset ``start`` with the shard ranges."""
    shard_ends = plan["shard_ends"]

    def build_epoch_pieces(epoch: Column) -> Column:
        doc_start = epoch * plan["size"] + start
        doc_end = F.least(doc_start + size, F.element_at(shard_ends, -1))

        def build_piece(shard: Column) -> Column:
            piece_start = F.greatest(doc_start, F.get(shard_ends, shard - 1))
            fields = (
                shard,
                piece_start,
                piece_start - doc_start,
                F.least(doc_end, F.get(shard_ends, shard)) - piece_start,
            )
            return F.struct(
                *[value.alias(name) for value, name in zip(fields, _PIECE_FIELDS)]
            )

        shards = F.sequence(
            *[
                count_at_most(shard_ends, config.n_shards, offset)
                for offset in (doc_start, doc_end - 1)
            ]
        )
        pieces = F.filter(
            F.transform(shards, build_piece), lambda piece: piece["n_tokens"] > 0
        )
        return F.when(doc_start < doc_end, pieces).otherwise(F.array())

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.lit(config.max_epochs - 1)), build_epoch_pieces
        )
    )
