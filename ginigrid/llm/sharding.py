"""Range-partition records into shards of nearly equal size using sampled split points.

The key space is split into many more ranges than shards, at the quantiles of a size-weighted
sample. Range sizes are then computed exactly, oversized ranges are resampled and split again, and
consecutive ranges are packed into shards. The sample therefore only determines range granularity,
while balancing uses exact sizes. Shards are divided among tasks only after they are assigned, so
cluster size does not affect row placement. Everything here uses DataFrame operations.
"""

import math
from collections.abc import Collection
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ginigrid.functions.intervals import count_at_most
from ginigrid.limits import shuffle_partitions
from ginigrid.llm.columns import (
    array_literal,
    hash_fraction,
    unique_column_names,
    text_or_empty,
)
from ginigrid.operators.slices import exclusive_running_sum
from ginigrid.workspace import collect_bounded, store

MAX_RANGES = 1 << 18
MAX_SHARDS = MAX_RANGES // 16
MAX_OVERFLOW = 0.05
_RANGES_PER_SHARD = 128
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 8
_MAX_RANGE_SKEW = 3
_LOWEST_LONG = -(1 << 63)
_HIGHEST_LONG = (1 << 63) - 1

SplitPoint = tuple[int, int]


def shard_documents(docs_df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Shard documents by an added ``size`` column: the text's UTF-8 length (0 if null) plus 1.

    The key is a seeded hash of the text, so documents are shuffled and identical texts are
    adjacent. They share a shard unless balancing requires splitting them, which is done by
    ``doc_id``.
    """
    sized_df = docs_df.withColumn(
        "size", F.octet_length(text_or_empty()).cast("long") + 1
    )
    key = F.xxhash64(F.lit(seed), text_or_empty())
    return assign_shards(sized_df, n_shards, F.col("size"), key, F.col("doc_id"))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    key: Column,
    tie_break: Column,
    max_overflow: float = MAX_OVERFLOW,
) -> DataFrame:
    """Range-partition by the integers ``key`` and ``tie_break``, adding ``shard`` and ``slot``.

    Shard ids increase with the key, and ``slot`` is a row's zero-based position in its shard in key
    order. With up to 2,048 shards, each is within 2.5% of the mean size plus its largest record. In
    addition, a boundary may shift by up to ``max_overflow`` of a shard to keep a key's rows
    together. A shard can span many tasks; each output partition holds consecutive slots of one
    shard. Shards and slots are independent of the session config and the partitioning of ``df``.

    All rows are preserved. Null keys sort first, and a size that is null or below 1 counts as 1.
    Rows that tie on both keys are treated as one record and get consecutive slots. With fewer
    records than shards, some shards are empty. Empty input returns an empty result.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be from 1 to {MAX_SHARDS}, not {n_shards}")
    sort_key_col, assignment_col, task_col = unique_column_names(
        df, "point", "stretch", "task"
    )
    keyed_df = df.withColumn(sort_key_col, _sort_key(key, tie_break))
    weight = F.sum(F.greatest(size.cast("long"), F.lit(1))).alias("size")
    keys_df = keyed_df.groupBy(F.col(sort_key_col).alias("point")).agg(
        weight, F.count("*").alias("n_rows")
    )
    keys_df = store(keys_df, "shard-keys")

    n_ranges = min(n_shards * _RANGES_PER_SHARD, MAX_RANGES)
    split_points, ranges_df = _compute_ranges(keys_df, n_ranges)
    ranges_df = _with_shards(ranges_df, n_shards, max_overflow)

    tasks_per_shard = math.ceil(shuffle_partitions(df.sparkSession) / n_shards)
    n_subranges = min(n_shards * tasks_per_shard * _RANGES_PER_TASK, MAX_RANGES)
    if n_subranges > n_ranges:
        split_points, ranges_df = _subdivide_ranges(
            keys_df, n_subranges, split_points, ranges_df
        )
    assignment = _task_assignment(F.col(sort_key_col), ranges_df, tasks_per_shard)

    position = (
        F.row_number().over(Window.partitionBy(task_col).orderBy(sort_key_col)) - 1
    )
    return (
        keyed_df.withColumn(assignment_col, assignment)
        .withColumn(task_col, F.col(assignment_col)["task"])
        .repartitionById(n_shards * tasks_per_shard, task_col)
        .withColumn("shard", F.expr(f"int({task_col} DIV {tasks_per_shard})"))
        .withColumn("slot", F.col(assignment_col)["first_slot"] + position)
        .drop(sort_key_col, assignment_col, task_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write sharded rows to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _sort_key(key: Column, tie_break: Column) -> Column:
    key, tie_break = (
        F.coalesce(c.cast("long"), F.lit(_LOWEST_LONG)) for c in (key, tie_break)
    )
    return F.struct(key.alias("key"), tie_break.alias("tie"))


def _compute_ranges(
    keys_df: DataFrame, n_ranges: int, initial_splits: Collection[SplitPoint] = ()
) -> tuple[list[SplitPoint], DataFrame]:
    """Extend ``initial_splits`` until no range is oversized; return the splits and range sizes."""
    target_size = (keys_df.agg(F.sum("size")).first()[0] or 1) / n_ranges
    # The first splits fall on key boundaries. Only oversized ranges are split within a key.
    split_points = {
        *initial_splits,
        *(
            (key, _LOWEST_LONG)
            for key, _ in _sample_split_points(keys_df, target_size, 0)
        ),
    }
    for seed in count(1):
        bucketed_df = keys_df.withColumn(
            "range_no", _range_id(F.col("point"), sorted(split_points))
        )
        range_stats_df = bucketed_df.groupBy("range_no").agg(
            F.sum("size").alias("size"),
            F.sum("n_rows").alias("n_rows"),
            F.max("size").alias("largest"),
            F.min("point").alias("first"),
        )
        ranges_df = store(range_stats_df, "shard-ranges")
        oversized_df = ranges_df.filter(
            F.col("size") - F.col("largest") > _MAX_RANGE_SKEW * target_size
        )
        if oversized_df.count() == 0:
            return sorted(split_points), ranges_df
        keys_to_split_df = bucketed_df.join(
            F.broadcast(oversized_df), "range_no", "left_semi"
        )
        for key, tie in _sample_split_points(keys_to_split_df, target_size, seed):
            # Isolate a split key in its own ranges so it can still be packed into a single shard.
            key_bounds = [
                (bound, _LOWEST_LONG) for bound in (key, min(key + 1, _HIGHEST_LONG))
            ]
            split_points.update([(key, tie), *key_bounds])


def _subdivide_ranges(
    keys_df: DataFrame,
    n_ranges: int,
    split_points: list[SplitPoint],
    ranges_df: DataFrame,
) -> tuple[list[SplitPoint], DataFrame]:
    """Split ranges further for more parallelism. Each subrange inherits its parent's ``shard``."""
    refined_splits, subranges_df = _compute_ranges(keys_df, n_ranges, split_points)
    parent_shards_df = ranges_df.selectExpr("range_no AS whole", "shard")
    with_parent_df = subranges_df.withColumn(
        "whole", _range_id(F.col("first"), split_points)
    )
    return refined_splits, with_parent_df.join(parent_shards_df, "whole")


def _sample_split_points(
    keys_df: DataFrame, target_size: float, seed: int
) -> list[SplitPoint]:
    """Sample split points roughly ``target_size`` apart in cumulative size.

    The sample is sorted in a single task, but has only a few rows per range.
    """
    stride = target_size / _SAMPLES_PER_RANGE
    sample_df = keys_df.filter(hash_fraction(seed, "point") * stride < F.col("size"))
    size_before = exclusive_running_sum(
        F.greatest("size", F.lit(stride)), Window.orderBy("point")
    )
    quantiles = sample_df.withColumn(
        "quantile", F.floor(size_before / target_size)
    ).groupBy("quantile")
    split_points_df = quantiles.agg(F.min("point").alias("point")).select("point.*")
    return [
        tuple(row)
        for row in collect_bounded(split_points_df, "splitters", 2 * MAX_RANGES)
    ]


def _range_id(sort_key: Column, split_points: list[SplitPoint]) -> Column:
    structs = [{"key": key, "tie": tie} for key, tie in split_points]
    return count_at_most(
        array_literal(structs, "struct<key: bigint, tie: bigint>"),
        len(structs),
        sort_key,
    )


def _with_shards(ranges_df: DataFrame, n_shards: int, max_overflow: float) -> DataFrame:
    """Assign each range a ``shard`` by its midpoint, or by its key's midpoint if the key fits."""
    range_window = Window.orderBy("range_no")
    key_window = Window.partitionBy("first.key")
    offsets_df = ranges_df.withColumns(_running_sizes(range_window)).withColumns(
        {
            "key_start": F.min("start").over(key_window),
            "key_size": F.sum("size").over(key_window),
        }
    )
    key_shard = _midpoint_bucket("key_start", "key_size", n_shards)
    relative_start, relative_end = (
        F.expr(f"double({bound}) * {n_shards} / total") - key_shard
        for bound in ("key_start", "key_start + key_size")
    )
    key_fits = (relative_start >= -max_overflow) & (relative_end <= 1 + max_overflow)
    range_shard = _midpoint_bucket("start", "size", n_shards)
    return offsets_df.withColumn(
        "shard", F.when(key_fits, key_shard).otherwise(range_shard)
    )


def _task_assignment(
    sort_key: Column, ranges_df: DataFrame, tasks_per_shard: int
) -> Column:
    """Return a struct of the ``task`` that handles ``sort_key`` and that task's ``first_slot``."""
    shard_window = Window.partitionBy("shard").orderBy("range_no")
    offsets_df = ranges_df.withColumns(
        _running_sizes(shard_window)
        | {"slot": exclusive_running_sum("n_rows", shard_window)}
    )
    task = F.col("shard") * tasks_per_shard + _midpoint_bucket(
        "start", "size", tasks_per_shard
    )
    task_starts_df = offsets_df.groupBy(task).agg(F.min("slot"), F.min("first"))
    task_starts = sorted(collect_bounded(task_starts_df, "tasks", 4 * MAX_RANGES))
    structs = [
        {"task": task_id, "first_slot": slot} for task_id, slot, _ in task_starts
    ]
    task_index = _range_id(sort_key, [first_key for *_, first_key in task_starts[1:]])
    return F.get(
        array_literal(structs, "struct<task: int, first_slot: bigint>"), task_index
    )


def _running_sizes(window: WindowSpec) -> dict[str, Column]:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = exclusive_running_sum("size", window).cast("decimal(20, 0)")
    return {"start": start, "total": F.sum("size").over(unbounded_window)}


def _midpoint_bucket(start_col: str, size_col: str, n_buckets: int) -> Column:
    """Return which of ``n_buckets`` equal-width buckets of ``total`` holds a range's midpoint."""
    return F.expr(f"int((2 * {start_col} + {size_col}) * {n_buckets} DIV (2 * total))")
