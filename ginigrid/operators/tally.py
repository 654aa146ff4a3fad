"""Frequency tables and running totals, used by all exact order statistics.

A frequency table (*tally*) has one row per group and distinct ``value``, with the row count ``n``
and the sum, minimum and maximum of the positive weights: ``weight``, ``min_weight`` and
``max_weight``. This is sufficient for medians, ranks, Lorenz curves and Ginis, and ties are
aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.operators.slices import (
    accumulate_in_buckets,
    join_bucket_offsets,
    choose_bucket_size,
    exclusive_running_sum,
    with_equal_depth_buckets,
)
from ginigrid.workspace import materialize


def count_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Build a lazy frequency table of non-null values, with only ``n`` if unweighted."""
    aggs = [F.count("*").alias("n")]
    if weight_col is not None:
        positive_weight = F.expr(
            f"if(`{weight_col}` > 0, double(`{weight_col}`), null)"
        )
        aggs += [
            F.coalesce(F.sum(positive_weight), F.lit(0.0)).alias("weight"),
            F.min(positive_weight).alias("min_weight"),
            F.max(positive_weight).alias("max_weight"),
        ]
    column = F.col(value_col)
    return (
        df.filter(column.isNotNull()).groupBy(*keys, column.alias("value")).agg(*aggs)
    )


def tally(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Materialize :func:`count_values` so multiple statistics share a single scan of ``df``."""
    return materialize(count_values(df, keys, value_col, weight_col))


def merge_groups(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up a weighted frequency table to coarser ``keys``, e.g. from state to national level.

    The result is materialized. ``min_weight`` and ``max_weight`` are optional, since only
    quantiles need them.
    """
    agg_funcs = {"n": F.sum, "weight": F.sum, "min_weight": F.min, "max_weight": F.max}
    aggs = [
        func(name).alias(name)
        for name, func in agg_funcs.items()
        if name in counts.columns
    ]
    return materialize(counts.groupBy(*keys, "value").agg(*aggs))


def with_running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Add ``<col>_below``, the sum over a group's lower values, and the group's ``<col>_total``.

    ``counts`` is read more than once, so pass a materialized :func:`tally`. Group sizes are checked
    first. If any group is too large for one task, the groups are split into range buckets (see
    :mod:`ginigrid.operators.slices`).

    ``keep`` is a predicate that prunes unneeded buckets before they are sorted. It can reference a
    bucket's ``<col>``, ``<col>_below`` and ``<col>_total``, as well as ``max_weight``, the largest
    single-row weight in the group.
    """
    bucket_size = choose_bucket_size(counts, keys)
    if bucket_size is None:
        return _with_window_totals(counts, keys, "value", sum_cols)

    bucketed = with_equal_depth_buckets(counts, keys, "value", bucket_size)
    max_weight = F.expr(
        "coalesce(max(max_weight), 0D)" if "max_weight" in counts.columns else "1D"
    )
    bucket_totals = bucketed.groupBy(*keys, "slice").agg(
        max_weight.alias("max_weight"), *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = _with_window_totals(bucket_totals, keys, "slice", sum_cols)
    if keep is not None:
        group_max_weight = F.max("max_weight").over(Window.partitionBy(*keys))
        offsets = offsets.withColumn("max_weight", group_max_weight).filter(keep)
    joined = join_bucket_offsets(bucketed, offsets.drop("max_weight", *sum_cols), keys)
    return accumulate_in_buckets(joined, ["group_key"], sum_cols).drop(
        "slice", "group_key"
    )


def _with_window_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(order_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {
        f"{name}_below": exclusive_running_sum(name, ordered_window)
        for name in sum_cols
    }
    return df.withColumns(
        running_sums
        | {f"{name}_total": F.sum(name).over(group_window) for name in sum_cols}
    )
