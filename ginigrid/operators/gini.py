"""Exact weighted Gini coefficients for groups of any size.

The Gini is the weighted sum of all pairwise differences, divided by total weight times total
income. Pairs are never enumerated. Each sorted run of values is reduced to three partial sums,
``weight``, ``income`` and ``gaps`` (its pairwise differences), and consecutive runs are merged
using two running sums.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.operators.slices import (
    log_bucket,
    choose_bucket_size,
    with_equal_depth_buckets,
)

# Bucket width is about 6% of the value, so a group of 64-bit values has at most 1,400 buckets.
_BUCKETS_PER_LOG_UNIT = 16

ExtraAggregates = Mapping[str, Callable[[str], Column]]


def weighted_gini(
    counts: DataFrame, keys: Sequence[str], carry: ExtraAggregates | None = None
) -> DataFrame:
    """Compute ``n``, ``weight``, ``income`` and ``gini`` per group of a weighted frequency table.

    ``carry`` maps additional columns to their aggregate functions, such as ``F.sum``. ``counts``
    may list a value more than once. No small-sample correction or clamping is applied. The Gini is
    null if total weight or income is zero.

    ``counts`` should be materialized, because bucket sizes are checked in a first pass. If skew
    makes a bucket too large for one task, equal-depth buckets are used instead.
    """
    carry = {"n": F.sum, **(carry or {})}
    bucketed_df = counts.selectExpr(
        "*", "value * weight AS income", "0D AS gaps"
    ).withColumn("slice", log_bucket("value", _BUCKETS_PER_LOG_UNIT))
    bucket_size = choose_bucket_size(bucketed_df, ["slice", *keys])
    if bucket_size is not None:
        bucketed_df = with_equal_depth_buckets(bucketed_df, keys, "value", bucket_size)
    bucket_totals = merge_runs(bucketed_df, ["slice", *keys], ["value"], carry)
    group_totals = merge_runs(bucket_totals, keys, ["slice"], carry)
    return group_totals.withColumn("gini", gini_from_partial_sums()).drop("gaps")


def merge_runs(
    runs: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: ExtraAggregates | None = None,
) -> DataFrame:
    """Merge the partial sums of each key's runs. ``order`` must sort runs by ascending value."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    weight, income = F.col("weight"), F.col("income")
    cross_run_diffs = income * F.sum(weight).over(running_window) - weight * F.sum(
        income
    ).over(running_window)
    agg_funcs = {"weight": F.sum, "income": F.sum, "gaps": F.sum, **(carry or {})}
    return (
        runs.withColumn("gaps", F.col("gaps") + cross_run_diffs)
        .groupBy(*keys)
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
    )


def gini_from_partial_sums() -> Column:
    """Return the Gini coefficient from partial sums merged over an entire group."""
    return F.expr("try_divide(gaps, weight * income)")
