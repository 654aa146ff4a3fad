"""Exact medians and interpolated weighted quantiles of frequency tables.

Rows are ordered by value, then weight. A row's position is its cumulative weight minus half its
own weight. A quantile is the value linearly interpolated at a fraction of the total weight.
Non-positive weights are ignored, and equal weights give the ordinary median.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.operators.tally import with_running_totals, tally


def medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``weight``, ``median`` and ``weighted_median`` per group of weighted counts."""
    is_candidate = _is_near_quantile("n", 0.5, "1") | _is_near_quantile(
        "weight", 0.5, "max_weight"
    )
    candidates_df = with_running_totals(
        counts, keys, ["n", "weight"], keep=is_candidate
    )
    return candidates_df.groupBy(*keys).agg(
        F.max("n_total").alias("n"),
        F.max("weight_total").alias("weight"),
        _interpolate("n", 0.5, "1", "1").alias("median"),
        weighted_quantile(0.5).alias("weighted_median"),
    )


def weighted_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute a column for each named quantile (0 to 1) per group of a weighted frequency table."""
    is_candidate = reduce(
        or_, [_is_near_quantile("weight", q, "max_weight") for q in quantiles.values()]
    )
    candidates_df = with_running_totals(counts, keys, ["weight"], keep=is_candidate)
    return candidates_df.groupBy(*keys).agg(
        *[weighted_quantile(q).alias(name) for name, q in quantiles.items()]
    )


def strict_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute unweighted and weighted medians of raw rows, propagating nulls within each group."""
    medians_df = medians(tally(df, keys, value_col, weight_col), keys)
    null_flags = df.groupBy(*keys).agg(
        F.bool_or(F.isnull(value_col)).alias("lacks_value"),
        F.bool_or(F.isnull(value_col) | F.isnull(weight_col)).alias("lacks_either"),
    )
    return (
        medians_df.unionByName(null_flags, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.when(~F.bool_or("lacks_value"), F.max("median")).alias("median"),
            F.when(~F.bool_or("lacks_either"), F.max("weighted_median")).alias(
                "weighted_median"
            ),
        )
    )


def weighted_quantile(q: float) -> Column:
    """Return the aggregate for quantile ``q`` over counts with running totals of ``weight``."""
    return _interpolate("weight", q, "min_weight", "max_weight")


def _is_near_quantile(weight_col: str, q: float, max_weight: str) -> Column:
    """Check if a bucket may hold a row adjacent to quantile ``q``, i.e. within one row's weight."""
    return F.expr(
        f"{weight_col}_total * {q}D"
        f" BETWEEN {weight_col}_below - {max_weight} AND {weight_col}_below + {weight_col} + {max_weight}"
    )


def _interpolate(weight_col: str, q: float, min_weight: str, max_weight: str) -> Column:
    """Interpolate between the two values whose positions bracket the target quantile.

    Among tied rows, only the first (minimum weight) and the last (maximum weight) can be adjacent
    to another value. Their positions are expressed as offsets from the target.
    """
    start_offset = f"({weight_col}_below - {weight_col}_total * {q}D)"
    first_offset = f"{start_offset} + {min_weight} / 2"
    last_offset = f"{start_offset} + ({weight_col} - {max_weight} / 2)"
    lower = F.expr(f"double(max(if({first_offset} <= 0, value, null)))")
    upper = F.expr(f"double(min(if({last_offset} >= 0, value, null)))")
    lower_distance = F.expr(f"-max(if({first_offset} <= 0, {last_offset}, null))")
    upper_distance = F.expr(f"min(if({last_offset} >= 0, {first_offset}, null))")
    interpolated = lower + (upper - lower) * F.try_divide(
        lower_distance, lower_distance + upper_distance
    )
    return F.coalesce(F.when(lower < upper, interpolated), lower, upper)
