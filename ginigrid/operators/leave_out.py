"""Exact weighted medians with each fold of the data left out in turn.

Replicating the data for each fold would multiply the work by the number of folds. Instead, bucket
totals locate the bucket containing each median, and only that bucket's rows are replicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.operators.quantiles import weighted_quantile
from ginigrid.operators.slices import (
    accumulate_in_buckets,
    join_bucket_offsets,
    log_bucket,
)

# Narrow buckets (about 0.4% of the value) keep the fraction of replicated rows small.
_BUCKETS_PER_LOG_UNIT = 256


def leave_one_out_medians(
    counts: DataFrame, keys: Sequence[str], fold_col: str, folds: Sequence[int]
) -> DataFrame:
    """Compute each group's ``weighted_median`` with each of ``folds`` excluded as ``left_out``.

    ``counts`` is a materialized weighted frequency table by ``keys`` and the integer ``fold_col``.
    Excluding an empty fold gives the median of the whole group. If excluding a fold leaves no
    data, no row is returned for it.
    """
    bucketed_df = counts.filter("weight > 0").withColumn(
        "slice", log_bucket("value", _BUCKETS_PER_LOG_UNIT)
    )
    replicated_df = join_bucket_offsets(
        bucketed_df, _find_median_buckets(bucketed_df, keys, fold_col, folds), keys
    )
    remaining_df = (
        replicated_df.filter(~F.col(fold_col).eqNullSafe(F.col("left_out")))
        .groupBy(
            "slice",
            "group_key",
            *keys,
            "left_out",
            "weight_below",
            "weight_total",
            "value",
        )
        .agg(
            F.sum("weight").alias("weight"),
            F.min("min_weight").alias("min_weight"),
            F.max("max_weight").alias("max_weight"),
        )
    )
    return (
        accumulate_in_buckets(remaining_df, ["group_key", "left_out"], ["weight"])
        .groupBy(*keys, "left_out")
        .agg(weighted_quantile(0.5).alias("weighted_median"))
    )


def _find_median_buckets(
    bucketed_df: DataFrame, keys: Sequence[str], fold_col: str, folds: Sequence[int]
) -> DataFrame:
    """Find the buckets near each median, with preceding and total weight excluding the fold."""
    window_spec = f"PARTITION BY {', '.join(f'`{key}`' for key in keys)} ORDER BY slice"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    full_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    weight_cols = {
        int(left_out): f"without_{index}" for index, left_out in enumerate(folds)
    }

    def build_array_sql(template: str) -> str:
        items = ", ".join(template.format(name) for name in weight_cols.values())
        return f"CAST(array({items}) AS array<double>)"

    bucket_totals = bucketed_df.groupBy(*keys, "slice").agg(
        F.max("max_weight").alias("max_weight"),
        *[
            F.expr(f"sum(if(`{fold_col}` <=> {left_out}, 0D, weight)) AS {name}")
            for left_out, name in weight_cols.items()
        ],
    )
    return (
        bucket_totals.selectExpr(
            *keys,
            "slice",
            f"max(max_weight) {full_window} AS reach",
            f"{build_array_sql('{}')} AS inside",
            f"{build_array_sql('sum({}) ' + running_window)} AS through",
            f"{build_array_sql('sum({}) ' + full_window)} AS total",
        )
        .select(
            "*",
            F.posexplode(F.lit(list(weight_cols)).cast("array<int>")).alias(
                "at", "left_out"
            ),
        )
        .filter(
            "inside[at] > 0 AND total[at] / 2"
            " BETWEEN through[at] - inside[at] - reach AND through[at] + reach"
        )
        .selectExpr(
            *keys,
            "slice",
            "left_out",
            "through[at] - inside[at] AS weight_below",
            "total[at] AS weight_total",
        )
    )
