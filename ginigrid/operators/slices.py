"""Split ordered groups into range buckets (the ``slice`` column) that can be sorted in parallel.

A group's running total is the running total within a bucket, offset by the totals of the preceding
buckets. Bucket boundaries affect only how work is distributed, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ginigrid.limits import max_rows_per_window
from ginigrid.workspace import materialize


def choose_bucket_size(df: DataFrame, keys: Sequence[str]) -> int | None:
    """Return the number of rows per bucket, or None if every group can be sorted in one task.

    Runs a job to count the rows in each group. Using the square root of the largest count keeps
    both the bucket size and the number of buckets small.
    """
    largest_group = df.groupBy(*keys).count().orderBy(F.desc("count")).first()
    if largest_group is None or largest_group["count"] <= max_rows_per_window(
        df.sparkSession
    ):
        return None
    return math.isqrt(largest_group["count"])


def with_equal_depth_buckets(
    df: DataFrame, keys: Sequence[str], order_col: str, size: int
) -> DataFrame:
    """Add a ``slice`` bucket ID that increases with ``order_col``, with at most ``size`` rows each.

    This works for any distribution. The boundaries depend on sampling, so the result is
    materialized to keep them stable.
    """
    bucket_id = F.expr(f"monotonically_increasing_id() DIV {size}")
    return materialize(df.orderBy(*keys, order_col).withColumn("slice", bucket_id))


def log_bucket(value_col: str, per_log_unit: int) -> Column:
    """Return a monotonic log-scale bucket ID with a relative width of about ``1 / per_log_unit``.

    The boundaries require no scan of the data and suit skewed distributions such as income.
    """
    return F.expr(
        f"int(signum(`{value_col}`) * floor(log1p(abs(double(`{value_col}`))) * {per_log_unit}))"
    )


def join_bucket_offsets(
    bucketed: DataFrame, offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join rows to their bucket's offsets, adding the join keys as a ``group_key`` struct.

    The struct makes the join null-safe, and a window over ``group_key`` reuses the join's shuffle.
    """
    group_key = F.struct(*keys, "slice")
    right = offsets.withColumn("group_key", group_key).drop(*keys).hint("shuffle_hash")
    return bucketed.withColumn("group_key", group_key).join(
        right, ["slice", "group_key"]
    )


def accumulate_in_buckets(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add the exclusive running sum within each bucket, by ``value``, to each ``<col>_below``."""
    window = Window.partitionBy("slice", *keys).orderBy("value")
    return df.withColumns(
        {
            f"{name}_below": F.col(f"{name}_below")
            + exclusive_running_sum(name, window)
            for name in sum_cols
        }
    )


def exclusive_running_sum(column: Column | str, window: WindowSpec) -> Column:
    """Sum ``column`` over the preceding rows of an ordered window, giving 0 for the first row."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))
