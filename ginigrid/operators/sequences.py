"""Row number, lag and lead within each key, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.operators.joins import lookup_join
from ginigrid.operators.slices import (
    join_bucket_offsets,
    exclusive_running_sum,
    with_equal_depth_buckets,
)
from ginigrid.workspace import materialize


def sort_with_positions(
    df: DataFrame, keys: Sequence[str], *order_cols: Column | str
) -> DataFrame:
    """Sort by ``keys`` and ``order_cols`` and add each row's 1-based ``position`` within its key.

    Only one sort is needed: rows are numbered per partition, then offset by preceding row counts.
    """
    run_key = F.struct(*keys, F.spark_partition_id().alias("task"))
    sorted_df = df.orderBy(*keys, *order_cols)
    numbered_df = materialize(
        sorted_df.withColumns(
            {"run": run_key, "position": F.monotonically_increasing_id()}
        )
    )
    run_stats = numbered_df.groupBy("run").agg(
        F.count("*").alias("n"), F.min("position").alias("first")
    )
    run_window = Window.partitionBy(*[f"run.{key}" for key in keys]).orderBy("run.task")
    offsets = run_stats.select(
        "run",
        (exclusive_running_sum("n", run_window) + 1 - F.col("first")).alias("shift"),
    )
    joined_df = lookup_join(numbered_df, offsets, ["run"])
    return joined_df.selectExpr(*df.columns, "position + shift AS position")


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    slice_size: int | None,
) -> DataFrame:
    """Add a 1-based ``position`` and the ``previous`` and ``following`` values of ``value_col``.

    ``order_col`` must be unique within a key and ``value_col`` must not be null. ``slice_size`` is
    the result of :func:`ginigrid.operators.slices.choose_bucket_size` for ``df`` or a superset. If
    it is set, buckets are sorted independently and boundary values come from adjacent buckets.
    """
    if slice_size is None:
        return _with_window_columns(df, keys, order_col, value_col)
    bucketed_df = with_equal_depth_buckets(df, keys, order_col, slice_size)
    bucket_window = Window.partitionBy(*keys).orderBy("slice")
    boundaries = (
        bucketed_df.groupBy(*keys, "slice")
        .agg(
            F.count("*").alias("n"),
            F.min_by(value_col, order_col).alias("first"),
            F.max_by(value_col, order_col).alias("last"),
        )
        .select(
            *keys,
            "slice",
            exclusive_running_sum("n", bucket_window).alias("n_before_slice"),
            F.lag("last").over(bucket_window).alias("before_slice"),
            F.lead("first").over(bucket_window).alias("after_slice"),
        )
    )
    return _with_window_columns(
        join_bucket_offsets(bucketed_df, boundaries, keys),
        ["slice", "group_key"],
        order_col,
        value_col,
    ).select(
        *df.columns,
        (F.col("position") + F.col("n_before_slice")).alias("position"),
        F.coalesce("previous", "before_slice").alias("previous"),
        F.coalesce("following", "after_slice").alias("following"),
    )


def _with_window_columns(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "previous": F.lag(value_col).over(window),
            "following": F.lead(value_col).over(window),
        }
    )
