"""Approximate quantiles and ranks using single-pass, bounded-size sketches."""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.operators.joins import lookup_join
from ginigrid.workspace import store

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_CHUNK = 1_000_000
_MERGE_FAN_OUT = 64
_SEARCH_STEPS = 10
_QUANTILE_ACCURACY = 5_000


def build_quantile_sketch(
    points: DataFrame, keys: Sequence[str], error: float
) -> DataFrame:
    """Build a weighted quantile sketch with about ``1 / error`` points per group and chunk.

    The input needs ``value``, a positive ``weight`` and ``n``. Adjacent points are merged into the
    highest one, which underestimates the cumulative weight at any value by less than ``error`` of
    the group total. No shuffle is required. The output has the same columns, so sketches can be
    unioned and compressed again, with additive error. Spark's built-in quantile sketches do not
    support weights.
    """
    input_df = points.select(*keys, "value", "weight", "n")
    return input_df.mapInPandas(
        partial(_compress_chunks, list(keys), error), input_df.schema
    )


def sketch_quantiles(
    sketch: DataFrame, keys: Sequence[str], percentiles: Sequence[int], error: float
) -> DataFrame:
    """Compute weighted quantiles from a sketch, returning ``n`` and ``value`` per group and ``pct``.

    ``value`` is the lowest value whose cumulative weight reaches pct% of the total. Each group's
    partial sketches are first merged in parallel, which adds another ``error`` to the error bound.
    """
    salted = sketch.withColumn("piece", F.spark_partition_id() % _MERGE_FAN_OUT)
    merged = build_quantile_sketch(salted.repartition(*keys, "piece"), keys, error)
    ordered_window = Window.partitionBy(*keys).orderBy("value")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("weight").over(ordered_window) / F.sum("weight").over(
        group_window
    )
    entries = [
        f"{int(pct)}, min(if(share >= {int(pct)} / 100, value, null))"
        for pct in percentiles
    ]
    return (
        merged.withColumn("share", cumulative_share)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), F.expr(f"map({', '.join(entries)}) AS found"))
        .select(*keys, "n", F.explode("found").alias("pct", "value"))
    )


def with_approx_percent_rank(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``pctile`` within 0.0013 of the exact percent rank, without sorting or shuffling rows.

    Each group is summarised by 1,023 approximate quantiles, and a binary search counts how many
    are strictly below each row's value. Ties therefore get equal ranks, and ranks are
    non-decreasing in the value. ``keys`` must not be null.
    """
    n_buckets = 2**_SEARCH_STEPS
    probabilities = F.expr(
        f"array({', '.join(f'{i / n_buckets}D' for i in range(1, n_buckets))})"
    )
    df = store(df, "ranked")
    quantiles = df.groupBy(*keys).agg(
        F.percentile_approx(value_col, probabilities, _QUANTILE_ACCURACY).alias("cuts"),
        F.count(value_col).alias("n_values"),
    )
    joined = lookup_join(df, quantiles, keys, width=n_buckets // 8)
    joined = joined.withColumn("cuts_below", F.when(F.isnotnull(value_col), 0))
    for step in (n_buckets >> depth for depth in range(1, _SEARCH_STEPS + 1)):
        increment = f"if(cuts[cuts_below + {step - 1}] < `{value_col}`, {step}, 0)"
        joined = joined.withColumn("cuts_below", F.expr(f"cuts_below + {increment}"))
    rows_below = f"ceil(cuts_below * n_values / {n_buckets})"
    rank = f"try_divide(if({rows_below} >= n_values, n_values - 1, {rows_below}), n_values - 1)"
    return joined.select(*df.columns, F.expr(rank).alias("pctile"))


def _compress_chunks(
    keys: list[str], error: float, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= _ROWS_PER_CHUNK:
            yield _compress_points(pd.concat(buffer, ignore_index=True), keys, error)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _compress_points(pd.concat(buffer, ignore_index=True), keys, error)


def _compress_points(
    points: pd.DataFrame, keys: list[str], error: float
) -> pd.DataFrame:
    """Merge each group's points by starting cumulative weight share, in ``error``-wide buckets."""
    group_ids = points.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
    order = np.lexsort((points["value"].to_numpy(), group_ids))
    group_ids = group_ids[order]
    weights = points["weight"].to_numpy()[order]
    shares = weights / np.bincount(group_ids, weights)[group_ids]
    bucket_ids = np.floor((np.cumsum(shares) - shares) / error)
    starts = np.flatnonzero(
        np.r_[True, (np.diff(bucket_ids) != 0) | (np.diff(group_ids) != 0)]
    )
    ends = np.r_[starts[1:], len(order)] - 1
    return points.iloc[order[ends]].assign(
        weight=np.add.reduceat(weights, starts),
        n=np.add.reduceat(points["n"].to_numpy()[order], starts),
    )
