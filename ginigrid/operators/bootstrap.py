"""Bootstrap standard errors of the weighted Gini, computing all replicates with a single sort.

A Poisson bootstrap samples each row a Poisson(1) number of times, independently of all other rows,
so no task needs to see a whole group (Hanley and MacGibbon, 2006). Draws are derived from a hash
of the row's identity columns and the seed, so they are independent of partitioning and
deterministic across task retries.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ginigrid.operators.gini import gini_from_partial_sums, merge_runs

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_COLUMNS = ("value", "draw_seed", "row_weight")
_PARTIAL_SUM_COLUMNS = ("weight", "income", "gaps")

# Sized so that a block's weights for all replicates fit in the CPU cache.
_ROWS_PER_BLOCK = 256

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def bootstrap_gini(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    identity: Sequence[str],
    replicates: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Compute ``n``, the full-sample ``gini`` and its bootstrap ``std_error`` for each group.

    ``identity`` names the columns that uniquely identify a row. Values and weights must not be
    null. Replicates with an undefined Gini are skipped. The range partitioning key includes the
    identity hash, so even a single hot value within a group is split across tasks as needed.
    """
    sort_cols = [*keys, "value", "draw_seed"]
    sorted_df = (
        df.select(
            *keys,
            F.col(value_col).cast("double").alias("value"),
            F.xxhash64(F.lit(seed), *identity).alias("draw_seed"),
            F.col(weight_col).cast("double").alias("row_weight"),
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sum_fields = [
        StructField(name, ArrayType(DoubleType())) for name in _PARTIAL_SUM_COLUMNS
    ]
    schema = StructType(
        [
            *sorted_df.drop("row_weight").schema,
            StructField("n", LongType()),
            *sum_fields,
        ]
    )
    partial_sums = (
        sorted_df.mapInPandas(
            partial(_compute_partial_sums, list(keys), replicates), schema
        )
        .select(
            *sort_cols,
            "n",
            F.posexplode(F.arrays_zip(*_PARTIAL_SUM_COLUMNS)).alias(
                "replicate", "sums"
            ),
        )
        .select(*sort_cols, "n", "replicate", "sums.*")
    )
    replicate_totals = merge_runs(
        partial_sums, [*keys, "replicate"], ["value", "draw_seed"], {"n": F.sum}
    )
    is_resampled = F.col("replicate") > 0
    gini = F.max(F.when(~is_resampled, gini_from_partial_sums()))
    std_error = F.stddev_samp(F.when(is_resampled, gini_from_partial_sums()))
    return replicate_totals.groupBy(*keys).agg(
        F.max("n").alias("n"),
        gini.alias("gini"),
        F.when(gini.isNotNull(), std_error).alias("std_error"),
    )


def _compute_partial_sums(
    keys: list[str], replicates: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield each group's first sort key and its sample and replicate sums for one partition."""
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    accumulators = {}
    for batch in batches:
        for group_key, group_pdf in batch.groupby(keys, sort=False, dropna=False):
            values, seeds, weights = (
                group_pdf[name].to_numpy() for name in _ROW_COLUMNS
            )
            initial = {
                **dict(zip(keys, group_key)),
                "value": values[0],
                "draw_seed": seeds[0],
                "n": 0,
            }
            acc = accumulators.setdefault(
                group_key, initial | dict.fromkeys(_PARTIAL_SUM_COLUMNS, 0.0)
            )
            for start in range(0, len(group_pdf), _ROWS_PER_BLOCK):
                block = slice(start, start + _ROWS_PER_BLOCK)
                draws = poisson_lookup.take(
                    _random_uint16(seeds[block], replicates + 1)
                )
                draws[:, 0] = 1
                _extend(acc, values[block], draws * weights[block, None])
    if accumulators:
        yield pd.DataFrame(accumulators.values())


def _random_uint16(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` uniform 16-bit integers for each seed."""
    increments = np.arange(1, math.ceil(count / 4) + 1, dtype=np.uint64) * np.uint64(
        _GAMMA
    )
    state = seeds.astype(np.uint64)[:, None] + increments
    state = (state ^ (state >> np.uint64(30))) * np.uint64(_MIX_1)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(_MIX_2)
    return (state ^ (state >> np.uint64(31))).view(np.uint16)[:, :count]


def _extend(acc: dict, values: np.ndarray, weights: np.ndarray) -> None:
    """Update the partial sums in ``acc`` with the next block of values in ascending order.

    ``weights`` has one column per replicate. The difference between two consecutive values
    contributes to the pairwise difference of every pair that spans them.
    """
    cum_weights = np.cumsum(weights, axis=0)
    weight = cum_weights[-1]
    weight_below = cum_weights[:-1]
    income = np.einsum("i,ij->j", values, weights)
    within_block_diffs = np.einsum(
        "i,ij,ij->j", np.diff(values), weight_below, weight - weight_below
    )
    acc["gaps"] += within_block_diffs + acc["weight"] * income - acc["income"] * weight
    acc["weight"] += weight
    acc["income"] += income
    acc["n"] += len(values)
