"""Approximate statistics from mergeable sketches and histograms, at state and national level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.analysis.distribution import NATION, REPORTED_PERCENTILES
from ginigrid.analysis.observed import STATE_YEAR
from ginigrid.functions.intervals import percentile_band
from ginigrid.operators.gini import gini_from_partial_sums, merge_runs
from ginigrid.operators.reshape import union_by_name
from ginigrid.operators.sketches import (
    sketch_quantiles,
    build_quantile_sketch,
    with_approx_percent_rank,
)
from ginigrid.operators.slices import log_bucket
from ginigrid.sources.survey import (
    HOUSEHOLD_KEY,
    Vintages,
    format_state_code,
    filter_valid_weighted_incomes,
)

ALL_YEARS = 0

# Incomes in one histogram bucket differ by at most 0.4%, which bounds the Gini error at 0.001.
_CELLS_PER_LOG_UNIT = 256

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_income_quantiles(
    households: DataFrame,
    percents: Sequence[int] = REPORTED_PERCENTILES,
    error: float = 0.004,
) -> DataFrame:
    """Estimate weighted state and national income quantiles with rank error below ``error``."""
    points = filter_valid_weighted_incomes(households).selectExpr(
        *STATE_YEAR, "double(hhincome) AS value", "hhwt AS weight", "1L AS n"
    )
    sketches = _add_national_rows(build_quantile_sketch(points, STATE_YEAR, error / 2))
    return sketch_quantiles(sketches, STATE_YEAR, percents, error / 2).selectExpr(
        *STATE_YEAR, "pct", "n AS n_households", "value AS income"
    )


def with_approx_bands(households: DataFrame) -> DataFrame:
    """Add each household's approximate national ``pctile`` within its year, and its band."""
    ranked = with_approx_percent_rank(households, ["year"], "hhincome")
    return ranked.withColumn("bin_id", percentile_band(F.col("pctile")))


def build_household_sketches(vintages: Vintages) -> DataFrame:
    """Compute ``n_rows`` and a HyperLogLog ``sketch`` of household keys per year and state."""
    rows = union_by_name(list(vintages.values()))
    sketch = F.hll_sketch_agg(F.xxhash64(*HOUSEHOLD_KEY), _SKETCH_BITS)
    return (
        rows.groupBy("year", "statefip")
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        .select("year", format_state_code().alias("state"), "n_rows", "sketch")
    )


def estimate_household_counts(sketches: DataFrame) -> DataFrame:
    """Count rows and estimate distinct households by year and state, with subtotals and a total."""
    merged = sketches.cube(*STATE_YEAR).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_households"),
    )
    return merged.fillna({"year": ALL_YEARS, "state": NATION})


def build_income_histograms(households: DataFrame) -> DataFrame:
    """Aggregate ``n``, ``weight`` and total ``income`` per year, state and bucket (``cell``).

    Negative incomes are excluded. Buckets are log-spaced, so a histogram has at most 11,200 of them
    even for a heavy-tailed distribution.
    """
    return (
        households.filter("hhincome >= 0 AND hhwt > 0")
        .groupBy(*STATE_YEAR, log_bucket("hhincome", _CELLS_PER_LOG_UNIT).alias("cell"))
        .agg(
            F.count("*").alias("n"),
            F.sum("hhwt").alias("weight"),
            F.expr("sum(hhincome * hhwt) AS income"),
        )
    )


def compute_histogram_ginis(histograms: DataFrame) -> DataFrame:
    """Compute state and national Ginis from the output of :func:`build_income_histograms`.

    The results underestimate the exact Gini by at most 0.001.
    """
    buckets = (
        _add_national_rows(histograms)
        .groupBy(*STATE_YEAR, "cell")
        .agg(*[F.sum(name).alias(name) for name in ("n", "weight", "income")])
        .withColumn("gaps", F.lit(0.0))
    )
    return merge_runs(buckets, STATE_YEAR, ["cell"], {"n": F.sum}).select(
        *STATE_YEAR,
        F.col("n").alias("n_households"),
        gini_from_partial_sums().alias("gini")
    )


def _add_national_rows(by_state: DataFrame) -> DataFrame:
    return by_state.withColumn("state", F.explode(F.array("state", F.lit(NATION))))
