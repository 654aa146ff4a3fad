"""Observed Gini, computed from published bin counts and survey median incomes.

Published tables give the number of households in a bin but not their incomes, and the microdata do
not identify every county. Each bin is therefore valued at its median for the state and year. The
suffixes ``_uw`` and ``_w`` denote unweighted and survey-weighted medians; every Gini is weighted by
the bin counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.bin_schemes import DEFAULT_BIN_SCHEME, BinScheme
from ginigrid.definitions import BIN_EDGES, N_BINS
from ginigrid.functions.binned import (
    GiniFunction,
    bin_income,
    bin_total,
    gini_of_bins,
    gini_of_points,
    cumulative_counts,
)
from ginigrid.functions.intervals import bin_label, income_bin
from ginigrid.operators.quantiles import medians
from ginigrid.operators.reshape import pivot_bins
from ginigrid.operators.tally import merge_groups, tally
from ginigrid.workspace import materialize_concurrently

STATE_YEAR = ["year", "state"]


def income_tally(households: DataFrame, *areas: str) -> DataFrame:
    """Build a survey-weighted income frequency table by year and ``areas``, persisted for reuse."""
    return tally(households, ["year", *areas], "hhincome", "hhwt")


def compute_bin_medians(
    incomes: DataFrame, area_col: str, scheme: BinScheme = DEFAULT_BIN_SCHEME
) -> DataFrame:
    """Compute the household count, ``weight`` and both medians per year, area and non-empty bin."""
    bin_id = income_bin(F.col("value"), scheme)
    binned = incomes.filter(F.isnotnull(area_col)).withColumn("bin_id", bin_id)
    return (
        medians(binned, ["year", area_col, "bin_id"])
        .withColumn("inc_group", bin_label(F.col("bin_id"), scheme))
        .withColumnsRenamed(
            {
                "n": "n_households",
                "median": "median_inc",
                "weighted_median": "w_median_inc",
            }
        )
    )


def compute_state_bin_values(
    incomes: DataFrame, scheme: BinScheme = DEFAULT_BIN_SCHEME
) -> DataFrame:
    """Compute bin medians per year and state as the arrays ``median_inc`` and ``w_median_inc``."""
    bin_medians = compute_bin_medians(incomes, "state", scheme)
    bin_values = pivot_bins(
        bin_medians, STATE_YEAR, ["median_inc", "w_median_inc"], n_bins=scheme.n_bins
    )
    return bin_values.drop("bin_ids")


def observed_gini_columns(gini: GiniFunction = gini_of_points) -> list[Column]:
    """Return ``gini_uw`` and ``gini_w`` columns for rows with ``counts`` and state bin values."""
    return [
        gini("median_inc", "counts").alias("gini_uw"),
        gini("w_median_inc", "counts").alias("gini_w"),
    ]


def join_state_bin_values(
    counties: DataFrame, incomes: DataFrame, scheme: BinScheme = DEFAULT_BIN_SCHEME
) -> DataFrame:
    """Left join state bin values to each county-year; null where the state has no survey rows."""
    return counties.join(compute_state_bin_values(incomes, scheme), STATE_YEAR, "left")


def compute_observed_ginis(
    counties: DataFrame, incomes: DataFrame, scheme: BinScheme = DEFAULT_BIN_SCHEME
) -> DataFrame:
    """Compute both observed Ginis per county and year.

    Counts must be binned by ``scheme``, and ``incomes`` is a frequency table by state. A Gini is
    null if any count or bin value is missing, even for a bin with no households.
    """
    joined = join_state_bin_values(counties, incomes, scheme)
    return joined.select("year", "fips", *observed_gini_columns())


def explode_bin_shares(areas: DataFrame) -> DataFrame:
    """Explode ``counts`` into one row per bin and add household shares.

    ``pct_hh`` is the share in the bin, ``cum_share`` at or below it, and ``pct_richer`` above it.
    """
    return (
        areas.drop("n_households")
        .withColumns(
            {"running": cumulative_counts("counts"), "households": bin_total("counts")}
        )
        .select("*", F.posexplode("counts").alias("at", "n_households"))
        .withColumns(
            {
                "bin_id": F.col("at") + 1,
                "pct_hh": F.expr("try_divide(n_households, households)"),
                "cum_share": F.expr("try_divide(running[at], households)"),
                "pct_richer": F.expr(
                    "try_divide(households - running[at], households)"
                ),
            }
        )
        .drop("at", "running", "households")
    )


def compute_bin_scores(areas: DataFrame, area_col: str) -> DataFrame:
    """Return the intermediate terms of the weighted Gini, with one row per area and bin.

    ``areas`` must have ``counts`` and ``w_median_inc``. Each bin's ``score`` is
    ``pct_inc * (pct_hh + 2 * pct_richer)``, and the Gini is ``1 - total_score``.
    """
    bin_cols = ("w_median_inc", "counts")
    totals = areas.withColumns(
        {"income": bin_income(*bin_cols), "total_score": 1 - gini_of_bins(*bin_cols)}
    )
    pct_inc = F.expr("try_divide(n_households * w_median_inc[bin_id - 1], income)")
    return (
        explode_bin_shares(totals)
        .withColumn("pct_inc", pct_inc)
        .selectExpr(
            "year",
            area_col,
            "bin_id",
            "n_households",
            "pct_hh",
            "pct_inc",
            "cum_share",
            "pct_richer",
            "pct_inc * (pct_hh + 2 * pct_richer) AS score",
            "total_score",
        )
    )


def compute_local_median_ginis(counties: DataFrame, incomes: DataFrame) -> DataFrame:
    """Compute ``gini_w`` and ``gini_local``, which uses county bin medians with a state fallback.

    ``incomes`` is a frequency table by state and fips. ``n_local_bins`` is the number of bins with
    a county-level median.
    """
    by_county, by_state = materialize_concurrently(
        incomes.sparkSession,
        lambda: pivot_bins(
            compute_bin_medians(incomes, "fips"), ["year", "fips"], ["w_median_inc"]
        ),
        lambda: compute_state_bin_values(merge_groups(incomes, STATE_YEAR)),
    )
    null_values = F.array_repeat(F.lit(None).cast("double"), N_BINS)
    county_values = F.coalesce("own", null_values)
    state_values = F.coalesce("w_median_inc", null_values)
    coalesced_values = F.zip_with(
        county_values, state_values, lambda county, state: F.coalesce(county, state)
    )
    return (
        counties.join(by_state, STATE_YEAR, "left")
        .join(
            by_county.withColumnRenamed("w_median_inc", "own"), ["year", "fips"], "left"
        )
        .withColumn("best", coalesced_values)
        .select(
            "year",
            "fips",
            gini_of_points("w_median_inc", "counts").alias("gini_w"),
            gini_of_points("best", "counts").alias("gini_local"),
            F.size(F.array_compact(county_values)).alias("n_local_bins"),
        )
    )


def fit_pareto_tails(incomes: DataFrame) -> DataFrame:
    """Estimate the top bin's Pareto exponent ``alpha`` per year and state by maximum likelihood."""
    lower_bound = BIN_EDGES[-1]
    log_excess = F.col("weight") * F.log(F.col("value") / lower_bound)
    return (
        incomes.filter(F.col("value") >= lower_bound)
        .groupBy(*STATE_YEAR)
        .agg(F.try_divide(F.sum("weight"), F.sum(log_excess)).alias("alpha"))
    )


def compute_pareto_adjusted_ginis(counties: DataFrame, incomes: DataFrame) -> DataFrame:
    """Compute the weighted Gini with the open-ended top bin valued at its Pareto mean.

    The median understates that bin's mean income. If ``alpha`` is 1 or less there is no finite
    mean, so ``top_income`` falls back to the median.
    """
    alpha = F.col("alpha")
    top_median = F.element_at("w_median_inc", N_BINS)
    top_income = F.when(alpha > 1, BIN_EDGES[-1] * alpha / (alpha - 1)).otherwise(
        top_median
    )
    adjusted_values = F.concat(
        F.slice("w_median_inc", 1, N_BINS - 1), F.array("top_income")
    )
    return (
        join_state_bin_values(counties, incomes)
        .join(fit_pareto_tails(incomes), STATE_YEAR, "left")
        .withColumn("top_income", top_income)
        .withColumn("values", adjusted_values)
        .withColumn("gini_pareto", gini_of_points("values", "counts"))
        .select("year", "fips", "alpha", "top_income", "gini_pareto")
    )
