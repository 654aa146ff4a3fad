"""Standard errors and confidence intervals for the Gini estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.analysis.observed import STATE_YEAR, income_tally, join_state_bin_values
from ginigrid.definitions import N_BINS
from ginigrid.functions.binned import (
    array_product,
    array_sum,
    gini_of_points,
    pool_counts,
)
from ginigrid.functions.intervals import income_bin
from ginigrid.operators.bootstrap import bootstrap_gini
from ginigrid.operators.leave_out import leave_one_out_medians
from ginigrid.operators.reshape import pivot_bins
from ginigrid.sources.survey import HOUSEHOLD_KEY, filter_valid_weighted_incomes

# Z-scores for two-sided confidence intervals. Published margins of error are at the 90% level.
Z_90, Z_95 = 1.645, 1.96

_NO_GROUP = -1


def with_confidence_interval(estimates: DataFrame, estimate_col: str) -> DataFrame:
    """Add the 95% bounds ``ci_low`` and ``ci_high`` for ``estimate_col``, using ``std_error``."""
    estimate = F.col(estimate_col)
    margin = Z_95 * F.col("std_error")
    return estimates.withColumns(
        {"ci_low": estimate - margin, "ci_high": estimate + margin}
    )


def compute_jackknife_errors(
    counties: DataFrame, households: DataFrame, n_groups: int = 20
) -> DataFrame:
    """Compute the standard error in each county's ``gini_w`` due to estimating state bin medians.

    Households are assigned to ``n_groups`` groups by serial number, and the Gini is recomputed with
    each group left out in turn. ``std_error`` is null if any of those replicates is missing.
    """
    with_groups = filter_valid_weighted_incomes(households).withColumn(
        "part", F.pmod("serial", n_groups).cast("int")
    )
    incomes = income_tally(with_groups, "state", "part").withColumn(
        "bin_id", income_bin(F.col("value"))
    )
    group_ids = [_NO_GROUP, *range(n_groups)]
    bin_medians = leave_one_out_medians(
        incomes, [*STATE_YEAR, "bin_id"], "part", group_ids
    )
    bin_values = pivot_bins(bin_medians, [*STATE_YEAR, "left_out"], ["weighted_median"])

    gini = F.col("gini")
    is_full_sample = F.col("left_out") == _NO_GROUP
    squared_deviations = F.transform(
        "replicates", lambda replicate: (replicate - F.col("gini_w")) ** 2
    )
    std_error = F.sqrt(array_sum(squared_deviations) * (n_groups - 1) / n_groups)
    return (
        counties.join(bin_values, STATE_YEAR, "left")
        .withColumn("gini", gini_of_points("weighted_median", "counts"))
        .groupBy("year", "fips")
        .agg(
            F.max(F.when(is_full_sample, gini)).alias("gini_w"),
            F.collect_list(F.when(~is_full_sample, gini)).alias("replicates"),
        )
        .withColumn("n_replicates", F.size("replicates"))
        .withColumn("std_error", F.when(F.col("n_replicates") == n_groups, std_error))
        .drop("replicates")
    )


def propagate_count_errors(county_bins: DataFrame, incomes: DataFrame) -> DataFrame:
    """Propagate the margins of error of the published counts to each county's ``gini_w``.

    ``county_bins`` is the output of :func:`ginigrid.sources.county_bins.union_bin_layouts`. By the
    delta method, each count contributes its variance times the squared partial derivative of the
    Gini with respect to that count. Counts are assumed independent, and any unparseable margin
    makes ``std_error`` null.
    """
    variances = F.transform(
        F.slice("margins", 2, N_BINS), lambda margin: (margin / Z_90) ** 2
    )
    counties = (
        county_bins.withColumns(
            {"counts": F.slice("cells", 2, N_BINS), "variances": variances}
        )
        .groupBy("year", "fips", "state")
        .agg(*[pool_counts(name).alias(name) for name in ("counts", "variances")])
    )
    county_ginis = join_state_bin_values(counties, incomes).withColumns(
        {
            "gini_w": gini_of_points("w_median_inc", "counts"),
            "households": array_sum("counts"),
            "income": array_sum(array_product("w_median_inc", "counts")),
        }
    )

    def variance_contribution(value: Column, variance: Column) -> Column:
        abs_diff_sum = array_sum(
            F.zip_with("w_median_inc", "counts", lambda x, w: w * F.abs(x - value))
        )
        households = F.col("households")
        income = F.col("income")
        derivative_numerator = abs_diff_sum - F.col("gini_w") * (
            income + households * value
        )
        return variance * F.try_divide(derivative_numerator, households * income) ** 2

    std_error = F.sqrt(
        array_sum(F.zip_with("w_median_inc", "variances", variance_contribution))
    )
    estimates = county_ginis.select(
        "year", "fips", "gini_w", std_error.alias("std_error")
    )
    return with_confidence_interval(estimates, "gini_w")


def compute_bootstrap_intervals(
    households: DataFrame, n_replicates: int = 200, seed: int = 0
) -> DataFrame:
    """Compute the weighted Gini, its bootstrap ``std_error`` and a 95% interval per state-year."""
    estimates = bootstrap_gini(
        filter_valid_weighted_incomes(households),
        STATE_YEAR,
        "hhincome",
        "hhwt",
        identity=["source", *HOUSEHOLD_KEY],
        replicates=n_replicates,
        seed=seed,
    )
    return with_confidence_interval(
        estimates.withColumnRenamed("n", "n_households"), "gini"
    )
