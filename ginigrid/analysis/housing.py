"""Housing cost burden metrics from published county profiles and survey microdata.

A household is burdened if housing costs are at least 30% of its income, and severely burdened at
50% or more. Households whose burden is undetermined are excluded from the denominators.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.functions.arithmetic import percent, sum_where
from ginigrid.functions.intervals import income_bin
from ginigrid.operators.joins import lookup_join
from ginigrid.sources.survey import filter_valid_weighted_incomes

OWNS, RENTS = 1, 2

# Multipliers that convert a monthly cost to the annual income at the 30% and 50% thresholds.
# Integer comparison avoids rounding errors for households exactly on a threshold.
BURDEN_MULTIPLE, SEVERE_BURDEN_MULTIPLE = 40, 24

COVARIATES = (
    "total_population",
    "land_area",
    "pop_density",
    "pop_65_74",
    "pop_75_84",
    "pop_85_up",
    "black_pop",
    "hispanic_pop",
    "hh_inc",
    "gini3",
    "home_value",
    "poor_renter_units",
    "no_burden_info4",
    "pov_universe",
    "extreme_pov_pop",
    "pov_pop",
    "owner_units",
    "burdened_owners1",
    "burdened_owners2",
    "poor_burdened_renters",
    "renter_units",
    "burdened_renters",
)

# SQL expressions for the counts derived from the profile measures.
_DERIVED_COUNTS = {
    "owner_units": "owner_occupied_units - no_burden_info1 - no_burden_info2",
    "burdened_owners1": "owner_burden1 + owner_burden3",
    "burdened_owners2": "2 * owner_burden2",
    "severe_owners": "owner_burden2 + owner_burden4",
    "poor_burdened_renters": "renter_burden1",
    "renter_units": "renter_occupied_units - no_burden_info3 - no_burden_info4",
    "burdened_renters": (
        "renter_burden1 + renter_burden2 + renter_burden3 + renter_burden4 + renter_burden5"
    ),
}


def with_burden_counts(measures: DataFrame) -> DataFrame:
    """Add the burden counts and their denominators to county profile measures.

    ``burdened_owners2`` double-counts severely burdened owners with a mortgage and omits those
    without one. It is kept so that existing series stay comparable; ``severe_owners`` is correct.
    """
    return measures.withColumns(
        {name: F.expr(sql) for name, sql in _DERIVED_COUNTS.items()}
    )


def county_covariates(
    measures: DataFrame, fix_severe_burden: bool = False
) -> DataFrame:
    """Build the county covariate table.

    If ``fix_severe_burden`` is set, ``burdened_owners2`` is replaced with the correct count.
    """
    covariates = with_burden_counts(measures)
    if fix_severe_burden:
        covariates = covariates.withColumn("burdened_owners2", F.col("severe_owners"))
    return covariates.selectExpr("year", "fips", *COVARIATES)


def compute_severe_owner_burden_rates(measures: DataFrame) -> DataFrame:
    """Return the correct count and rate of severely burdened owners, plus the legacy count."""
    return with_burden_counts(measures).select(
        "year",
        "fips",
        "owner_units",
        "burdened_owners2",
        "severe_owners",
        percent("severe_owners", "owner_units").alias("pct_severe_owners"),
    )


def aggregate_burden_by_bin(households: DataFrame) -> DataFrame:
    """Aggregate weighted burden counts by year, state, tenure and income bin."""
    cost = F.col("housing_cost").cast("bigint")
    income = F.col("hhincome")
    weight = F.col("hhwt")
    is_determined = cost.isNotNull() & (income > 0)
    conditions = {
        "undetermined": ~is_determined,
        "units": is_determined,
        "burdened": is_determined & (cost * BURDEN_MULTIPLE >= income),
        "severely_burdened": is_determined & (cost * SEVERE_BURDEN_MULTIPLE >= income),
    }
    tenure = F.when(F.col("ownershp") == OWNS, "owner").otherwise("renter")
    return (
        filter_valid_weighted_incomes(households)
        .filter(F.col("ownershp").isin(OWNS, RENTS))
        .groupBy(
            "year", "state", tenure.alias("tenure"), income_bin(income).alias("bin_id")
        )
        .agg(
            *[sum_where(cond, weight).alias(name) for name, cond in conditions.items()]
        )
        .withColumn("pct_burdened", percent("burdened", "units"))
    )


def count_priced_out_renters(households: DataFrame, rents: DataFrame) -> DataFrame:
    """Count renters per county-year for whom the median two-bedroom rent exceeds 30% of income."""
    renters = filter_valid_weighted_incomes(households).filter(
        (F.col("ownershp") == RENTS) & F.isnotnull("fips")
    )
    is_priced_out = F.col("hhincome") < F.col("med_rent_2br") * BURDEN_MULTIPLE
    return (
        lookup_join(renters, rents, ["year", "fips"])
        .groupBy("year", "fips")
        .agg(
            F.sum("hhwt").alias("renters"),
            F.max("med_rent_2br").alias("med_rent_2br"),
            F.sum(F.col("hhwt") * is_priced_out.cast("int")).alias("priced_out"),
        )
        .withColumn("pct_priced_out", percent("priced_out", "renters"))
    )
