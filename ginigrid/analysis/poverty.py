"""Relative poverty and affordable housing shortage, computed from survey data only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.analysis.distribution import explode_geo_levels, compute_county_medians
from ginigrid.analysis.housing import BURDEN_MULTIPLE, RENTS
from ginigrid.analysis.members import compute_equivalised_incomes
from ginigrid.analysis.panel import PANEL_KEY
from ginigrid.functions.arithmetic import percent, ratio_to_positive, sum_where
from ginigrid.operators.joins import lookup_join
from ginigrid.operators.quantiles import weighted_quantiles
from ginigrid.operators.tally import merge_groups
from ginigrid.sources.survey import Vintages, filter_valid_weighted_incomes
from ginigrid.workspace import store

# Incomes cluster at round values, so some fall exactly on a threshold. The tolerance keeps
# floating-point error from changing their classification.
_TOLERANCE = 1e-6


def compute_poverty_rates(vintages: Vintages) -> DataFrame:
    """Compute person-level poverty rates per year at the county, state and national levels.

    ``poverty_line`` is half the year's national median equivalised income, and extreme poverty is
    income below half the line. ``poverty_gap`` is the mean shortfall as a percentage of the line.
    """
    persons = store(compute_equivalised_incomes(vintages), "persons")
    medians = weighted_quantiles(
        merge_groups(persons, ["year"]), ["year"], {"median": 0.5}
    )
    poverty_lines = medians.selectExpr("year", "median / 2 AS poverty_line")
    poverty_line = F.col("poverty_line")
    income = F.col("value")
    weight = F.col("weight")
    is_poor = poverty_line - income > _TOLERANCE
    aggs = {
        "n_persons": F.sum("n"),
        "everyone": F.sum(weight),
        "children": F.sum("child_weight"),
        "poor": sum_where(is_poor, weight),
        "extremely_poor": sum_where(poverty_line / 2 - income > _TOLERANCE, weight),
        "poor_children": sum_where(is_poor, F.col("child_weight")),
        "shortfall": sum_where(is_poor, weight * (poverty_line - income)),
    }
    county_totals = (
        lookup_join(persons, poverty_lines, ["year"])
        .groupBy("year", "poverty_line", "state", "fips")
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
    )
    by_area = explode_geo_levels(county_totals).groupBy(
        "year", "level", "area", "poverty_line"
    )
    return by_area.agg(*[F.sum(name).alias(name) for name in aggs]).select(
        "year",
        "level",
        "area",
        "n_persons",
        poverty_line,
        percent("poor", "everyone").alias("poverty_rate"),
        percent("extremely_poor", "everyone").alias("extreme_pov_rate"),
        percent("poor_children", "children").alias("child_poverty_rate"),
        ratio_to_positive(percent("shortfall", "everyone"), poverty_line).alias(
            "poverty_gap"
        ),
    )


def compute_rental_shortage(
    households: DataFrame, limit_pcts: Sequence[int] = (30, 50, 80)
) -> DataFrame:
    """Compare each county's low-income renters with its supply of affordable rental homes.

    Returns one row per county, year and income limit, where each limit is a percentage of the
    median income of all the county's households. A home is affordable if it costs at most 30% of
    the limit. ``shortage`` counts the low-income renters who do not live in an affordable home.
    """
    selected = households.select(
        *PANEL_KEY, "hhincome", "hhwt", "ownershp", "housing_cost"
    )
    county_households = store(
        filter_valid_weighted_incomes(selected).filter("fips IS NOT NULL"), "households"
    )
    renters = county_households.filter(
        (F.col("ownershp") == RENTS) & F.isnotnull("housing_cost")
    )

    def aggregate_for_limit(pct: int) -> Column:
        limit = F.col("w_median_inc") * pct / 100
        is_low_income = F.col("hhincome") <= limit + _TOLERANCE
        is_affordable = (
            F.col("housing_cost").cast("bigint") * BURDEN_MULTIPLE <= limit + _TOLERANCE
        )
        conditions = {
            "low_income_renters": is_low_income,
            "affordable_homes": is_affordable,
            "taken_by_richer": is_affordable & ~is_low_income,
            "shortage": is_low_income & ~is_affordable,
        }
        totals = [
            sum_where(cond, F.col("hhwt")).alias(name)
            for name, cond in conditions.items()
        ]
        return F.struct(
            F.lit(pct).alias("pct_of_median"), limit.alias("income_limit"), *totals
        )

    affordably_housed = F.col("low_income_renters") - F.col("shortage")
    return (
        lookup_join(
            renters, compute_county_medians(county_households), PANEL_KEY, "inner"
        )
        .groupBy(*PANEL_KEY, "w_median_inc")
        .agg(F.array(*map(aggregate_for_limit, limit_pcts)).alias("limits"))
        .select(*PANEL_KEY, F.inline("limits"))
        .withColumn(
            "available_per_100", percent(affordably_housed, "low_income_renters")
        )
    )
