"""Estimate how much of a change in inequality is due to household composition.

Each year's households are reweighted to the base-year distribution of household types (DiNardo,
Fortin and Lemieux, 1996). The composition effect is the observed Gini minus the reweighted Gini.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.analysis.distribution import NATION
from ginigrid.analysis.observed import STATE_YEAR, income_tally
from ginigrid.definitions import BASE_YEAR
from ginigrid.functions.arithmetic import sum_where
from ginigrid.operators.gini import weighted_gini
from ginigrid.operators.joins import lookup_join
from ginigrid.sources.survey import filter_valid_weighted_incomes
from ginigrid.workspace import materialize

# A household type combines one category per trait. Values are lower bounds of categories 2 and 3.
TYPE_TRAITS = {"head_age": (35, 65), "head_educ": (7, 10), "n_persons": (2, 3)}


def decompose_gini_changes(
    households: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Split state and national Gini changes since the base year into composition and remainder.

    ``households`` is the output of :func:`ginigrid.analysis.members.households_with_members`.
    ``gini_fixed_mix`` excludes household types missing from either year. ``base_coverage`` is the
    base-year weight share of the remaining types.
    """
    is_base_year = F.col("year") == base_year
    classified = filter_valid_weighted_incomes(households).withColumn(
        "type", _household_type()
    )
    incomes = income_tally(
        classified.filter(F.col("year") >= base_year), "state", "type"
    )
    incomes = incomes.withColumn("state", F.explode(F.array("state", F.lit(NATION))))

    def base_year_value(col_name: str, *partition_cols: str) -> Column:
        return F.max(F.when(is_base_year, F.col(col_name))).over(
            Window.partitionBy("state", *partition_cols)
        )

    totals = incomes.groupBy(*STATE_YEAR, "type").agg(F.sum("weight").alias("total"))
    totals = materialize(
        totals.withColumn("base_total", base_year_value("total", "type"))
    )
    # After reweighting, aggregate across types so the Gini sorts only one row per income value.
    incomes_with_totals = lookup_join(incomes, totals, [*STATE_YEAR, "type"])
    reweighted = incomes_with_totals.groupBy(*STATE_YEAR, "value").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(weight) AS own"),
        F.expr("sum(weight * (base_total / total)) AS rescaled"),
    )
    stack_expr = "stack(2, false, own, true, rescaled) AS (fixed, weight)"
    stacked = (
        materialize(reweighted)
        .selectExpr(*STATE_YEAR, "value", "n", stack_expr)
        .filter("weight IS NOT NULL")
    )
    ginis = (
        weighted_gini(stacked, [*STATE_YEAR, "fixed"])
        .groupBy(*STATE_YEAR)
        .agg(
            F.expr("max(if(fixed, null, gini)) AS gini"),
            F.expr("max(if(fixed, gini, null)) AS gini_fixed_mix"),
        )
    )
    covered_weight = sum_where(F.isnotnull("base_total"), F.col("base_total")).alias(
        "covered"
    )
    return (
        ginis.join(totals.groupBy(*STATE_YEAR).agg(covered_weight), STATE_YEAR)
        .withColumns(
            {
                "gini_base": base_year_value("gini"),
                "base_weight": base_year_value("covered"),
            }
        )
        .filter(~is_base_year & F.isnotnull("base_weight"))
        .selectExpr(
            *STATE_YEAR,
            "gini",
            "gini_base",
            "gini_fixed_mix",
            "covered / base_weight AS base_coverage",
            "gini - gini_fixed_mix AS composition",
            "gini_fixed_mix - gini_base AS remainder",
        )
    )


def _household_type() -> Column:
    """Encode the household type as one digit per trait: category 1 to 3, or 0 if null."""
    digit_exprs = [
        f"nvl(1 + int({trait} >= {mid_start}) + int({trait} >= {high_start}), 0) * {10**position}"
        for position, (trait, (mid_start, high_start)) in enumerate(TYPE_TRAITS.items())
    ]
    return F.expr(" + ".join(digit_exprs))
