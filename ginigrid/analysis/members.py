"""Household records enriched with aggregates of their members.

Persons are deduplicated to the first row per household and ``pernum``. The household's own first
row is among those rows, so no person-to-household join is needed. Rows are shuffled and sorted
once, then aggregated over a household window. Grouping by person and again by household would
shuffle twice, at double the row width, with little reduction because most persons have a single
row. Only skewed households with too many rows for one task are deduplicated beforehand.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.analysis.housing import BURDEN_MULTIPLE
from ginigrid.limits import max_rows_per_window
from ginigrid.operators.joins import lookup_join
from ginigrid.sources import survey
from ginigrid.sources.survey import HOUSEHOLD_FIELDS, HOUSEHOLD_KEY, Vintages

ADULT_AGE, SENIOR_AGE = 18, 65
_HEAD, _EMPLOYED = 1, 1
_SAMPLES_PER_FULL_WINDOW = 100

_MEMBER_COUNT_AGGS = {
    "n_persons": "count(*)",
    "n_children": f"count_if(age < {ADULT_AGE})",
    "n_seniors": f"count_if(age >= {SENIOR_AGE})",
    "n_employed": f"count_if(empstat = {_EMPLOYED})",
}
_COMPOSITION_AGGS = {
    **_MEMBER_COUNT_AGGS,
    "head_age": f"max(if(pernum = {_HEAD}, age, null))",
    "head_educ": f"max(if(pernum = {_HEAD}, educ, null))",
}
_PERSON_WEIGHT_AGGS = {
    "n": "count_if(perwt > 0)",
    "weight": "sum(if(perwt > 0, perwt, 0D))",
    "min_weight": "min(if(perwt > 0, perwt, null))",
    "max_weight": "max(perwt)",
    "child_weight": f"sum(if(perwt > 0 AND age < {ADULT_AGE}, perwt, 0D))",
}
_COUNTY_CONTEXT_COLUMNS = (
    "gini_w",
    "iv_gini_w",
    "poverty_rate",
    "home_value",
    "med_rent_2br",
    "real_gdp",
    "rucc_2013",
)


def households_with_members(vintages: Vintages) -> DataFrame:
    """Return cleaned households with their composition and aggregates of positive person weights.

    A null age or employment status is excluded from the counts that depend on it. ``head_age`` and
    ``head_educ`` are null if the household has no head.
    """
    ordered_window = Window.partitionBy(*HOUSEHOLD_KEY).orderBy(
        "pernum", F.asc_nulls_last("row_no")
    )
    household_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_household_start = F.row_number().over(ordered_window) == 1
    is_person_start = is_household_start | ~F.lag("pernum").over(
        ordered_window
    ).eqNullSafe(F.col("pernum"))
    aggs = {name: F.min_by(name, "row_no") for name in HOUSEHOLD_FIELDS}
    aggs |= {
        name: F.expr(sql)
        for name, sql in (_COMPOSITION_AGGS | _PERSON_WEIGHT_AGGS).items()
    }
    summary_cols = [
        agg.over(household_window).alias(name) for name, agg in aggs.items()
    ]

    def aggregate_households(persons: DataFrame) -> DataFrame:
        return (
            _deduplicate_skewed_households(persons)
            .withColumns(
                {"opens_household": is_household_start, "opens_person": is_person_start}
            )
            .filter("opens_person")
            .select(*HOUSEHOLD_KEY, "opens_household", *summary_cols)
            .filter("opens_household")
            .drop("opens_household")
            .withColumns({name: F.col(name).cast("int") for name in _MEMBER_COUNT_AGGS})
        )

    cleaned = survey.clean_fields(
        survey.map_and_union_vintages(vintages, aggregate_households)
    )
    return cleaned.filter(survey.passes_income_screen())


def compute_equivalised_incomes(vintages: Vintages) -> DataFrame:
    """Return a frequency table of persons by ``value``: household income / sqrt(household size).

    All members share that value, so each household is one row with their aggregated weights.
    """
    households = households_with_members(vintages).filter(
        "hhincome IS NOT NULL AND n > 0"
    )
    value_expr = "hhincome / sqrt(n_persons) AS value"
    return households.selectExpr(
        "year", "state", "fips", value_expr, *_PERSON_WEIGHT_AGGS
    )


def build_study_dataset(vintages: Vintages, panel: DataFrame) -> DataFrame:
    """Return each household with its composition, cost burden and county panel columns, if any."""
    context = panel.selectExpr(
        "year", "fips", "true AS in_panel", *_COUNTY_CONTEXT_COLUMNS
    )
    return lookup_join(
        households_with_members(vintages), context, ["year", "fips"]
    ).selectExpr(
        *(name for name in survey.HOUSEHOLD_COLUMNS if name != "rooms"),
        *_COMPOSITION_AGGS,
        f"if(hhincome > 0, bigint(housing_cost) * {BURDEN_MULTIPLE} >= hhincome, null) AS burdened",
        "in_panel IS NOT NULL AS in_panel",
        *_COUNTY_CONTEXT_COLUMNS,
    )


def _deduplicate_skewed_households(persons: DataFrame) -> DataFrame:
    """Deduplicate persons in households too large for one task, without shuffling other rows.

    Skewed keys are detected by sampling, which affects only the query plan, not the final result.
    The join key is wrapped in a struct so that null keys match.
    """
    max_rows = max_rows_per_window(persons.sparkSession)
    fraction = min(_SAMPLES_PER_FULL_WINDOW / max_rows, 1.0)
    sample_counts = (
        persons.select(*HOUSEHOLD_KEY)
        .sample(fraction, seed=0)
        .groupBy(*HOUSEHOLD_KEY)
        .count()
    )
    join_key = F.struct(*HOUSEHOLD_KEY).alias("household")
    skewed_keys = sample_counts.filter(F.col("count") > max_rows * fraction).select(
        join_key, F.lit(True).alias("is_huge")
    )
    if skewed_keys.isEmpty():
        return persons
    flagged = lookup_join(persons.select("*", join_key), skewed_keys, ["household"])
    deduplicated = survey.distinct_persons(
        flagged.filter("is_huge").select(*persons.columns)
    )
    return (
        flagged.filter("is_huge IS NULL")
        .select(*persons.columns)
        .unionByName(deduplicated)
    )
