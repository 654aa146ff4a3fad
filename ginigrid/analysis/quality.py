"""Data quality checks for source data, and diagnostics for missing results."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.analysis.observed import join_state_bin_values
from ginigrid.analysis.panel import PANEL_KEY
from ginigrid.definitions import INCOME_NOT_APPLICABLE, N_BINS
from ginigrid.functions.binned import array_sum, gini_of_points
from ginigrid.operators.joins import lookup_join
from ginigrid.operators.reshape import union_by_name, union_with_source
from ginigrid.sources import survey
from ginigrid.sources.survey import HOUSEHOLD_KEY, Vintages
from ginigrid.sources.tracts import LABEL_ROW_YEAR, has_valid_key
from ginigrid.workspace import collect_bounded, materialize

OK = "ok"

# Maximum difference between a published total and the sum of its bins, to allow for rounding.
TOTAL_TOLERANCE = 0.5


def profile_survey(vintages: Vintages) -> DataFrame:
    """Count rows, persons, households, and households with each defect, per vintage and year."""
    defects = {
        "n_income_null": F.isnull("hhincome"),
        "n_income_code": F.col("hhincome") == INCOME_NOT_APPLICABLE,
        "n_income_negative": F.col("hhincome") < 0,
        "n_no_weight": F.col("hhwt") <= 0,
        "n_no_county": survey.is_county_missing(),
    }
    # A household's first row survives person deduplication, so one grouping-sets aggregation
    # yields both the yearly person counts and one row per household.
    persons = survey.map_and_union_vintages(
        vintages, survey.distinct_persons
    ).withColumns(defects)
    year_keys = ["source", "own_year"]
    household_keys = ["source", *HOUSEHOLD_KEY]
    is_household = F.grouping("own_year") == 1
    aggregated = (
        persons.withColumn("own_year", F.col("year"))
        .groupingSets([year_keys, household_keys], *household_keys, "own_year")
        .agg(
            F.min_by("year", "row_no").alias("year"),
            F.when(~is_household, F.count("*")).alias("n_persons"),
            is_household.alias("n_households"),
            *[
                (is_household & F.min_by(name, "row_no")).alias(name)
                for name in defects
            ],
        )
    )
    raw_rows = union_with_source(vintages, "source").selectExpr(
        "source", "year", "true AS is_row"
    )
    return (
        union_by_name([raw_rows, aggregated])
        .groupBy("source", "year")
        .agg(
            F.count_if("is_row").alias("n_rows"),
            F.coalesce(F.sum("n_persons"), F.lit(0)).alias("n_persons"),
            *[F.count_if(name).alias(name) for name in ("n_households", *defects)],
        )
    )


def find_conflicting_households(vintages: Vintages) -> DataFrame:
    """Find households with conflicting incomes, weights or locations. Null counts as a value.

    A cheap min/max aggregation identifies the few conflicting households first, so distinct counts
    are computed only for those.
    """
    checked_cols = ["hhincome", "hhwt", "statefip", "countyfip"]
    conflict_conditions = [
        F.expr(f"min({name}) < max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1")
        for name in checked_cols
    ]

    def find_conflicts(persons: DataFrame) -> DataFrame:
        aggregated = persons.groupBy(*HOUSEHOLD_KEY).agg(
            reduce(or_, conflict_conditions).alias("disagrees"),
            F.count("*").alias("n_rows"),
            F.min_by("hhincome", "row_no").alias("first_income"),
            F.max_by("hhincome", "row_no").alias("last_income"),
        )
        return aggregated.filter("disagrees").drop("disagrees")

    join_keys = ["source", *HOUSEHOLD_KEY]
    rows = survey.map_and_union_vintages(
        vintages, lambda persons: persons.select(*HOUSEHOLD_KEY, *checked_cols)
    )
    return (
        lookup_join(
            rows,
            survey.map_and_union_vintages(vintages, find_conflicts),
            join_keys,
            "inner",
            matches="n_rows",
        )
        .groupBy(*join_keys, "n_rows", "first_income", "last_income")
        .agg(
            F.count_distinct(F.struct("hhincome")).alias("n_incomes"),
            F.count_distinct(F.struct("hhwt")).alias("n_weights"),
            F.count_distinct(F.struct("statefip", "countyfip")).alias("n_places"),
        )
        .select(
            *join_keys,
            "n_rows",
            "n_incomes",
            "n_weights",
            "n_places",
            "first_income",
            "last_income",
        )
    )


def issue_status() -> Column:
    """Return the validation status of the counts in a tract's current record."""
    total = F.col("total")
    bin_sum = F.col("n_households")
    return (
        F.when(total.isNull() | bin_sum.isNull(), "bad_cell")
        .when(F.abs(total - bin_sum) > TOTAL_TOLERANCE, "total_mismatch")
        .when(total == 0, "empty")
        .otherwise(OK)
    )


def with_delivery_status(
    raw_tracts: DataFrame, current_statuses: DataFrame
) -> DataFrame:
    """Add a ``status`` to every raw tract row, given the current records' statuses by ``row_no``.

    The join key is the unique row number, so heavily duplicated tracts do not cause skew.
    """
    status = (
        F.when(F.trim("year") == LABEL_ROW_YEAR, "label_row")
        .when(has_valid_key(), F.coalesce("status", F.lit("superseded")))
        .otherwise("bad_key")
    )
    joined = raw_tracts.join(
        current_statuses.select("row_no", "status"), "row_no", "left"
    )
    return joined.withColumn("status", status)


def diagnose_missing_ginis(counties: DataFrame, incomes: DataFrame) -> DataFrame:
    """Return county-years with a null weighted observed Gini and the first matching ``cause``."""

    def count_missing_bins(array_col: str) -> Column:
        return N_BINS - F.coalesce(F.array_size(F.array_compact(array_col)), F.lit(0))

    cause = (
        F.when(F.col("n_missing_medians") == N_BINS, "no_survey")
        .when(F.col("n_missing_medians") > 0, "empty_state_bin")
        .when(F.col("n_missing_counts") > 0, "missing_count")
        .otherwise("zero_total")
    )
    return (
        join_state_bin_values(counties, incomes)
        .filter(gini_of_points("w_median_inc", "counts").isNull())
        .select(
            *PANEL_KEY,
            count_missing_bins("counts").alias("n_missing_counts"),
            count_missing_bins("w_median_inc").alias("n_missing_medians"),
        )
        .withColumn("cause", cause)
    )


def compute_join_coverage(
    spine: DataFrame, sources: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Count matched, null-valued and unmatched spine keys and unused keys, per year and source.

    ``sources`` maps a name to a table with unique keys and the column to check for nulls. A table
    without a ``year`` column applies to every year.
    """
    spine = materialize(spine.select(*PANEL_KEY))
    years = [
        year
        for (year,) in collect_bounded(spine.select("year").distinct(), "panel years")
    ]
    key_dfs = [
        spine.select(
            "*",
            F.explode(F.lit(list(sources))).alias("source"),
            F.expr("true AS wanted"),
        )
    ]
    for name, (table, column) in sources.items():
        if "year" not in table.columns:
            table = table.withColumn("year", F.explode(F.lit(years).cast("array<int>")))
        key_dfs.append(
            table.filter(F.col("year").isin(years)).select(
                *PANEL_KEY,
                F.lit(name).alias("source"),
                F.isnotnull(column).alias("filled"),
            )
        )
    return (
        union_by_name(key_dfs)
        .groupBy(*PANEL_KEY, "source")
        .agg(F.max("wanted").alias("wanted"), F.max("filled").alias("filled"))
        .groupBy("year", "source")
        .agg(
            F.expr("count_if(wanted) AS n_spine"),
            F.expr("count_if(wanted AND filled) AS n_matched"),
            F.expr("count_if(wanted AND NOT filled) AS n_null_value"),
            F.expr("count_if(wanted AND filled IS NULL) AS n_unmatched"),
            F.expr("count_if(wanted IS NULL) AS n_unused"),
        )
    )


def compare_bin_distributions(
    survey_counts: DataFrame, counties: DataFrame
) -> DataFrame:
    """Compare survey and published bin shares for every county-year in either input.

    ``distance`` is the total variation distance: the share of households that would have to change
    bins for the two distributions to match.
    """

    def select_counts_and_total(df: DataFrame, name: str) -> DataFrame:
        total = array_sum("counts").alias(f"{name}_total")
        return df.select(*PANEL_KEY, F.col("counts").alias(name), total)

    survey_total = F.col("survey_total")
    published_total = F.col("published_total")
    share_diffs = F.zip_with(
        "survey",
        "published",
        lambda x, y: F.abs(x / survey_total - y / published_total),
    )
    found_in = (
        F.when(F.isnull("published"), "survey")
        .when(F.isnull("survey"), "published")
        .otherwise("both")
    )
    distance = F.when(
        (survey_total > 0) & (published_total > 0), array_sum(share_diffs) / 2
    )
    return (
        select_counts_and_total(survey_counts, "survey")
        .join(select_counts_and_total(counties, "published"), PANEL_KEY, "full")
        .select(
            *PANEL_KEY,
            found_in.alias("found"),
            survey_total,
            published_total,
            distance.alias("distance"),
        )
    )
