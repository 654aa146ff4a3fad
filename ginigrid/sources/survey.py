"""Deduplicate and clean person-level survey microdata into one row per household."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.definitions import INCOME_NOT_APPLICABLE
from ginigrid.functions.cells import zero_pad
from ginigrid.operators.dedupe import first_per_key
from ginigrid.operators.reshape import union_by_name, union_with_source
from ginigrid.sources.tables import (
    read_table,
    get_table_path,
    compute_tables_fingerprint,
)
from ginigrid.versions import BuildMarker

VINTAGES = ("survey_persons", "survey_persons_2018")

# Vintages in which households are kept only if their income is non-null and non-negative. The
# panel's published series applies this filter to 2018 only.
SCREENED_VINTAGES = ("survey_persons_2018",)

HOUSEHOLDS_TABLE = "households"

HOUSEHOLD_KEY = ("sample_id", "serial")
PERSON_KEY = (*HOUSEHOLD_KEY, "pernum")
HOUSEHOLD_FIELDS = (
    "year",
    "statefip",
    "countyfip",
    "hhincome",
    "hhwt",
    "ownershp",
    "rooms",
    "housing_cost",
)
HOUSEHOLD_SCHEMA = (
    "source string, sample_id bigint, serial bigint, year int, state string, fips string, "
    "hhincome bigint, hhwt double, ownershp int, rooms int, housing_cost int"
)
HOUSEHOLD_COLUMNS = tuple(column.split()[0] for column in HOUSEHOLD_SCHEMA.split(","))

Vintages = Mapping[str, DataFrame]


def read_vintages(spark: SparkSession, data_dir: str) -> Vintages:
    """Read the person rows of each vintage, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in VINTAGES}


def read_households(
    spark: SparkSession,
    data_dir: str,
    years: Column | None = None,
    screened: Sequence[str] = SCREENED_VINTAGES,
    not_applicable: int = INCOME_NOT_APPLICABLE,
) -> DataFrame:
    """Read the :func:`households` in ``data_dir``, optionally filtered by a predicate on ``year``.

    Uses the table written by :func:`ginigrid.jobs.ingest.store_households` if it is up to date and
    the default cleaning options are requested. Otherwise, recomputes them from the person rows.
    """
    path = get_table_path(data_dir, HOUSEHOLDS_TABLE)
    uses_defaults = (tuple(screened), not_applicable) == (
        SCREENED_VINTAGES,
        INCOME_NOT_APPLICABLE,
    )
    fingerprint = BuildMarker(spark, path).inputs() if uses_defaults else None
    if fingerprint is not None and fingerprint == compute_tables_fingerprint(
        spark, data_dir, VINTAGES
    ):
        stored_df = (
            spark.read.schema(HOUSEHOLD_SCHEMA)
            .parquet(path)
            .selectExpr(*HOUSEHOLD_COLUMNS)
        )
        return stored_df if years is None else stored_df.filter(years)
    vintages = read_vintages(spark, data_dir)
    if years is None:
        return households(vintages, screened, not_applicable)
    return get_households_for_years(vintages, years, screened, not_applicable)


def map_and_union_vintages(
    vintages: Vintages, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each vintage and union the results, adding a ``source`` column."""
    return union_with_source(
        {name: transform(persons) for name, persons in vintages.items()}, "source"
    )


def get_first_household_rows(vintages: Vintages) -> DataFrame:
    """Return the household fields and ``row_no`` of the first row per ``source`` and household.

    All vintages share one shuffle, with their names encoded as integers to reduce its size.
    """
    columns = (*HOUSEHOLD_KEY, "row_no", *HOUSEHOLD_FIELDS)
    indexed_dfs = [
        persons.selectExpr(f"{index} AS source", *columns)
        for index, persons in enumerate(vintages.values())
    ]
    deduped_df = first_per_key(
        union_by_name(indexed_dfs), ["source", *HOUSEHOLD_KEY], "row_no"
    )
    return deduped_df.withColumn("source", F.get(F.lit(list(vintages)), "source"))


def distinct_persons(persons: DataFrame, packed: bool = False) -> DataFrame:
    """Deduplicate persons, keeping the first row. Set ``packed`` if most columns will be used."""
    return first_per_key(persons, PERSON_KEY, "row_no", packed)


def format_state_code() -> Column:
    """Return the state code, zero-padded to two digits."""
    return zero_pad(F.col("statefip"), 2)


def reported_income(not_applicable: int = INCOME_NOT_APPLICABLE) -> Column:
    """Return household income, with the ``not_applicable`` sentinel replaced by null."""
    return F.expr(f"nullif(hhincome, {not_applicable:d})")


def is_county_missing() -> Column:
    """Return whether the county is unidentified (null or zero)."""
    return F.expr("coalesce(countyfip, 0) = 0")


def passes_income_screen(screened: Sequence[str] = SCREENED_VINTAGES) -> Column:
    """Return whether to keep a cleaned household: ``screened`` vintages require income >= 0."""
    return ~F.col("source").isin(list(screened)) | F.expr(
        "coalesce(hhincome >= 0, false)"
    )


def clean_fields(
    rows: DataFrame, not_applicable: int = INCOME_NOT_APPLICABLE
) -> DataFrame:
    """Add zero-padded ``state`` and ``fips`` columns and replace the income sentinel with null."""
    state = format_state_code()
    income = reported_income(not_applicable)
    fips = F.concat(state, zero_pad(F.col("countyfip"), 3))
    return rows.withColumns({"state": state, "fips": fips, "hhincome": income})


def households(
    vintages: Vintages,
    screened: Sequence[str] = SCREENED_VINTAGES,
    not_applicable: int = INCOME_NOT_APPLICABLE,
) -> DataFrame:
    """Return one cleaned row per household and vintage.

    Deduplication keeps the first row and runs before the income filter, so a later row never
    replaces a first row that fails the filter.
    """
    cleaned_df = clean_fields(get_first_household_rows(vintages), not_applicable)
    return cleaned_df.filter(passes_income_screen(screened)).selectExpr(
        *HOUSEHOLD_COLUMNS
    )


def get_households_for_years(
    vintages: Vintages,
    years: Column,
    screened: Sequence[str] = SCREENED_VINTAGES,
    not_applicable: int = INCOME_NOT_APPLICABLE,
) -> DataFrame:
    """Return the households matching a predicate on ``year``, without deduplicating all years.

    Person rows cannot be filtered by year, because a household's first row may have a different
    year from its later rows. All its rows do share a ``sample_id``, so the scan is pruned to the
    range of samples that have any row in the requested years.
    """
    sample_ids_df = union_by_name(
        [persons.filter(years).select("sample_id") for persons in vintages.values()]
    )
    min_id, max_id = sample_ids_df.agg(F.min("sample_id"), F.max("sample_id")).first()
    in_range = F.col("sample_id").between(F.lit(min_id), F.lit(max_id))
    pruned_vintages = {
        name: persons.filter(in_range) for name, persons in vintages.items()
    }
    return households(pruned_vintages, screened, not_applicable).filter(years)


def filter_valid_weighted_incomes(rows: DataFrame) -> DataFrame:
    """Keep the households usable in weighted statistics: non-null income and a positive weight."""
    return rows.filter("hhincome IS NOT NULL AND hhwt > 0")
