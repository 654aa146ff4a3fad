"""Schemas and readers for the raw tables in a data directory.

Each table is stored as ``<name>.parquet``, either a single file or a directory. Raw tables preserve
the source data: text fields stay strings, ``file_name`` records the source file and ``row_no``
records the ingestion order. :mod:`ginigrid.jobs.landing` builds them from source files as
versions under ``<name>.versions``; readers see the latest published version.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ginigrid.definitions import COUNT_COLUMNS, MARGIN_COLUMNS
from ginigrid.errors import IncompleteOutputError, LayoutError
from ginigrid.storage import StoragePath
from ginigrid.versions import Versions

# The fields of the two published county layouts, in file order.
EARLY_BIN_FIELDS = (
    "geo_id",
    "geo_id2",
    "geo_label",
    *(name for pair in zip(COUNT_COLUMNS, MARGIN_COLUMNS) for name in pair),
)
LATE_BIN_FIELDS = (
    "gisjoin",
    "year",
    "regiona",
    "divisiona",
    "state_name",
    "statea",
    "county_name",
    "countya",
    *(f"g{position:02d}" for position in range(9, 25)),
    "area_name",
    *COUNT_COLUMNS,
    *MARGIN_COLUMNS,
)
TRACT_FIELDS = ("year", "statea", "countya", "tracta", "area_name", *COUNT_COLUMNS)
RURAL_FIELDS = (
    "fips",
    "state_name",
    "county_name",
    "population_2010",
    "rucc_2013",
    "description",
)

# Maps a companion table to the table whose version store it shares.
_COMPANION_TABLES = {"rent_files": "rent_lines"}


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


# County profiles have a variable number of positional columns, so they declare no schema.
SCHEMAS = {
    "survey_persons": (
        "row_no bigint, year int, sample_id bigint, serial bigint, hhwt double, statefip int, "
        "countyfip int, gq int, ownershp int, rooms int, housing_cost int, hhincome bigint, "
        "pernum int, perwt double, age int, educ int, empstat int, issued_at timestamp_ntz"
    ),
    "survey_persons_2018": (
        "row_no bigint, year int, sample_id bigint, serial bigint, statefip int, countyfip int, "
        "hhincome bigint, hhwt double, respmode int, ownershp int, housing_cost int, rooms int, "
        "pernum int, perwt double, age int, educ int, empstat int, issued_at timestamp_ntz"
    ),
    "stata_extracts": "file_id bigint, file_name string, file_bytes binary",
    "county_bins_early": f"file_name string, {build_string_schema(EARLY_BIN_FIELDS)}",
    "county_bins_late": f"file_name string, {build_string_schema(LATE_BIN_FIELDS)}",
    "tract_bins": (
        f"row_no bigint, file_name string, {build_string_schema(TRACT_FIELDS)}, issued_at timestamp_ntz"
    ),
    "county_profiles": None,
    "rent_files": "file_name string, header_text string",
    "rent_lines": "file_name string, line_text string",
    "gdp_lines": "row_no bigint, line_text string",
    "rural_codes": f"row_no bigint, {build_string_schema(RURAL_FIELDS)}",
    "county_crosswalk": (
        "row_no bigint, area_fips string, fips string, county_name string, change string, "
        "last_year int, population bigint"
    ),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path within a data directory or version directory."""
    return f"{data_dir}/{table_name}.parquet"


def get_table_versions(spark: SparkSession, data_dir: str, table_name: str) -> Versions:
    """Return the version store for a raw table."""
    return Versions(
        spark, f"{data_dir}/{_COMPANION_TABLES.get(table_name, table_name)}.versions"
    )


def get_current_version_dir(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the directory of the latest published version, falling back to ``data_dir``."""
    return get_table_versions(spark, data_dir, table_name).current() or data_dir


def get_current_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table's current version."""
    return get_table_path(
        get_current_version_dir(spark, data_dir, table_name), table_name
    )


def table_exists(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists, ignoring unpublished versions."""
    return StoragePath(
        spark, get_current_table_path(spark, data_dir, table_name)
    ).exists()


def compute_tables_fingerprint(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> str:
    """Compute a fingerprint of the given raw tables, used to detect stale results."""
    paths = {
        name: StoragePath(spark, get_current_table_path(spark, data_dir, name))
        for name in table_names
    }
    return "".join(f"{name}: {path.signature()}\n" for name, path in paths.items())


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    extra_string_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a raw table with its declared schema plus any ``extra_string_columns``."""
    path = get_current_table_path(spark, data_dir, table_name)
    if not StoragePath(spark, path).exists():
        if get_table_versions(spark, data_dir, table_name).stored():
            raise IncompleteOutputError(
                f"no landing of {table_name} in {data_dir} has finished"
            )
        raise LayoutError(f"{data_dir} has no table {table_name}")
    if SCHEMAS[table_name] is None:
        return spark.read.parquet(path)
    schema = ", ".join(
        filter(None, [SCHEMAS[table_name], build_string_schema(extra_string_columns)])
    )
    return spark.read.schema(schema).parquet(path)
