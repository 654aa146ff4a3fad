"""Published household counts by tract and income bin, which may have multiple releases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.definitions import BIN_IDS, COUNT_COLUMNS
from ginigrid.functions.binned import bin_total
from ginigrid.functions.cells import (
    extract_county_fips,
    is_code,
    parse_double,
    parse_double_columns,
    extract_state_fips,
    zero_pad,
)
from ginigrid.operators.dedupe import latest_per_key
from ginigrid.sources.tables import read_table

TRACT_KEY = ("geoid", "year")
RELEASE_ORDER_COLUMNS = ("issued_at", "row_no")
# Orders tracts by state and county so that a county's revisions touch only a few buckets.
TRACT_BUCKET_EXPR = "try_cast(geoid AS bigint)"
LABEL_ROW_YEAR = "Data File Year"

# Zero-padded width of each geoid component.
_GEOID_PART_WIDTHS = {"statea": 2, "countya": 3, "tracta": 6}


def read_current_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``tract_bins`` from ``data_dir`` and apply :func:`get_current_tracts`."""
    return get_current_tracts(read_table(spark, data_dir, "tract_bins"))


def has_valid_key() -> Column:
    """Check that a raw row has a four-digit year and numeric state, county and tract codes."""
    is_valid = is_code(F.col("year"), 4, 4)
    for part in _GEOID_PART_WIDTHS:
        is_valid &= is_code(F.col(part))
    return is_valid


def parse_tract_releases(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse rows with valid keys into ``year``, ``geoid``, ``issued_at``, ``row_no`` and counts.

    ``total`` is the published total, ``counts`` holds bins 1 to 16 and ``n_households`` is their
    sum. Unparseable and negative counts become null. ``passthrough_columns`` are kept unchanged.
    """
    geoid_parts = [
        zero_pad(F.trim(part), width) for part, width in _GEOID_PART_WIDTHS.items()
    ]
    releases_df = raw_df.filter(has_valid_key()).select(
        F.col("year").try_cast("int").alias("year"),
        F.concat(*geoid_parts).alias("geoid"),
        *RELEASE_ORDER_COLUMNS,
        parse_double(COUNT_COLUMNS[0], allow_negative=False).alias("total"),
        parse_double_columns(COUNT_COLUMNS[1:], allow_negative=False).alias("counts"),
        *passthrough_columns,
    )
    return releases_df.withColumn("n_households", bin_total("counts"))


def get_latest_releases(releases_df: DataFrame) -> DataFrame:
    """Return the latest release for each tract and year, breaking ties by highest ``row_no``."""
    return latest_per_key(releases_df, TRACT_KEY, RELEASE_ORDER_COLUMNS)


def with_parent_areas(releases_df: DataFrame) -> DataFrame:
    """Add the county ``fips`` and ``state`` columns derived from each tract's geoid."""
    return releases_df.withColumns(
        {"fips": extract_county_fips("geoid"), "state": extract_state_fips("geoid")}
    )


def get_current_tracts(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the latest parsed release per tract and year, with county and state codes."""
    return with_parent_areas(
        get_latest_releases(parse_tract_releases(raw_df, *passthrough_columns))
    )


def build_count_columns() -> list[Column]:
    """Build the published columns ``e00`` to ``e16`` from ``total`` and ``counts``."""
    count_exprs = ["total", *(f"counts[{bin_id - 1}]" for bin_id in BIN_IDS)]
    return [
        F.expr(f"{expr} AS {name}") for expr, name in zip(count_exprs, COUNT_COLUMNS)
    ]
