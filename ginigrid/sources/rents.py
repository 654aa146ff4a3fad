"""Read the yearly files of median rents by rent area. Each file is parsed using its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.definitions import FIRST_PANEL_YEAR, LAST_YEAR
from ginigrid.functions.arithmetic import strict_aggregate
from ginigrid.functions.cells import (
    parse_geo_code,
    extract_county_fips,
    parse_double,
    split_csv,
    unquote,
)
from ginigrid.operators.reshape import BYTE_ORDER_MARK
from ginigrid.sources.tables import read_table
from ginigrid.sources.yearly_files import Manifest, YearlyFiles, read_year_manifest
from ginigrid.workspace import ensure_min_parallelism

RENT_FILES = YearlyFiles("rent files", ".csv", FIRST_PANEL_YEAR, LAST_YEAR)

# From this year on, areas are keyed by the field fips2010 instead of fips.
FIRST_YEAR_OF_NEW_CODES = 2013

RENT_COLUMNS = {f"rent50_{bedrooms}": f"rent_{bedrooms}br" for bedrooms in range(5)}
AREA_COLUMNS = ("year", "area_code", "fips", "area_name", *RENT_COLUMNS.values())
_FIELDS = ("fips", "fips2000", "fips2010", "areaname", *RENT_COLUMNS)


def read_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rent file layouts from ``data_dir``; see :func:`parse_file_layouts`."""
    manifest = read_year_manifest(spark, data_dir, "rent_lines")
    return parse_file_layouts(read_table(spark, data_dir, "rent_files"), manifest)


def read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the rent lines in ``data_dir``; see :func:`parse_lines`."""
    layouts_df = read_file_layouts(spark, data_dir)
    return parse_lines(
        ensure_min_parallelism(read_table(spark, data_dir, "rent_lines")), layouts_df
    )


def read_county_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``fips``, ``year`` and ``med_rent_2br``; see :func:`aggregate_county_rents`."""
    rents_df = aggregate_county_rents(rent_areas(read_parsed_lines(spark, data_dir)))
    return rents_df.select("fips", "year", "med_rent_2br")


def parse_file_layouts(
    files_df: DataFrame, manifest: Manifest | None = None
) -> DataFrame:
    """Return each file's ``year`` and the ``position`` of each known field (-1 if missing).

    The result is safe to broadcast: it has one row per entry of the size-checked manifest.
    """
    header = split_csv(F.replace("header_text", F.lit(BYTE_ORDER_MARK)))
    positions = ", ".join(
        f"int(array_position(names, '{name}')) - 1 AS {name}" for name in _FIELDS
    )
    return F.broadcast(
        RENT_FILES.tag(files_df, manifest)
        .withColumn(
            "names",
            F.transform(header, lambda name: F.lower(F.btrim(name, F.lit(' "')))),
        )
        .selectExpr("file_name", "year", f"struct({positions}) AS position")
    )


def parse_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse each line of the yearly files into typed columns; ``lines_df`` may be streaming.

    ``area_code`` is null on lines without a valid key, such as headers and footers. ``old_code``
    and ``new_code`` are the area's codes before and after the 2010 recoding, if the file has them.
    """
    positions = {
        "area_code": f"if(year < {FIRST_YEAR_OF_NEW_CODES}, position.fips, position.fips2010)",
        "old_code": "if(position.fips2000 < 0, position.fips, position.fips2000)",
        "new_code": "position.fips2010",
        "area_name": "position.areaname",
        **{name: f"position.{field}" for field, name in RENT_COLUMNS.items()},
    }
    typed_columns = {
        name: parse_geo_code(F.col(name), 10)
        for name in ("area_code", "old_code", "new_code")
    }
    typed_columns |= {name: parse_double(name) for name in RENT_COLUMNS.values()}
    return (
        lines_df.withColumn("fields", split_csv(F.col("line_text")))
        .join(layouts_df, "file_name")
        .withColumns(
            {name: unquote(f"get(fields, {pos})") for name, pos in positions.items()}
        )
        .withColumns(typed_columns)
        .select(
            *lines_df.columns,
            "year",
            extract_county_fips("area_code").alias("fips"),
            *positions,
        )
    )


def rent_areas(parsed_df: DataFrame) -> DataFrame:
    """Select the area columns from parsed lines that have an area code. Duplicates are kept."""
    return parsed_df.filter("area_code IS NOT NULL").selectExpr(*AREA_COLUMNS)


def aggregate_county_rents(areas_df: DataFrame) -> DataFrame:
    """Return the maximum two-bedroom rent per county and year, with row and null counts.

    The result is null if any rent is unparseable, because that rent might have been the maximum.
    """
    return areas_df.groupBy("fips", "year").agg(
        strict_aggregate(F.max("rent_2br"), "rent_2br").alias("med_rent_2br"),
        F.count("*").alias("n_lines"),
        F.count_if(F.isnull("rent_2br")).alias("n_unreadable"),
    )
