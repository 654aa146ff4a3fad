"""Parse the agency's real GDP files, which have one line per area and industry and a column per year.

Releases cover different years, so each line is parsed using the header of its own file: the
closest preceding header in ``row_no`` order.
"""

import json
import logging
import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.definitions import FIRST_PANEL_YEAR, LAST_YEAR
from ginigrid.errors import LayoutError
from ginigrid.functions.cells import (
    is_code,
    parse_double,
    parse_int,
    split_csv,
    unquote,
    zero_pad,
)
from ginigrid.functions.intervals import count_at_most
from ginigrid.operators.dedupe import first_per_key
from ginigrid.sources.delivered_files import MAX_FILES, SourceFiles
from ginigrid.sources.layouts import parse_header_names
from ginigrid.sources.tables import read_table
from ginigrid.workspace import collect_bounded

log = logging.getLogger(__name__)

ALL_INDUSTRIES = "All industry total"
NATION = "United States"

# Header fields of the release that the panel was originally built from.
SERIES_FIELDS = (
    "geofips",
    "geoname",
    "region",
    "tablename",
    "linecode",
    "industryclassification",
    "description",
    "unit",
)
DEFAULT_YEARS = range(2001, LAST_YEAR + 1)

_IDENTIFIER_FIELDS = {
    "geo_name": "geoname",
    "line_code": "linecode",
    "description": "description",
}
_FIELD_POSITIONS_SCHEMA = (
    "struct<named: map<string, int>, years: array<struct<year: int, at: int>>>"
)
_HEADER_LINE_PATTERN = r'(?i)\A\x{FEFF}? *"? *geofips *"? *,'
# Statistical packages prefix numeric column names with a letter.
_YEAR_COLUMN_PATTERN = re.compile("x?([0-9]{4})")

# Missing-value markers: suppressed (D), not available (NA) or not meaningful (NM).
_MISSING_VALUE_PATTERN = r"\A *\((D|NA|NM)\) *\z"


def read_real_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``fips``, ``year`` and ``real_gdp`` from ``data_dir``; see :func:`real_gdp`."""
    return real_gdp(read_table(spark, data_dir, "gdp_lines")).drop("geo_name")


def read_all_real_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``fips``, ``year`` and ``real_gdp`` from ``data_dir`` for every year in the headers.

    The panel joins this result so that it has GDP for whichever years its bin tables cover.
    """
    return extract_real_gdp(read_table(spark, data_dir, "gdp_lines")).drop("geo_name")


def read_gdp_lines(files: SourceFiles) -> DataFrame:
    """Read the raw lines of GDP files. An invalid header raises an error that names the file."""
    for layout in files.layouts:
        _places(layout.names, files.name_of(layout.paths[0]))
    return files.lines()


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line's identifier fields and add its year column positions as ``year_fields``.

    ``fips`` is null on headers and footers. A table that was not ingested from files may be missing
    its header or the years in it. In that case, log a warning and assume ``DEFAULT_YEARS``.
    """
    geo_fips = F.col("geo_fips")
    fips = F.when(is_code(geo_fips), zero_pad(F.ltrim(F.trim(geo_fips), F.lit("0")), 5))
    id_columns = {
        name: unquote(f"get(fields, places.named['{name}'])")
        for name in _IDENTIFIER_FIELDS
    }
    # The explode blocks predicate pushdown, so filters do not split the line a second time.
    fields = F.explode(F.array(split_csv(F.col("line_text"))))
    return (
        lines_df.withColumn("fields", fields)
        .withColumn("places", _resolve_field_positions(lines_df))
        .withColumns({"geo_fips": unquote("get(fields, 0)"), **id_columns})
        .withColumns({"fips": fips, "line_code": parse_int(F.col("line_code"))})
        .withColumn("year_fields", F.col("places.years"))
        .drop("places")
    )


def explode_year_cells(parsed_df: DataFrame) -> DataFrame:
    """Unpivot each parsed line to a row per header ``year``, with its ``cell`` (null if missing)."""
    exploded_df = parsed_df.select("*", F.inline("year_fields"))
    cells_df = exploded_df.withColumn("cell", unquote("get(fields, at)"))
    return cells_df.drop("fields", "year_fields", "at", "line_text")


def filter_all_industry_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the lines and keep only each area's all-industry total.

    The national total is excluded. States, regions and combined counties keep their own codes.
    """
    return parse_lines(lines_df).filter(
        F.col("line_text").contains(ALL_INDUSTRIES)
        & F.isnotnull("fips")
        & (F.col("description") == ALL_INDUSTRIES)
        & ~F.col("geo_name").eqNullSafe(NATION)
    )


def real_gdp(
    lines_df: DataFrame, first_year: int = FIRST_PANEL_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Filter :func:`extract_real_gdp` to a year range, by default that of the published series."""
    return extract_real_gdp(lines_df).filter(
        F.col("year").between(first_year, last_year)
    )


def extract_real_gdp(lines_df: DataFrame) -> DataFrame:
    """Return all-industry real GDP in billions, keeping the first row per area and year."""
    cells_df = explode_year_cells(filter_all_industry_lines(lines_df))
    gdp_billions = (parse_double("cell") / 1_000_000).alias("real_gdp")
    gdp_df = cells_df.select("fips", "year", "row_no", "geo_name", gdp_billions)
    deduped_df = first_per_key(gdp_df, ["fips", "year"], "row_no")
    return deduped_df.select("fips", "geo_name", "year", "real_gdp")


def extract_industry_output(parsed_df: DataFrame) -> DataFrame:
    """Return GDP in thousands per data line and year, with any missing-value marker in ``mark``.

    ``depth`` is the indentation of the industry name, which gives its level in the hierarchy.
    """
    industries_df = parsed_df.filter("fips IS NOT NULL").withColumns(
        {
            "industry": F.trim("description"),
            "depth": F.length("description") - F.length(F.ltrim("description")),
        }
    )
    return explode_year_cells(industries_df).select(
        "row_no",
        "year",
        "fips",
        "geo_name",
        "line_code",
        "industry",
        "depth",
        parse_double("cell").alias("gdp_thousands"),
        F.nullif(F.regexp_extract("cell", _MISSING_VALUE_PATTERN, 1), F.lit("")).alias(
            "mark"
        ),
    )


def _places(names: Sequence[str], source: str) -> dict:
    """Validate a header and return the positions of its identifier and year columns."""
    years = [
        (int(match[1]), pos)
        for pos, match in enumerate(map(_YEAR_COLUMN_PATTERN.fullmatch, names))
        if match
    ]
    if not years:
        raise LayoutError(f"{source} has no year columns")
    if len(dict(years)) < len(years):
        raise LayoutError(f"{source} has two columns for one year")
    if names[0] != SERIES_FIELDS[0] or "description" not in names:
        raise LayoutError(
            f"{source} does not begin with GeoFIPS, or has no Description"
        )
    return {
        "named": {
            alias: names.index(name)
            for alias, name in _IDENTIFIER_FIELDS.items()
            if name in names
        },
        "years": [{"year": year, "at": pos} for year, pos in years],
    }


def _resolve_field_positions(lines_df: DataFrame) -> Column:
    """Look up each line's field positions (:func:`_places`), defaulting to the first header's."""
    headers_df = lines_df.filter(F.col("line_text").rlike(_HEADER_LINE_PATTERN)).select(
        "row_no", "line_text"
    )
    headers = [
        (row_no, _places(names, f"the header in row {row_no} of gdp_lines"))
        for row_no, text in sorted(
            collect_bounded(headers_df, "output headers", MAX_FILES)
        )
        if (names := parse_header_names(text)) != list(SERIES_FIELDS[: len(names)])
    ]
    if not headers:
        log.warning(
            "no header dates the output lines; taking them to start in %d",
            DEFAULT_YEARS[0],
        )
        headers = [
            (0, _places([*SERIES_FIELDS, *map(str, DEFAULT_YEARS)], "the usual header"))
        ]
    start_rows, positions = zip(
        *(next(group) for _, group in groupby(headers, lambda header: header[1]))
    )
    positions_array = F.from_json(
        F.lit(json.dumps(positions)), f"array<{_FIELD_POSITIONS_SCHEMA}>"
    )
    if len(positions) == 1:
        return positions_array[0]
    boundaries = F.from_json(F.lit(json.dumps(start_rows[1:])), "array<bigint>")
    return F.get(
        positions_array, count_at_most(boundaries, len(positions) - 1, F.col("row_no"))
    )
