"""Lossless reading and writing of typed tables as directories of CSV files."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructType

from ginigrid.versions import replacing, resolve_readable_path

_CSV_OPTIONS = {
    "header": True,
    "nullValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null so that other tools do not read them as strings."""
    select_exprs = [
        (
            f"if(abs(`{name}`) < double('inf'), `{name}`, null) AS `{name}`"
            if dtype == "double"
            else f"`{name}`"
        )
        for name, dtype in rows.dtypes
    ]
    return rows.selectExpr(*select_exprs)


def write_csv(rows: DataFrame, path: str, built_from: str | None = None) -> None:
    """Write or overwrite a CSV table with a header per file, empty fields for nulls and no index.

    If the write fails, the existing table is left unchanged.
    """
    with replacing(rows.sparkSession, path, built_from) as output_dir:
        build_csv_writer(rows).csv(output_dir)


def build_csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Build a CSV writer that preserves numeric precision, microseconds and surrounding whitespace."""
    return rows.write.options(
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS", **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV table with an explicit schema.

    Each file's header must list the schema's columns in order (case-insensitive), and every value
    must parse as its type; otherwise the read fails instead of misaligning or nulling values.

    Strings may contain line breaks, so tables with string columns are read in ``multiLine`` mode.
    Each file is then read by a single task, just as it was written by a single task.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    has_string_columns = any(
        isinstance(field.dataType, StringType) for field in struct_type
    )
    reader = spark.read.schema(struct_type).options(
        multiLine=has_string_columns, **_CSV_OPTIONS
    )
    return reader.options(enforceSchema=False, mode="FAILFAST").csv(
        resolve_readable_path(spark, path)
    )
