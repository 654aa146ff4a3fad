"""Builders for small test inputs. All people, places and figures in the tests are synthetic."""

import io
import uuid
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from ginigrid.definitions import COUNT_COLUMNS
from ginigrid.sources.tables import SCHEMAS, get_table_path, build_string_schema

RELEASED_AT = datetime(2019, 9, 15)
PROFILE_FIELDS = [f"c{position:03d}" for position in range(1, 263)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def _to_arrow_schema(schema):
    columns = [column.split() for column in schema.split(",")]
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = _to_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def _get_raw_schema(table_name):
    return (
        SCHEMAS[table_name]
        or f"row_no bigint, file_name string, {build_string_schema(PROFILE_FIELDS)}"
    )


def _make_raw_arrow_table(table_name, rows):
    numbered_rows = [
        {"row_no": row_no, **row} for row_no, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        numbered_rows, _to_arrow_schema(_get_raw_schema(table_name))
    )


def make_raw_df(spark, table_name, rows):
    """Create a raw DataFrame from dicts. Missing columns are null, and ``row_no`` starts at 1 by default."""
    return spark.createDataFrame(
        _make_raw_arrow_table(table_name, rows), _get_raw_schema(table_name)
    )


def append_raw_rows(data_dir, table_name, rows):
    """Append rows to a raw table in the data directory as a new Parquet file."""
    table_dir = Path(get_table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_raw_arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def make_person_row(serial, hhincome, year=2010, **overrides):
    return {
        "year": year,
        "sample_id": year * 100 + 1,
        "serial": serial,
        "hhincome": hhincome,
        "hhwt": 1.0,
        "statefip": 3,
        "countyfip": 1,
        "pernum": 1,
        "perwt": 1.0,
        "issued_at": RELEASED_AT,
        **overrides,
    }


def make_count_cells(counts):
    """Map the count columns to the total and the 16 bin counts, as strings like the published data."""
    return dict(zip(COUNT_COLUMNS, map(str, [sum(counts), *counts])))


def make_tract_row(number, counts=(1,) * 16, year=2010, **overrides):
    return {
        "file_name": "tracts.csv",
        "year": str(year),
        "statea": "03",
        "countya": "001",
        "tracta": str(number),
        "issued_at": RELEASED_AT,
        **make_count_cells(counts),
        **overrides,
    }


def make_stata_bytes(columns, **options):
    """Serialize the columns to a Stata file and return its bytes."""
    buffer = io.BytesIO()
    pd.DataFrame(columns).to_stata(buffer, write_index=False, **options)
    return buffer.getvalue()


def collect_by_key(df, *keys):
    """Collect a DataFrame into a dict of rows by key, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def snapshot_file_mtimes(directory):
    """Map every file under a directory to its modification time, to verify that nothing changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
