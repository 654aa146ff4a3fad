"""Helpers for comparing actual and expected results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from ginigrid.sources.tables import SCHEMAS, get_table_path
from ginigrid.sql_definitions import build_sql_definition


def approx_list(values, **tolerance):
    """Wrap each value in ``pytest.approx``, leaving None to match only None."""
    return [
        None if value is None else pytest.approx(value, **tolerance) for value in values
    ]


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query against the raw tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def build_alternate_panel_sql():
    """Build the panel SQL with both vintages filtered, base year 2008, derived breaks and the corrected burden."""
    instrument_columns = "i.iv_gini_uw AS iv_gini_uw, i.iv_gini_w AS iv_gini_w"
    sql = (
        f"SELECT p.* REPLACE ({instrument_columns}) FROM ({build_sql_definition('county_panel')}) p"
        f" LEFT JOIN ({build_sql_definition('calibrated_instrument_gini')}) i USING (year, fips)"
    )
    replacements = {
        "source = 'survey_persons' OR ": "",
        "2 * owner_burden2": "owner_burden2 + owner_burden4",
    }
    for old, new in (
        replacements | {f"year {op} 2006": f"year {op} 2008" for op in ("=", "<>", ">")}
    ).items():
        assert old in sql
        sql = sql.replace(old, new)
    return sql


def assert_tables_equal(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and comparing doubles to about nine digits."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    names = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    sort_keys = [(name, "ascending") for name in names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in names:
        actual_col, expected_col = actual[name], expected[name]
        mismatch_mask = (
            actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy()
        )
        if pa.types.is_floating(actual_col.type):
            values = [
                column.fill_null(0.0).to_numpy()
                for column in (actual_col, expected_col)
            ]
            mismatch_mask |= ~np.isclose(*values, rtol=1e-9, atol=1e-12)
        elif not actual_col.equals(expected_col):
            mismatch_mask |= np.array(
                [
                    a != b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        sample_indices = np.flatnonzero(mismatch_mask)[:3]
        assert not mismatch_mask.any(), (
            f"{name} differs in {mismatch_mask.sum()} rows: {actual.take(sample_indices).to_pylist()}"
            f" against {expected.take(sample_indices).to_pylist()}"
        )
