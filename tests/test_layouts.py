"""Tests for reading synthetic source files with varying headers, encodings and line endings."""

import csv
import gzip
import io
import random

import pytest
from ginigrid.errors import LayoutError, SetupError
from ginigrid.jobs import ingest
from ginigrid.jobs.ingest import ingest_rent_folder, ingest_survey_files
from ginigrid.limits import MAX_BROADCAST_ROWS
from ginigrid.session import clone_session
from ginigrid.sources.delivered_files import SourceFiles
from ginigrid.sources.layouts import TextFormat
from ginigrid.sources.rents import read_county_rents

RURAL_HEADER = ["FIPS", "County_Name", "RUCC_2013"]


def make_csv_bytes(rows, encoding="utf-8", **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode(encoding)


def test_survey_ingest_scans_once_per_header_and_preserves_record_order(
    spark_at_scale, tmp_path
):
    rng, expected = random.Random(1), []
    base_columns = ["year", "sample", "serial", "statefip", "hhincome", "hhwt", "rooms"]
    headers = {
        "B.csv": [name.upper() for name in reversed(base_columns)],
        "a.csv": base_columns,
        "a.csv.gz": [*base_columns, "serial"],
        "b [1].csv": ["note", *sorted(base_columns[:-1])],
        "c.csv": base_columns,
    }
    for name, header in headers.items():
        persons = [
            dict(
                zip(
                    base_columns,
                    [2010, 1, rng.randrange(3000), 3, rng.randrange(10**6), 1.5, 4],
                )
            )
            for _ in range(6000)
        ]
        rows = [
            [
                person.get(column.lower(), 'two\nlines, "quoted"')
                for column in header[:7]
            ]
            + [-1]
            for person in persons
        ]
        content = make_csv_bytes([header, *rows])
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
        expected += [
            (person["serial"], person["hhincome"], None if "note" in header else 4)
            for person in persons
        ]

    session = clone_session(
        spark_at_scale, {"spark.sql.files.maxPartitionBytes": "64k"}
    )
    files = SourceFiles(session, str(tmp_path), "*.csv*")
    assert [(len(layout.paths), layout.record_end) for layout in files.layouts] == [
        (1, None),
        (2, None),
        (1, None),
        (1, "\r\n"),
    ]
    records = ingest_survey_files(files).toArrow().sort_by("record_no").to_pydict()
    assert records["record_no"] == list(range(1, 30_001))
    assert (
        list(zip(records["serial"], records["hhincome"], records["rooms"])) == expected
    )
    first_index_by_serial = {
        serial: i for i, (serial, *_) in reversed(list(enumerate(expected)))
    }
    assert records["first_of_household"] == [
        first_index_by_serial[serial] == i for i, (serial, *_) in enumerate(expected)
    ]

    (tmp_path / "d.csv").write_text("year,sample,serial,statefip,hhwt\n")
    with pytest.raises(LayoutError, match="d.csv lack hhincome"):
        ingest_survey_files(SourceFiles(session, str(tmp_path), "*.csv*"))


@pytest.mark.parametrize("charset", ["UTF-16", "shift_jis", "cp037", "no such set"])
def test_encoding_that_cannot_be_split_into_lines_is_rejected(charset):
    with pytest.raises(SetupError):
        TextFormat({"*": charset})


def test_survey_ingest_avoids_shuffle_when_households_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, capsys
):
    serials = random.Random(2).choices(range(5000), k=10_000)
    header = ["year", "sample", "serial", "statefip", "hhincome", "hhwt"]
    (tmp_path / "a.csv").write_bytes(
        make_csv_bytes([header, *([2010, 1, serial, 3, 9, 1] for serial in serials)])
    )
    original_replace_table = ingest.replace_table
    monkeypatch.setattr(
        ingest,
        "replace_table",
        lambda df, path: df.explain() or original_replace_table(df, path),
    )
    session = clone_session(spark, {MAX_BROADCAST_ROWS: "100"})
    records = (
        ingest_survey_files(SourceFiles(session, str(tmp_path), "a.csv"))
        .toArrow()
        .sort_by("record_no")
    )
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    first_index_by_serial = {
        serial: i for i, serial in reversed(list(enumerate(serials)))
    }
    assert records["first_of_household"].to_pylist() == [
        first_index_by_serial[serial] == i for i, serial in enumerate(serials)
    ]
