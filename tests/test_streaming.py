"""Test streaming jobs on synthetic input with late data, duplicates and mid-batch failures."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ginigrid import limits
from ginigrid.definitions import BIN_EDGES
from ginigrid.plans.inputs import household_microdata
from ginigrid.sources.stored_tables import KeyedTable
from ginigrid.streaming import households, inbox, totals, tracts
from ginigrid.streaming.runner import build_small_state_session
from tests import brute_force
from tests.building import (
    RELEASED_AT,
    collect_by_key,
    append_raw_rows,
    snapshot_file_mtimes,
    make_person_row,
    make_tract_row,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, tmp_path, output):
    """Return a helper that appends rows to raw tables, then restarts a job and processes all available input."""

    def run(job, **rows_by_table):
        for table_name, rows in rows_by_table.items():
            append_raw_rows(tmp_path, table_name, rows)
        job(spark, str(tmp_path), output).awaitTermination()

    return run


@pytest.fixture
def feed_and_fail(feed, monkeypatch):
    """Like ``feed``, but fail the job right after its first write, before the batch is committed."""
    original_write = KeyedTable.write

    def write_then_fail(table, *args):
        original_write(table, *args)
        raise OSError("connection lost")

    def run(job, **rows_by_table):
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(KeyedTable, "write", write_then_fail)
            feed(job, **rows_by_table)

    return run


def test_deduplication_keeps_lowest_row_number_regardless_of_arrival_order(
    spark, feed, output, tmp_path
):
    feed(
        inbox.household_dedupe,
        survey_persons=[
            make_person_row(1, 100, row_no=50),
            make_person_row(2, 200, 2007, row_no=51),
        ],
        survey_persons_2018=[
            make_person_row(1, -5, 2018, row_no=1),
            make_person_row(2, 300, 2018, row_no=9),
        ],
    )
    mtimes_before = snapshot_file_mtimes(f"{output}/households/current")
    feed(
        inbox.household_dedupe,
        survey_persons=[make_person_row(1, 9999999, row_no=2)],
        survey_persons_2018=[
            make_person_row(1, 700, 2018, row_no=2),
            make_person_row(2, None, 2018, row_no=3),
            make_person_row(3, 0, 2018, row_no=4),
        ],
    )
    stored = households.read_stored_households(spark, output).select(
        "year", "serial", "hhincome"
    )
    assert sorted(stored.collect()) == [(2007, 2, 200), (2010, 1, None), (2018, 3, 0)]
    assert mtimes_before.items() & snapshot_file_mtimes(output).items()
    parquet_df = spark.read.parquet(f"{output}/households/current")
    expected_df = household_microdata(spark, str(tmp_path))
    assert set(parquet_df.columns) == {*expected_df.columns, "bucket"}
    assert sorted(parquet_df.select(*expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )


def test_medians_recompute_only_affected_state_year_partitions(
    spark, feed, output, monkeypatch
):
    initial_rows = [
        make_person_row(n, 100, year, statefip=n, row_no=year + 10 * n)
        for n in (3, 7, 9)
        for year in (2010, 2011)
    ]
    feed(inbox.state_bin_medians, survey_persons=initial_rows)
    scanned_partitions = []
    original_tally = households.income_tally

    def tally_spy(incomes, area):
        scanned_partitions.append(
            {
                re.search(r"year=(\d+)/statefip=(\d+)", path).groups()
                for path in incomes.inputFiles()
            }
        )
        return original_tally(incomes, area)

    monkeypatch.setattr(households, "income_tally", tally_spy)
    mtimes_before = {
        path: mtime
        for path, mtime in snapshot_file_mtimes(output).items()
        if "progress" not in path.parts
    }
    feed(
        inbox.state_bin_medians,
        survey_persons=[*initial_rows, make_person_row(3, 999, row_no=9000)],
    )
    assert (
        scanned_partitions == []
        and mtimes_before.items() <= snapshot_file_mtimes(output).items()
    )
    feed(
        inbox.state_bin_medians,
        survey_persons=[make_person_row(3, 300, statefip=7, row_no=1)],
    )
    assert scanned_partitions == [{("2010", "3"), ("2010", "7")}]
    medians = collect_by_key(
        households.get_bin_median_table(spark, output).read(), "year", "state"
    )
    assert (
        len(medians) == 5
        and (2010, "03") not in medians
        and medians[2010, "07"].median_inc == 200
    )


def test_medians_drop_emptied_year_after_failure_recovery(
    spark, feed, feed_and_fail, output
):
    initial_rows = [
        make_person_row(1, 10),
        make_person_row(2, 20),
        make_person_row(3, 30, hhwt=4.0),
    ]
    feed(
        inbox.state_bin_medians,
        survey_persons=[*initial_rows, make_person_row(1, 5, 2007, row_no=90)],
    )
    feed_and_fail(
        inbox.state_bin_medians,
        survey_persons=[make_person_row(1, 10000, 2008, sample_id=200701, row_no=8)],
    )
    feed(inbox.state_bin_medians)
    assert sorted(households.get_bin_median_table(spark, output).read().collect()) == [
        (2008, "03", 2, 1, 10000, 10000),
        (2010, "03", 1, 3, 20, 26),
    ]


def test_rent_lines_count_exactly_once_and_unparseable_rent_keeps_county_null(
    spark, feed, feed_and_fail, output
):
    def make_rent_lines(*texts):
        return [{"file_name": "a.csv", "line_text": text} for text in texts]

    files = [{"file_name": "a.csv", "header_text": "fips,rent50_2"}]
    feed(
        inbox.county_rent,
        rent_files=files,
        rent_lines=make_rent_lines("300100001,700", "300300001,n/a"),
    )
    feed_and_fail(
        inbox.county_rent,
        rent_lines=make_rent_lines(
            "300100001,900", "300100001,900", "300300002,500", "footer"
        ),
    )
    feed(inbox.county_rent, rent_lines=make_rent_lines("300100002,800"))
    assert sorted(totals.get_county_rent_table(spark, output).read().collect()) == [
        ("03001", 2007, 900, 4, 0),
        ("03003", 2007, None, 2, 1),
    ]


def test_tract_gini_upserts_revision_and_ignores_late_arriving_original(
    spark, feed, output
):
    incomes = [5000, *BIN_EDGES]
    revised_at = RELEASED_AT + timedelta(days=400)
    feed(
        inbox.tract_gini,
        survey_persons=[
            make_person_row(*serial_and_income)
            for serial_and_income in enumerate(incomes)
        ],
        survey_persons_2018=[],
        tract_bins=[
            make_tract_row(1, row_no=1),
            make_tract_row(2, row_no=2, issued_at=revised_at),
        ],
    )
    revision = make_tract_row(1, row_no=3, issued_at=revised_at, e05="N")
    late_original = make_tract_row(2, [9] + [0] * 15, row_no=4)
    feed(inbox.tract_gini, tract_bins=[revision, late_original])
    stored = collect_by_key(tracts.get_tract_gini_table(spark, output).read(), "row_no")
    assert {row_no: row.gini_w for row_no, row in stored.items()} == {
        2: pytest.approx(brute_force.gini((income, 1) for income in incomes)),
        3: None,
    }


def test_intake_groups_by_release_week_regardless_of_session_time_zone(
    spark, tmp_path, output
):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.shuffle.partitions", "2")
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    sunday_night = datetime(2010, 1, 3, 23, 59, 59, 999999)
    monday = datetime(2010, 1, 4)
    append_raw_rows(
        tmp_path,
        "survey_persons",
        [
            make_person_row(1, None, issued_at=monday),
            make_person_row(2, 5, countyfip=0),
        ],
    )
    query = inbox.intake_monitor(
        auckland_session, str(tmp_path), output, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        late_rows = [
            make_person_row(3, 9999999, issued_at=sunday_night),
            make_person_row(1, 5, issued_at=monday),
        ]
        append_raw_rows(tmp_path, "survey_persons", late_rows)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(totals.get_intake_table(spark, output).read().collect()) == [
        (date(2009, 12, 28), "03", 1, 1, 0),
        (date(2010, 1, 4), "03", 2, 1, 0),
        (date(2019, 9, 9), "03", 1, 0, 1),
    ]


def test_intake_caps_state_store_partitions_without_modifying_caller_session(
    spark, tmp_path, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "300")
    append_raw_rows(tmp_path, "survey_persons", [make_person_row(1, 5)])
    inbox.intake_monitor(session, str(tmp_path), output).awaitTermination()
    assert len(list(tmp_path.glob("output/weekly_intake/progress/state/0/[0-9]*"))) == 8
    assert session.conf.get("spark.sql.shuffle.partitions") == "300"


def test_small_state_session_inherits_caller_config(spark):
    session = spark.newSession()
    settings = {
        "spark.sql.files.maxPartitionBytes": "7m",
        limits.MAX_BROADCAST_ROWS: "5",
    }
    for name, value in {**settings, "spark.sql.shuffle.partitions": "300"}.items():
        session.conf.set(name, value)
    assert {
        **settings,
        "spark.sql.shuffle.partitions": "8",
    }.items() <= build_small_state_session(session).conf.getAll.items()


def test_household_ledger_stores_only_keys_and_row_numbers(spark, feed, output):
    feed(
        inbox.household_dedupe,
        survey_persons=[
            make_person_row(1, 100, row_no=5),
            make_person_row(None, 200, row_no=6),
        ],
    )
    feed(
        inbox.household_dedupe,
        survey_persons=[
            make_person_row(1, 101, row_no=7),
            make_person_row(None, 201, row_no=2),
        ],
    )
    stored = collect_by_key(households.read_stored_households(spark, output), "serial")
    assert {serial: row.hhincome for serial, row in stored.items()} == {
        1: 100,
        None: 201,
    }
    ledger = spark.read.parquet(f"{output}/households/ledger/current")
    assert set(ledger.columns) == {"source", "sample_id", "serial", "row_no", "bucket"}


def test_median_ledger_stores_only_columns_needed_for_retraction(spark, feed, output):
    feed(inbox.state_bin_medians, survey_persons=[make_person_row(1, 100, row_no=5)])
    feed(
        inbox.state_bin_medians,
        survey_persons=[make_person_row(1, 300, statefip=7, row_no=2)],
    )
    assert households.get_bin_median_table(spark, output).read().collect() == [
        (2010, "07", 1, 1, 300, 300)
    ]
    ledger = spark.read.parquet(f"{output}/state_bin_medians/ledger/current")
    assert not {"fips", "ownershp", "rooms", "housing_cost"} & set(ledger.columns)
