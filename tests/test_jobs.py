"""Tests for jobs that write tables: reruns, failure recovery, upserts and quarantining."""

import shutil
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from ginigrid import limits
from ginigrid.errors import (
    DuplicateKeyError,
    IncompleteOutputError,
    LayoutError,
    SetupError,
)
from ginigrid.jobs import county_tables, ingest, tract_deliveries
from ginigrid.jobs.county_tables import GINI_STAGE, PANEL_STAGE, RENT_STAGE, rebuild
from ginigrid.options import PanelOptions
from ginigrid.plans.steps.reading import extract_households
from ginigrid.session import clone_session
from ginigrid.sources.stored_tables import KeyedTable
from ginigrid.sources.survey import VINTAGES
from ginigrid.sources.tables import read_table
from ginigrid.storage import StoragePath
from tests.awkward_data import GDP_HEADER
from tests.building import (
    RELEASED_AT,
    collect_by_key,
    append_raw_rows,
    snapshot_file_mtimes,
    make_df,
    make_person_row,
    make_raw_df,
    make_stata_bytes,
    make_tract_row,
)


@pytest.fixture(scope="module")
def first_build(spark, awkward_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("built")
    assert rebuild(spark, awkward_data, str(output_dir)) == [
        "gini",
        "covariates",
        "rent",
        "panel",
    ]
    return output_dir


@pytest.fixture
def output(first_build, tmp_path):
    return str(shutil.copytree(first_build, tmp_path / "output"))


def test_rebuild_is_noop_when_up_to_date(spark, awkward_data, output):
    mtimes_before = snapshot_file_mtimes(output)
    assert rebuild(spark, awkward_data, output) == []
    assert snapshot_file_mtimes(output) == mtimes_before


def test_panel_stage_raises_when_upstream_output_is_missing(
    spark, awkward_data, tmp_path
):
    with pytest.raises(IncompleteOutputError, match="gini"):
        PANEL_STAGE.run(spark, awkward_data, str(tmp_path))


def test_new_input_reruns_only_dependent_stages(spark, awkward_data, output, tmp_path):
    data_dir = str(shutil.copytree(awkward_data, tmp_path / "data"))
    append_raw_rows(
        data_dir, "rural_codes", [{"row_no": -1, "fips": "3001", "rucc_2013": "8"}]
    )
    assert rebuild(spark, data_dir, output) == ["panel"]
    assert {
        row.rucc_2013
        for row in PANEL_STAGE.read(spark, output).filter("fips = '03001'").collect()
    } == {8}


@pytest.mark.parametrize(
    "options", [{"screened": ["2019"]}, {"breaks": [0.5]}, {"breaks": [0.5] * 15}]
)
def test_invalid_panel_options_are_rejected(options):
    with pytest.raises(SetupError):
        PanelOptions(**options)


def test_panel_stage_raises_on_duplicate_key_before_writing(
    spark, awkward_data, output
):
    row = GINI_STAGE.read(spark, output).filter("fips LIKE '0%'").first()
    unpadded_line = f"{row.fips[1:]},{row.year},1\n"
    Path(RENT_STAGE.path(output), "edited.csv").write_text(
        "fips,year,med_rent_2br\n" + 2 * unpadded_line
    )
    mtimes_before = snapshot_file_mtimes(PANEL_STAGE.path(output))
    with pytest.raises(DuplicateKeyError, match=row.fips):
        PANEL_STAGE.run(spark, awkward_data, output)
    assert snapshot_file_mtimes(PANEL_STAGE.path(output)) == mtimes_before


@pytest.mark.parametrize("partition", [[], ["year"]])
def test_next_upsert_recovers_from_failed_publish(
    spark, tmp_path, monkeypatch, partition
):
    schema = "year int, k int, x string"
    table = KeyedTable(spark, str(tmp_path), schema, ["year", "k"], partition)
    assert table.read().collect() == []
    table.upsert(
        make_df(
            spark,
            schema,
            [(2007, 1, "old"), (2007, 2, "kept"), (2008, 1, "other year")],
        )
    )

    def fail_mid_publish(self):
        # Deliberately corrupt the files that the upsert was about to replace.
        for path in Path(self.folder, "current", "year=2007" if partition else "").glob(
            "*.parquet"
        ):
            path.write_bytes(b"")
        raise OSError("connection lost")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(KeyedTable, "_publish", fail_mid_publish)
        table.upsert(make_df(spark, schema, [(2007, 1, None)]))
    mtimes_after_failure = snapshot_file_mtimes(tmp_path)
    expected = [(2007, 1, None), (2007, 2, "kept"), (2008, 1, "other year")]
    assert (
        sorted(table.read().collect()) == expected
        and snapshot_file_mtimes(tmp_path) == mtimes_after_failure
    )
    table.upsert(make_df(spark, schema, []))
    parquet_df = spark.read.parquet(f"{tmp_path}/current").select("year", "k", "x")
    assert sorted(table.read().collect()) == sorted(parquet_df.collect()) == expected


def test_reads_are_consistent_after_failed_publish_that_splits_and_empties_buckets(
    spark, tmp_path, monkeypatch
):
    session = clone_session(spark, {limits.MAX_ROWS_PER_BUCKET: "8"})
    schema = "year int, k int"
    table = KeyedTable(session, str(tmp_path), schema, ["year", "k"], ["year"], "k")
    table.upsert(
        make_df(session, schema, [(2007, 0), (2007, 50), (2008, 1), (None, 2)])
    )

    def fail_publish(self):
        raise OSError("connection lost")

    new_rows = [(2007, k) for k in range(1, 20)]
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(KeyedTable, "_publish", fail_publish)
        table.replace(
            make_df(session, schema, new_rows),
            removed=make_df(session, schema, [(2008, 1)]),
        )
    expected = Counter([(2007, 0), (2007, 50), (None, 2), *new_rows])
    assert Counter(table.read().collect()) == expected
    table.recover()
    assert (
        Counter(table.read().collect()) == expected
        and len(list(tmp_path.glob("current/year=2007/bucket=*"))) > 1
    )


@pytest.mark.parametrize("partitions", [[], ["year"]])
def test_bucket_emptied_during_split_has_no_stale_rows(spark, tmp_path, partitions):
    session = clone_session(spark, {limits.MAX_ROWS_PER_BUCKET: "8"})
    schema = "year int, k int"
    table = KeyedTable(session, str(tmp_path), schema, ["year", "k"], partitions, "k")
    old_rows, new_rows = (
        [(None, k) for k in keys] for keys in (range(8), range(100, 120))
    )
    table.replace(make_df(session, schema, old_rows))
    table.replace(
        make_df(session, schema, new_rows), removed=make_df(session, schema, old_rows)
    )
    assert Counter(table.read().collect()) == Counter(new_rows)


def test_upsert_preserves_existing_rows_in_null_partition(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "year int, k int", ["year", "k"], ["year"])
    for k in (1, 2):
        table.upsert(make_df(spark, table.schema, [(None, k)]))
    assert sorted(row.k for row in table.read().collect()) == [1, 2]


@pytest.mark.parametrize("position", [None, "k"])
def test_upsert_lists_only_affected_partitions(spark, tmp_path, monkeypatch, position):
    session = spark.newSession()
    listed_partitions = []
    original_matches = StoragePath.matches
    session.conf.set(limits.MAX_ROWS_PER_BUCKET, "4")
    table = KeyedTable(
        session,
        str(tmp_path),
        "year int, k int, x string",
        ["year", "k"],
        ["year"],
        position,
    )
    rows = {(year, k): "old" for year in (20, 200, 2007, 2008) for k in range(8)}
    table.upsert(make_df(session, table.schema, [(*key, x) for key, x in rows.items()]))

    def spy_matches(*args):
        matches = original_matches(*args)
        listed_partitions.extend(match.name.partition("/")[0] for match in matches)
        return matches

    monkeypatch.setattr(StoragePath, "matches", spy_matches)
    monkeypatch.setattr("ginigrid.sources.stored_tables._FOLDERS_PER_GLOB", 2)
    updates = {(200, 7): "new", (2008, 0): "new", (2009, 1): "new"}
    table.upsert(
        make_df(session, table.schema, [(*key, x) for key, x in updates.items()])
    )
    assert set(listed_partitions) == {"year=200", "year=2008"}
    assert sorted(table.read().collect()) == sorted(
        (*key, x) for key, x in (rows | updates).items()
    )


@pytest.mark.parametrize("order", ["aab", "bab"])
def test_merge_delivery_is_order_independent(spark, tmp_path, order):
    deliveries = {
        "a": [
            make_tract_row(1, row_no=5),
            make_tract_row(2, row_no=6),
            make_tract_row("rest", row_no=7),
            make_tract_row(3, statea=None, row_no=8),
        ],
        "b": [
            make_tract_row(
                1, row_no=1, issued_at=RELEASED_AT + timedelta(days=9), e01="N"
            ),
            make_tract_row(2, row_no=9, e01="4"),
        ],
    }
    for name in order:
        tract_deliveries.merge_delivery(
            make_raw_df(spark, "tract_bins", deliveries[name]), str(tmp_path), name
        )
    stored_df = (
        tract_deliveries.get_tract_table(spark, str(tmp_path))
        .read()
        .select("geoid", "row_no", "e01")
    )
    assert sorted(stored_df.collect()) == [
        ("03001000001", 1, None),
        ("03001000002", 9, 4),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/tract_counts_quarantine").select(
        "row_no", "delivery"
    )
    assert sorted(quarantine_df.collect()) == [(7, "a"), (8, "a")]


def test_redelivery_is_noop_and_update_rewrites_one_size_limited_bucket(
    spark, tmp_path
):
    session = spark.newSession()
    table_path = tmp_path / "tract_counts"
    session.conf.set(limits.MAX_ROWS_PER_BUCKET, "20")

    def merge_rows(rows):
        tract_deliveries.merge_delivery(
            make_raw_df(session, "tract_bins", rows), str(tmp_path), "delivery"
        )

    merge_rows([make_tract_row(tract_no) for tract_no in range(0, 90, 9)])
    all_rows = [
        make_tract_row(tract_no, row_no=100 + tract_no) for tract_no in range(90)
    ] + [make_tract_row(1, year=2011)]
    merge_rows(all_rows)
    bucket_sizes = [
        row["count"]
        for row in spark.read.parquet(f"{table_path}/current")
        .groupBy("year", "bucket")
        .count()
        .collect()
    ]
    assert sum(bucket_sizes) == 91 and max(bucket_sizes) <= 20

    mtimes_before = snapshot_file_mtimes(table_path)
    merge_rows([*all_rows, make_tract_row(5, row_no=0, e01="loses")])
    assert snapshot_file_mtimes(table_path) == mtimes_before
    merge_rows([make_tract_row(40, row_no=999, e01="7")])
    rewritten_files = (
        snapshot_file_mtimes(table_path / "current").items() - mtimes_before.items()
    )
    assert (
        len({path.parent for path, _ in rewritten_files if path.suffix == ".parquet"})
        == 1
    )
    stored_rows = collect_by_key(
        tract_deliveries.get_tract_table(spark, str(tmp_path)).read(), "year", "geoid"
    )
    assert len(stored_rows) == 91 and stored_rows[2010, "03001000040"].e01 == 7


def test_delivery_name_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(SetupError):
        tract_deliveries.merge_delivery(
            make_raw_df(spark, "tract_bins", []), str(tmp_path), "x/../.."
        )


def test_validation_splits_rows_and_quarantines_invalid_rows_unchanged(
    spark, awkward_data, tmp_path
):
    tract_deliveries.tract_bins_validation(spark, awkward_data, str(tmp_path))
    raw_df = read_table(spark, awkward_data, "tract_bins")
    valid_df = spark.read.parquet(f"{tmp_path}/valid_tracts")
    quarantine_df = spark.read.parquet(f"{tmp_path}/valid_tracts_quarantine").drop(
        "status"
    )
    assert valid_df.count() == valid_df.dropna().count() > 0
    assert sorted(quarantine_df.collect()) == sorted(
        raw_df.join(valid_df, "row_no", "left_anti").collect()
    )


def test_rent_ingest_partitions_by_year_and_quarantines_invalid_lines(
    spark, tmp_path, caplog
):
    rent_dir = tmp_path / "rent files"
    rent_dir.mkdir()
    (rent_dir / "b é.csv").write_text(
        'rent50_2,AreaName,fips\r\n800,"Å, part",300100002\r\nSource: made up\r\n'
    )
    (rent_dir / "a.csv").write_text(
        "\N{BYTE ORDER MARK}FIPS,Rent50_2\n0300199999,$7\nFIPS,Rent50_2\n"
    )
    (rent_dir / "a.txt").write_text("fips,rent50_2\n1,1\n")
    areas_df = ingest.ingest_rent_folder(spark, str(rent_dir), str(tmp_path))
    assert sorted(
        areas_df.select("year", "area_code", "fips", "area_name", "rent_2br").collect()
    ) == [
        (2007, "0300199999", "03001", None, None),
        (2008, "0300100002", "03001", "Å, part", 800),
    ]
    assert sorted(path.name for path in tmp_path.glob("rent_areas/year=*")) == [
        "year=2007",
        "year=2008",
    ]
    quarantined_rows = spark.read.parquet(f"{tmp_path}/rent_areas_quarantine").collect()
    assert sorted(quarantined_rows) == [
        ("a.csv", "FIPS,Rent50_2"),
        ("b é.csv", "Source: made up"),
    ]
    assert "expected 12 rent files" in caplog.text


@pytest.mark.parametrize(
    ("name", "content"), [("_b.csv", "fips,rent50_2\n300100001,2\n"), ("b.csv", "")]
)
def test_file_skipped_by_spark_raises_with_file_name_and_does_not_shift_years(
    spark, tmp_path, name, content
):
    (tmp_path / name).write_text(content)
    for valid_name in ("A.csv", "c[1].csv"):
        (tmp_path / valid_name).write_text("fips,rent50_2\n300100001,1\n")
    with pytest.raises(LayoutError, match=name):
        ingest.ingest_rent_folder(spark, str(tmp_path))
    areas_df = ingest.ingest_rent_folder(
        spark, str(tmp_path), years={"A.csv": 2007, "c[1].csv": 2009}
    )
    assert sorted(row.year for row in areas_df.collect()) == [2007, 2009]


def test_gdp_headers_and_footers_are_quarantined(spark, awkward_data, tmp_path):
    ingest.gdp_industry_long(spark, awkward_data, str(tmp_path))
    quarantined_rows = spark.read.parquet(
        f"{tmp_path}/gdp_by_industry_quarantine"
    ).collect()
    assert {row.line_text for row in quarantined_rows} == {
        GDP_HEADER,
        "GeoFIPS,GeoName,Region",
        '"Note: made up"',
        None,
    }


def test_corrupt_extract_is_quarantined_and_valid_extracts_are_ingested(
    spark, tmp_path
):
    first_extract = make_stata_bytes(
        {"sample": [1, 1, 1], "serial": [1, 1, 2], "hhincome": [10, 11, 9999999]}
    )
    second_extract = make_stata_bytes(
        {"SERIAL": [1, 2, 3], "SAMPLE": [1, 1, 1], "HHINCOME": [12, 20, 30]}
    )
    files = {1: first_extract, 2: first_extract[:-3], 3: second_extract}
    rows = [
        {"file_id": i, "file_name": f"{i}.dta", "file_bytes": content}
        for i, content in files.items()
    ]
    append_raw_rows(tmp_path, "stata_extracts", rows)
    records = collect_by_key(
        ingest.stata_extract_ingest(spark, str(tmp_path), str(tmp_path)),
        "file_id",
        "record_no",
    )
    assert [records[key].hhincome for key in sorted(records)] == [
        10,
        11,
        9999999,
        12,
        20,
        30,
    ]
    (quarantined_row,) = spark.read.parquet(
        f"{tmp_path}/extract_persons_quarantine"
    ).collect()
    assert quarantined_row.file_name == "2.dta" and quarantined_row.problem
    assert sorted(
        extract_households(spark, str(tmp_path)).select("serial", "hhincome").collect()
    ) == [(1, 10), (3, 30)]


def test_rerun_overwrites_only_target_table(spark, awkward_data, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    ingest.survey_vintage_union(spark, awkward_data, str(tmp_path))
    for table_name in ("survey_persons", "survey_persons_2018"):
        append_raw_rows(tmp_path, table_name, [make_person_row(1, 5, 2018)])
    assert ingest.survey_vintage_union(spark, str(tmp_path), str(tmp_path)).count() == 2
    assert [path.name for path in tmp_path.glob("persons/year=*")] == ["year=2018"]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_job_does_not_overwrite_unmanaged_directory(spark, awkward_data, tmp_path):
    user_file = tmp_path / "county_rent" / "mine.csv"
    user_file.parent.mkdir()
    user_file.write_text("kept")
    with pytest.raises(SetupError, match="did not write"):
        county_tables.county_rent_job(spark, awkward_data, str(tmp_path))
    assert user_file.read_text() == "kept"
