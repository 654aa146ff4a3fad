"""Tests for table versioning and read consistency after failed or interrupted overwrites."""

from pathlib import Path

import pytest
from ginigrid.sources.csv_tables import read_csv, write_csv
from ginigrid.sources.rents import read_county_rents
from ginigrid.sources.stored_tables import replace_table
from ginigrid.sources.tables import read_table
from ginigrid.storage import StoragePath
from ginigrid.versions import Versions

TABLE = "survey_persons"


def write_persons(path, *serials):
    path.write_text(
        "YEAR,SAMPLE,SERIAL,STATEFIP,HHINCOME,HHWT\n"
        + "".join(f"2010,1,{n},3,5,1\n" for n in serials)
    )


def collect_serials(df):
    return sorted(row.serial for row in df.collect())


def test_versions_are_ordered_numerically(spark, tmp_path):
    store = Versions(spark, f"{tmp_path}/odd [name]")
    assert store.current() is None and store.stored() == []
    for _ in range(12):
        store.publish(latest := store.begin())
        assert store.current() == latest


def test_failed_write_preserves_existing_csv_and_parquet_data(spark, tmp_path):
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "if(id = 3, raise_error('made-up failure'), id) AS id"
    )
    readers = {
        write_csv: lambda path: read_csv(spark, path, "id bigint"),
        replace_table: spark.read.parquet,
    }
    for write, read in readers.items():
        path = f"{tmp_path}/{write.__name__}"
        write(spark.range(7, 9), path)
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df, path)
        assert sorted(read(path).collect()) == [(7,), (8,)]


def test_failure_between_moves_keeps_old_data_readable_until_next_write(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/table"
    original_move_to = StoragePath.move_to
    write_csv(spark.range(1), path)

    def fail_on_second_move(self, destination):
        if destination == path:
            raise OSError("connection lost")
        original_move_to(self, destination)

    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(StoragePath, "move_to", fail_on_second_move)
            write_csv(spark.range(5, 6), path)
        assert read_csv(spark, path, "id bigint").collect() == [(0,)]
    write_csv(spark.range(9, 10), path)
    assert read_csv(spark, path, "id bigint").collect() == [(9,)]
