"""End-to-end CLI tests, from synthetic CSV and Stata source files to the panel."""

import csv
import gzip
import json
import re

import pyarrow.parquet as pq
import pytest

from ginigrid.cli import main
from ginigrid.jobs.full_build import build_panel
from ginigrid.sources.tables import get_table_path
from tests.building import append_raw_rows, make_stata_bytes, make_tract_row


def write_csv_rows(path, rows):
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([list(rows[0]), *(row.values() for row in rows)])


def write_source_files(data_dir, output_dir):
    """Export the raw tables in their source file formats and return the glob pattern for each table."""

    def prepare_table(name):
        (output_dir / name).mkdir()
        table = pq.read_table(get_table_path(data_dir, name))
        return (
            table.sort_by("row_no").drop_columns("row_no")
            if "row_no" in table.column_names
            else table
        )

    for name in ("county_bins_early", "county_bins_late", "county_profiles"):
        rows_by_file = {}
        for row in prepare_table(name).to_pylist():
            rows_by_file.setdefault(row.pop("file_name"), []).append(row)
        for file_name, rows in rows_by_file.items():
            write_csv_rows(output_dir / name / file_name, rows)

    persons = prepare_table("survey_persons").rename_columns({"sample_id": "sample"})
    person_rows = persons.rename_columns(
        [name.upper() for name in persons.column_names]
    ).to_pylist()
    write_csv_rows(output_dir / "survey_persons" / "1.csv", person_rows[:1000])
    write_csv_rows(output_dir / "survey_persons" / "2.csv", person_rows[1000:])
    persons_2018 = (
        prepare_table("survey_persons_2018")
        .drop_columns("issued_at")
        .rename_columns({"sample_id": "sample"})
    )
    (output_dir / "survey_persons_2018" / "2018.dta").write_bytes(
        make_stata_bytes(persons_2018.to_pandas())
    )
    write_csv_rows(
        output_dir / "rural_codes" / "codes.csv",
        prepare_table("rural_codes").to_pylist(),
    )

    gdp_lines = [
        row["line_text"] or "" for row in prepare_table("gdp_lines").to_pylist()
    ]
    (output_dir / "gdp_lines" / "all.csv").write_text("\n".join(gdp_lines))
    rent_lines = prepare_table("rent_lines").to_pylist()
    for file in prepare_table("rent_files").to_pylist():
        file_lines = [
            line["line_text"] or ""
            for line in rent_lines
            if line["file_name"] == file["file_name"]
        ]
        (output_dir / "rent_lines" / file["file_name"]).write_text(
            "\n".join([file["header_text"], *file_lines])
        )
    patterns = {
        path.name: "*" for path in output_dir.iterdir() if path.name != "rent_files"
    }
    return patterns | {"survey_persons_2018": "*.dta"}


def test_cli_list_query_job_and_merge_commands(spark, awkward_data, tmp_path, capsys):
    assert (
        main(["list"])
        == main(["query", "rural_urban_codes", f"--data={awkward_data}"])
        == 0
    )
    assert (
        main(
            ["job", "county_rent_job", f"--data={awkward_data}", f"--output={tmp_path}"]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("observed_gini", "intake_monitor", "123456", "med_rent_2br")
    )

    save_args = [
        "query",
        "rural_urban_codes",
        f"--data={awkward_data}",
        f"--save={tmp_path}/saved",
        "--format=csv",
    ]
    assert main(save_args) == 0 and list(tmp_path.glob("saved/*.csv"))
    assert main(save_args) == 1 and "already exists" in capsys.readouterr().err

    assert main(["query", "tract_year_gaps", f"--data={tmp_path}"]) == 1
    assert "has no table tract_bins" in capsys.readouterr().err
    append_raw_rows(tmp_path, "tract_bins", [make_tract_row(1)])
    assert (
        main(
            [
                "merge-tracts",
                f"--data={tmp_path}",
                f"--output={tmp_path}",
                "--delivery=first",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/tract_counts/current").count() == 1
