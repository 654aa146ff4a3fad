"""Tests for reading GDP years from headers and merging editions. All data is synthetic."""

import shutil

import pytest

from ginigrid.cli import main
from ginigrid.errors import LayoutError
from ginigrid.jobs.county_tables import county_panel_job
from ginigrid.jobs.gdp_editions import merge_edition, get_gdp_table
from ginigrid.plans.counties import county_panel, harmonise_county_boundaries
from ginigrid.plans.steps.reading import all_industry_cells
from ginigrid.sources import gdp
from ginigrid.sources.delivered_files import SourceFiles
from tests.building import (
    make_count_cells,
    append_raw_rows,
    snapshot_file_mtimes,
    make_raw_df,
)

HEADER = (
    "GeoFIPS,GeoName,Region,TableName,LineCode,IndustryClassification,Description,Unit"
)


def make_gdp_line(fips, *values, code=1):
    return ",".join(
        map(
            str,
            [f' "{fips}","A, B",1,T,{code},"...","All industry total","U"', *values],
        )
    )


def write_edition(path, years, *lines):
    path.write_text(
        "\n".join([",".join(map(str, [HEADER, *years])), *lines, '"Note: made up"'])
    )


@pytest.mark.parametrize(
    "build", [county_panel_job, county_panel, harmonise_county_boundaries]
)
def test_panel_includes_gdp_for_newly_published_year(
    spark, awkward_data, tmp_path, build
):
    data_dir = str(shutil.copytree(awkward_data, tmp_path / "data"))
    county_row = {
        "file_name": "new_county.csv",
        "year": "2021",
        "statea": "03",
        "countya": "777",
    }
    append_raw_rows(
        data_dir, "county_bins_late", [county_row | make_count_cells([1] * 16)]
    )
    edition_lines = [
        f"{HEADER},2020,2021",
        make_gdp_line("03777", 20 * 10**6, 21 * 10**6),
    ]
    append_raw_rows(
        data_dir,
        "gdp_lines",
        [
            {"row_no": row_no, "line_text": text}
            for row_no, text in enumerate(edition_lines, 10**9)
        ],
    )
    new_year_df = (
        build(spark, data_dir).filter("year > 2018").select("year", "fips", "real_gdp")
    )
    assert new_year_df.collect() == [(2021, "03777", 21)]


def test_missing_header_falls_back_to_default_years_with_warning(spark, caplog):
    rows = [{"line_text": make_gdp_line("03001", 1, 2)}]
    cells_df = gdp.explode_year_cells(
        gdp.parse_lines(make_raw_df(spark, "gdp_lines", rows))
    ).filter("cell IS NOT NULL")
    assert (
        sorted(cells_df.select("year", "cell").collect()) == [(2001, "1"), (2002, "2")]
        and "no header" in caplog.text
    )
    with pytest.raises(LayoutError, match="row 1 of gdp_lines has no year"):
        gdp.parse_lines(
            make_raw_df(
                spark, "gdp_lines", [{"line_text": f"{HEADER},First,Last"}, *rows]
            )
        )


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 1, 2)])
def test_merge_edition_is_order_independent_and_idempotent(spark, tmp_path, order):
    write_edition(
        tmp_path / "1.csv",
        [2001, 2002, 2003],
        make_gdp_line("03001", 11, 12, 13),
        make_gdp_line("03005", 5),
    )
    write_edition(
        tmp_path / "2.csv",
        [2002, 2003],
        make_gdp_line("03001", "(D)", 23),
        make_gdp_line("3001", 0, 0),
        make_gdp_line("3001", 0, code="x"),
    )
    write_edition(tmp_path / "3.csv", [2004, 2003], make_gdp_line("03001", 34, 33))
    write_edition(tmp_path / "4.csv", [], make_gdp_line("03001"))
    for edition in order:
        merge_edition(
            SourceFiles(spark, str(tmp_path), f"{edition}.csv"),
            edition,
            f"{tmp_path}/out",
        )
    mtimes_before = snapshot_file_mtimes(tmp_path / "out")
    command = ["merge-edition", f"--files={tmp_path}", f"--output={tmp_path}/out"]
    assert [
        main([*command, f"--pattern={edition}.csv", f"--edition={edition}"])
        for edition in (1, 4)
    ] == [0, 1]
    assert snapshot_file_mtimes(tmp_path / "out") == mtimes_before
    assert sorted(get_gdp_table(spark, f"{tmp_path}/out").read().collect()) == [
        ("03001", 1, 2001, 1, 11, None, None, None),
        ("03001", 1, 2002, 2, None, "D", 1, 12),
        ("03001", 1, 2003, 3, 33, None, 2, 23),
        ("03001", 1, 2004, 3, 34, None, None, None),
        ("03005", 1, 2001, 1, 5, None, None, None),
        ("03005", 1, 2002, 1, None, None, None, None),
        ("03005", 1, 2003, 1, None, None, None, None),
    ]
