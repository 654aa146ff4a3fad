"""Test each source's cleaning rules on synthetic and deliberately malformed rows."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ginigrid.errors import LayoutError
from ginigrid.plans.steps.reading import extract_households
from ginigrid.sources import county_bins, gdp, profiles, rents, survey, tracts
from ginigrid.sources.csv_tables import read_csv, nullify_non_finite, write_csv
from tests.building import (
    RELEASED_AT,
    collect_by_key,
    append_raw_rows,
    make_df,
    make_person_row,
    make_raw_df,
    make_stata_bytes,
    make_tract_row,
)


def make_vintages(spark, rows):
    return {name: make_raw_df(spark, name, rows) for name in survey.VINTAGES}


def test_income_filter_defaults_to_2018_and_runs_after_deduplication(spark):
    rows = [
        make_person_row(1, -5),
        make_person_row(1, 700),
        make_person_row(2, 9999999),
        make_person_row(3, 0, countyfip=None),
    ]
    households_df = survey.households(make_vintages(spark, rows)).select(
        "source", "serial", "hhincome", "fips"
    )
    assert sorted(households_df.collect()) == [
        ("survey_persons", 1, -5, "03001"),
        ("survey_persons", 2, None, "03001"),
        ("survey_persons", 3, 0, None),
        ("survey_persons_2018", 3, 0, None),
    ]
    assert (
        survey.households(make_vintages(spark, rows), screened=survey.VINTAGES).count()
        == 2
    )
    assert survey.households(make_vintages(spark, rows), screened=[]).count() == 6


def test_household_year_comes_from_first_row(spark):
    rows = [
        make_person_row(1, 10, 2007),
        make_person_row(1, 20, 2006, sample_id=200701),
        make_person_row(2, 30, 2006),
    ]
    vintages = {"survey_persons": make_raw_df(spark, "survey_persons", rows)}
    for year, incomes in {2006: [30], 2007: [10], 2008: []}.items():
        result = survey.get_households_for_years(
            vintages, F.col("year") == year
        ).collect()
        assert [row.hhincome for row in result] == incomes


def test_years_follow_binary_file_name_order_and_file_count_mismatch_is_logged(
    spark, caplog
):
    file_names = [
        "a_with_ann.csv",
        "B_with_ann.csv",
        "é_with_ann.csv",
        "a_WITH_ANN.csv",
    ]
    early_bins_df = make_raw_df(
        spark, "county_bins_early", [{"file_name": name} for name in file_names]
    )
    expected_years = {
        "B_with_ann.csv": 2006,
        "a_with_ann.csv": 2007,
        "é_with_ann.csv": 2008,
    }
    assert (
        dict(
            county_bins.EARLY_FILES.tag(early_bins_df)
            .select("file_name", "year")
            .collect()
        )
        == expected_years
    )
    assert (
        "expected 4 early county bin files named *with_ann.csv but found 3"
        in caplog.text
    )


def test_manifest_overrides_file_name_order(spark, caplog):
    rows = [
        {"file_name": name, "c001": "3001", "c054": "2e+05"}
        for name in ("a.csv", "b.txt")
    ]
    measures = profiles.parse_measures(
        make_raw_df(spark, "county_profiles", rows), {"b.txt": 2015}
    )
    assert measures.select("year", "fips", "total_population").collect() == [
        (2015, "03001", 2e5)
    ]
    assert not caplog.text


def test_profile_with_too_few_columns_raises_layout_error(spark):
    truncated_df = make_raw_df(spark, "county_profiles", []).drop(
        "c259", "c260", "c261", "c262"
    )
    with pytest.raises(LayoutError, match="259 positions, but the input has 258"):
        profiles.parse_measures(truncated_df)


def test_rent_parsing_uses_file_header_and_year_specific_fips_column(spark):
    headers = {
        "old.csv": "\N{BYTE ORDER MARK}FIPS,fips2010, Rent50_2",
        "new.csv": "rent50_2,fips,FIPS2010",
    }
    lines = [("old.csv", f"100199999,200199999,{rent}") for rent in (700, 900)]
    lines += [
        ("new.csv", "800,100199999,200199999"),
        ("new.csv", "1,x,300100001"),
        ("new.csv", ",x,300100002"),
    ]
    files = make_df(spark, "file_name string, header_text string", headers.items())
    layouts = rents.parse_file_layouts(files, {"old.csv": 2012, "new.csv": 2013})
    parsed = rents.parse_lines(
        make_df(spark, "file_name string, line_text string", lines), layouts
    )
    assert sorted(rents.aggregate_county_rents(rents.rent_areas(parsed)).collect()) == [
        ("01001", 2012, 900, 2, 0),
        ("02001", 2013, 800, 1, 0),
        ("03001", 2013, None, 2, 1),
    ]


def test_gdp_is_in_billions_and_suppressed_values_become_null(spark):
    cells = ",".join(["1"] * 6 + ["2500000", "(D)"])
    areas = [
        ' "00000","United States"',
        ' "11000","A State"',
        '11000,"Repeated, later"',
    ]
    rows = [
        {"line_text": f'{area},1,T,1,"...","All industry total","U",{cells}'}
        for area in areas
    ]
    result = collect_by_key(
        gdp.real_gdp(make_raw_df(spark, "gdp_lines", rows)), "fips", "year"
    )
    expected = {
        ("11000", year): 2.5 if year == 2007 else None for year in range(2007, 2019)
    }
    assert {key: row.real_gdp for key, row in result.items()} == expected


def test_late_arriving_original_does_not_overwrite_revision(spark):
    revision = make_tract_row(
        1, issued_at=RELEASED_AT + timedelta(days=1), e01="-4", e02="(X)"
    )
    rows = [
        revision,
        make_tract_row("000001"),
        make_tract_row(1, year="Data File Year"),
    ]
    (current,) = tracts.get_current_tracts(
        make_raw_df(spark, "tract_bins", rows)
    ).collect()
    assert (current.geoid, current.row_no, current.n_households) == (
        "03001000001",
        1,
        None,
    )
    assert current.counts == [None, None] + [1] * 14


def test_csv_round_trip_preserves_precision_and_nullifies_non_finite_values(
    spark, tmp_path
):
    schema = "id bigint, text string, x double"
    rows = [
        (2**63 - 1, ' 007, "Å" ', 0.1 + 0.2),
        (-1, None, None),
        (0, "a", math.nan),
        (1, "b", -math.inf),
    ]
    write_csv(
        nullify_non_finite(make_df(spark, schema, rows)).repartition(3), str(tmp_path)
    )
    expected = [rows[1], (0, "a", None), (1, "b", None), rows[0]]
    assert sorted(read_csv(spark, str(tmp_path), schema).collect()) == expected
    lines_per_file = [path.read_text().splitlines() for path in tmp_path.glob("*.csv")]
    assert all(lines[0] == "id,text,x" for lines in lines_per_file) and any(
        "-1,," in lines for lines in lines_per_file
    )


def test_csv_preserves_non_finite_values_by_default(spark, tmp_path):
    write_csv(
        make_df(spark, "id int, x double", [(1, math.nan), (2, -math.inf)]),
        str(tmp_path),
    )
    first, second = sorted(read_csv(spark, str(tmp_path), "id int, x double").collect())
    assert math.isnan(first.x) and second.x == -math.inf


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,two\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("A,B\n1,2\n")
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="bad.csv"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_deduplication_keeps_first_record_of_lowest_file_id_with_large_ids(
    spark, tmp_path
):
    serials_and_incomes = {
        2**63 - 1: ([1, 2, 3], [10, 20, 30]),
        2**63 - 2: ([4, 2, 2], [40, 21, 22]),
        2**31: ([5, 5, 1], [9999999, 50, 11]),
        -(2**40): ([4], [-1]),
    }
    append_raw_rows(
        tmp_path,
        "stata_extracts",
        [
            {
                "file_id": file_id,
                "file_name": f"{file_id}.dta",
                "file_bytes": make_stata_bytes(
                    {"serial": serials, "hhincome": incomes}
                ),
            }
            for file_id, (serials, incomes) in serials_and_incomes.items()
        ],
    )
    result = extract_households(spark, str(tmp_path)).select(
        "serial", "hhincome", "file_id", "record_no"
    )
    assert sorted(result.collect()) == [
        (1, 11, 2**31, 3),
        (2, 21, 2**63 - 2, 2),
        (3, 30, 2**63 - 1, 3),
    ]
