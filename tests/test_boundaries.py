"""Tests for harmonizing rents and GDP across synthetic recoded, split and combined counties."""

from collections import defaultdict

import pytest

from ginigrid.analysis import area_links, boundaries
from ginigrid.plans import counties
from ginigrid.sources import crosswalk as crosswalks
from ginigrid.sources.crosswalk import get_combined_area_members
from ginigrid.sql_definitions import build_sql_definition
from tests.building import collect_by_key, make_df, make_raw_df
from tests.comparing import run_duckdb_sql

RENT_LINE_SCHEMA = (
    "year int, area_code string, old_code string, new_code string, rent_2br double"
)


@pytest.fixture(scope="module")
def coded(spark):
    """Rents by area code, with county 03002 split into 03001 (two areas) and 03003 (one area)."""
    code_mapping = {
        "0300200001": "0300100001",
        "0300200002": "0300100002",
        "0300200003": "0300300003",
    }
    lines = [
        (2008, old, old, None, rent) for old, rent in zip(code_mapping, (700, 900, 650))
    ]
    lines += [(2014, new, old, new, 1000) for old, new in code_mapping.items()] * 2
    lines += [
        (2015, "0300900003", "0300200003", "0300900003", 1),
        (2008, None, None, None, 5),
    ]
    lines += [(2008, "0300500001", "0300500001", None, rent) for rent in (500, None)]
    return boundaries.aggregate_rents_by_area_code(
        make_df(spark, RENT_LINE_SCHEMA, lines)
    )


def test_early_rents_are_recoded_using_most_frequent_mapping(coded):
    rents_df = boundaries.harmonize_rents(
        coded, boundaries.build_area_crosswalk(coded)
    ).filter("year < 2015")
    assert sorted(rents_df.collect()) == [
        (2008, "03001", 900, "recoded"),
        (2008, "03003", 650, "recoded"),
        (2008, "03005", None, "reported"),
        (2014, "03001", 1000, "reported"),
        (2014, "03003", 1000, "reported"),
    ]


def test_gdp_allocation_preserves_totals(spark, coded):
    county_rows = [
        ("03001", "North County", 1),
        ("03003", "South County", 1),
        ("03011", "Elm County", 300),
        ("03013", "Port Ash city", 100),
        ("03015", "Elm County", 50),
        ("07011", "Elm County", 9),
    ]
    areas = [
        ("03002", "Old, A", 6),
        ("03811", "Elm + Port Ash, A*", 8),
        ("03015", "Elm, A", 1),
        ("03000", "A", 15),
    ]
    harmonized_df = boundaries.harmonize_gdp(
        make_df(
            spark,
            "fips string, geo_name string, real_gdp double, year int",
            [(*area, 2008) for area in areas],
        ),
        make_df(
            spark,
            "fips string, county_name string, population_2010 double",
            county_rows,
        ),
        boundaries.build_area_crosswalk(coded),
    )
    assert {
        fips: row[2:4] for fips, row in collect_by_key(harmonized_df, "fips").items()
    } == {
        "03000": (15, "reported"),
        "03001": (4, "recoded"),
        "03003": (2, "recoded"),
        "03011": (6, "combined"),
        "03013": (2, "combined"),
        "03015": (1, "reported"),
    }


def test_gdp_allocation_distinguishes_complete_and_incomplete_areas(spark, coded):
    county_rows = [
        ("03011", "Elm County", 300),
        ("03021", "Oak County", 50),
        ("03031", "Fir County", 70),
    ]
    areas = [
        ("03811", "Elm + Ash, A", 8),
        ("03821", "Oak + Yew, A", 5),
        ("03831", "Fir + Box, A", 3),
    ]
    members = [("3811", "3011", 300), ("03811 ", "03511", 100), ("03811", "03511", 999)]
    members += [("03831", "03031", 70), ("03831", None, 9)]
    crosswalk = [
        {"area_fips": area, "fips": fips, "population": n, "change": "combined"}
        for area, fips, n in members
    ]
    harmonized_df = boundaries.harmonize_gdp(
        make_df(
            spark,
            "fips string, geo_name string, real_gdp double, year int",
            [(*area, 2008) for area in areas],
        ),
        make_df(
            spark,
            "fips string, county_name string, population_2010 double",
            county_rows,
        ),
        boundaries.build_area_crosswalk(coded),
        get_combined_area_members(make_raw_df(spark, "county_crosswalk", crosswalk)),
    )
    assert {
        fips: row[2:] for fips, row in collect_by_key(harmonized_df, "fips").items()
    } == {
        "03011": (6, "combined", "03811", 0),
        "03511": (2, "combined", "03811", 0),
        "03021": (5, "incomplete_area", "03821", 1),
        "03031": (3, "incomplete_area", "03831", 1),
    }


def test_inferred_boundaries_harmonize_rents_and_only_fill_null_gdp(spark, sample_data):
    before = collect_by_key(counties.county_panel(spark, sample_data), "year", "fips")
    after = collect_by_key(
        counties.infer_county_boundaries(spark, sample_data), "year", "fips"
    )
    assert after.keys() == before.keys()

    lines = run_duckdb_sql(build_sql_definition("rent_areas"), sample_data).to_pylist()
    code_mapping = {
        line["old_code"]: line["new_code"] for line in lines if line["new_code"]
    }
    rents = defaultdict(list)
    for line in lines:
        code = line["new_code"] or code_mapping.get(
            line["area_code"], line["area_code"]
        )
        rents[line["year"], code[:5]].append(line["rent_2br"])
    for key, row in after.items():
        assert row.med_rent_2br == (
            None if None in rents[key] else max(rents[key], default=None)
        )

    changed_keys = [
        key for key in before if before[key].real_gdp != after[key].real_gdp
    ]
    assert {(before[key].real_gdp, after[key].gdp_basis) for key in changed_keys} <= {
        (None, "combined"),
        (None, "incomplete_area"),
    }
    assert (
        sum(after[key].gdp_basis == "combined" for key in changed_keys)
        > len(changed_keys) / 2
    )


@pytest.fixture(scope="module")
def links(spark):
    rows = [
        ("3002", "3001", "dissolved", 2009, 300),
        ("03002 ", "3003", "dissolved", 2009, 100),
        ("3002", "3003", "dissolved", 2009, 999),
        ("3004", "3005", "dissolved", None, None),
        ("3811", "3011", "combined", None, 50),
        ("3811", None, "combined", None, 50),
        ("3021", "3021", "ceded", None, 0),
        ("3021", "3023", "ceded", None, 0),
    ]
    columns = ("area_fips", "fips", "change", "last_year", "population")
    return crosswalks.parse_area_links(
        make_raw_df(
            spark, "county_crosswalk", [dict(zip(columns, row)) for row in rows]
        )
    )


def test_linked_gdp_uses_links_valid_for_year_and_is_null_for_unknown_shares(
    spark, links
):
    areas = [
        (2009, "03002", 8),
        (2009, "03001", 1),
        (2010, "03002", 5),
        (2009, "03004", 7),
    ]
    areas += [(2009, "03811", 4), (2009, "03021", 3)]
    panel_df = make_df(
        spark,
        "year int, fips string",
        [(2009, "03001"), (2009, "03005"), (2010, "03003")],
    )
    allocated_df = area_links.allocate_linked_gdp(
        make_df(spark, "year int, fips string, real_gdp double", areas), links, panel_df
    )
    assert sorted(
        allocated_df.select(
            "year", "fips", "real_gdp", *area_links.BASIS_COLUMNS[1:]
        ).collect()
    ) == [
        (2009, "03001", 7, "crosswalk", "03002", 1),
        (2009, "03003", 2, "crosswalk", "03002", 1),
        (2009, "03005", 7, "crosswalk", "03004", None),
        (2009, "03011", None, "crosswalk", "03811", 1),
        (2009, "03021", None, "crosswalk", "03021", 2),
        (2009, "03023", None, "crosswalk", "03021", 2),
        (2010, "03002", 5, "own", None, None),
    ]


def test_county_rent_is_max_of_linked_areas_regardless_of_share(spark, links):
    areas = [
        (2009, "03002", 800),
        (2009, "03001", 900),
        (2009, "03003", None),
        (2009, "03811", 500),
        (2009, "07001", 1),
    ]
    rents_df = area_links.aggregate_linked_rents(
        make_df(spark, "year int, fips string, med_rent_2br double", areas), links
    )
    assert sorted(row[1:] for row in rents_df.collect()) == [
        ("03001", 900, "crosswalk"),
        ("03003", None, "crosswalk"),
        ("03011", 500, "crosswalk"),
        ("07001", 1, "own"),
    ]
