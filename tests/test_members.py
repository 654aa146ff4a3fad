"""Tests for household member aggregations and their shuffle counts, using synthetic data."""

import re

import pytest

from ginigrid.analysis import composition, distribution, members, poverty
from ginigrid.limits import MAX_ROWS_PER_WINDOW
from ginigrid.session import clone_session
from ginigrid.sources import survey
from tests.building import collect_by_key, make_df, make_person_row, make_raw_df


def make_main_vintage(spark, rows):
    return {"survey_persons": make_raw_df(spark, "survey_persons", rows).repartition(3)}


@pytest.fixture
def shuffles_by_household(capsys):
    def count_shuffles(df):
        capsys.readouterr()
        df.explain()
        return len(
            re.findall(r"Exchange hashpartitioning\(sample_id", capsys.readouterr().out)
        )

    return count_shuffles


@pytest.mark.parametrize("session, shuffles", [("spark", 1), ("spark_at_scale", 2)])
def test_persons_are_shuffled_once_unless_household_is_skewed(
    request, session, shuffles, shuffles_by_household
):
    rows = [
        make_person_row(1, 100, pernum=2, age=5, perwt=2.0),
        make_person_row(1, 200, age=None, educ=9, perwt=0.0),
        make_person_row(1, 300, age=70, empstat=1),
        make_person_row(1, 400, pernum=None, age=65, empstat=1, perwt=4.0),
        make_person_row(1, 500, pernum=None, age=3),
        make_person_row(None, None, pernum=3, age=40, row_no=9),
        make_person_row(None, None, pernum=3, age=40, row_no=9),
        make_person_row(None, 600, pernum=4, row_no=10),
    ]
    households_df = members.households_with_members(
        make_main_vintage(request.getfixturevalue(session), rows)
    )
    assert shuffles_by_household(households_df) == shuffles
    composition_df = households_df.select(
        "serial",
        "hhincome",
        "n_persons",
        "n_children",
        "n_seniors",
        "n_employed",
        "head_age",
        "head_educ",
        "n",
        "weight",
        "min_weight",
        "max_weight",
        "child_weight",
    )
    assert collect_by_key(composition_df, "serial") == {
        1: (1, 100, 3, 1, 1, 1, None, 9, 2, 6, 2, 4, 2),
        None: (None, None, 2, 0, 0, 0, None, None, 2, 2, 1, 1, 0),
    }


def test_household_types_are_aggregated_by_income_before_gini(spark, monkeypatch):
    rows = [
        (
            year,
            "03",
            income,
            3.0 if (year, age, income) == (2007, 70, 30) else 1.0,
            age,
            5,
            1,
        )
        for year in (2006, 2007)
        for age in (20, 70)
        for income in (10, 30)
    ]
    schema = "year int, state string, hhincome bigint, hhwt double, head_age int, head_educ int, n_persons int"
    row_counts = []
    original_gini = composition.weighted_gini
    monkeypatch.setattr(
        composition,
        "weighted_gini",
        lambda df, keys: row_counts.append(df.count()) or original_gini(df, keys),
    )
    change = collect_by_key(
        composition.decompose_gini_changes(make_df(spark, schema, rows)), "state"
    )["03"]
    # 2 years x 2 areas x 2 incomes x 2 composition mixes.
    assert row_counts == [16]
    assert (change.gini_base, change.gini, change.gini_fixed_mix) == pytest.approx(
        (1 / 4, 4 / 21, 5 / 24)
    )


def test_poverty_rates_shuffle_persons_once(spark, shuffles_by_household, monkeypatch):
    shuffle_counts, original_store = [], poverty.store
    monkeypatch.setattr(
        poverty,
        "store",
        lambda df, label: shuffle_counts.append(shuffles_by_household(df))
        or original_store(df, label),
    )
    rows = [
        make_person_row(1, 10),
        make_person_row(2, 100),
        make_person_row(3, 100),
        make_person_row(4, 100),
        make_person_row(1, 900),
    ]
    nation = collect_by_key(
        poverty.compute_poverty_rates(make_main_vintage(spark, rows)), "level"
    )["nation"]
    assert shuffle_counts == [1]
    assert (
        nation.n_persons,
        nation.poverty_line,
        nation.poverty_rate,
        nation.poverty_gap,
    ) == pytest.approx((4, 50, 25, 20))


@pytest.mark.parametrize("huge", [1, None])
def test_only_skewed_household_is_shuffled_twice(spark, monkeypatch, huge):
    dedup_input_counts = []
    original_distinct = survey.distinct_persons
    monkeypatch.setattr(
        survey,
        "distinct_persons",
        lambda df: dedup_input_counts.append(df.count()) or original_distinct(df),
    )
    rows = [
        make_person_row(huge, 10),
        *[make_person_row(huge, 900)] * 29,
        make_person_row(2, 100),
        make_person_row(3, 100),
        make_person_row(3, 5),
        make_person_row(huge, 100, sample_id=7),
    ]
    session = clone_session(spark, {MAX_ROWS_PER_WINDOW: "20"})
    nation = collect_by_key(
        poverty.compute_poverty_rates(make_main_vintage(session, rows)), "level"
    )["nation"]
    assert dedup_input_counts == [30]
    assert (
        nation.n_persons,
        nation.poverty_line,
        nation.poverty_rate,
        nation.poverty_gap,
    ) == pytest.approx((4, 50, 25, 20))


def test_equivalised_ginis_shuffle_persons_once(
    spark, shuffles_by_household, monkeypatch
):
    shuffle_counts = []
    original_merge = distribution.merge_groups
    monkeypatch.setattr(
        distribution,
        "merge_groups",
        lambda df, keys: shuffle_counts.append(shuffles_by_household(df))
        or original_merge(df, keys),
    )
    rows = [
        *(make_person_row(1, 20, pernum=person_no) for person_no in (1, 2, 3, 4, 4)),
        make_person_row(2, 60),
    ]
    (state,) = distribution.compute_equivalised_ginis(
        make_main_vintage(spark, rows)
    ).collect()
    assert shuffle_counts == [1]
    assert (state.n_persons, state.mean_income, state.gini) == pytest.approx(
        (5, 20, 0.4)
    )


def test_equivalised_ginis_materialize_only_required_columns(spark, monkeypatch):
    materialized_columns = []
    original_gini = distribution.weighted_gini
    monkeypatch.setattr(
        distribution,
        "weighted_gini",
        lambda df, keys: materialized_columns.append(df.columns)
        or original_gini(df, keys),
    )
    rows = [
        make_person_row(1, 10),
        make_person_row(2, 10, perwt=3.0),
        make_person_row(3, 60),
    ]
    (state,) = distribution.compute_equivalised_ginis(
        make_main_vintage(spark, rows)
    ).collect()
    assert materialized_columns == [["year", "state", "value", "n", "weight"]]
    assert (state.n_persons, state.mean_income, state.gini) == pytest.approx(
        (3, 20, 0.4)
    )
