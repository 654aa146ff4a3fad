"""Tests for column expressions, using synthetic and deliberately malformed values."""

import csv
import io
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ginigrid.functions import arithmetic, binned, cells, intervals
from tests import brute_force
from tests.building import make_df
from tests.comparing import approx_list


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


def assert_maps(spark, data_type, expression, expected):
    assert (
        dict(zip(expected, evaluate(spark, data_type, expected, expression)))
        == expected
    )


def parse_fields(spark, lines, num_fields):
    split_df = make_df(spark, "x string", zip(lines)).select(
        cells.split_csv(F.col("x")).alias("fields")
    )
    fields_df = split_df.select(
        *[cells.unquote(f"get(fields, {i})") for i in range(num_fields)]
    )
    return [list(row) for row in fields_df.collect()]


def test_parse_double_accepts_only_ascii_decimals(spark):
    valid_cases = {
        "12": 12,
        " 12.0": 12,
        "2e+05": 2e5,
        "-.5 ": -0.5,
        "+7.": 7,
        "12345678901": 12345678901,
    }
    invalid_values = [
        "",
        " ",
        "N",
        ".",
        "(D)",
        "1,204",
        "$940",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1e999",
    ]
    invalid_values += ["\t5", "5\n", "٣", "1 2", "e5", None]
    assert_maps(
        spark,
        "string",
        cells.parse_double("x"),
        valid_cases | dict.fromkeys(invalid_values),
    )


def test_column_and_array_double_parsers_are_consistent(spark):
    df = make_df(
        spark, "a string, b string, c string, d string", [("7", "-2", "x", "-0")]
    )
    parsed_df = df.withColumn("all", F.array(*"abcd")).select(
        cells.parse_double_columns("abcd"),
        cells.parse_double_array("all"),
        cells.parse_double_columns("abcd", False),
    )
    assert list(parsed_df.first()) == [
        [7, -2, None, 0],
        [7, -2, None, 0],
        [7, None, None, 0],
    ]


def test_parse_geo_code_pads_without_truncating(spark):
    expected = {"3001": "03001", " 03001 ": "03001", "123456": "123456"}
    expected |= dict.fromkeys(["", "-1", "3.0", "30 01", "3001\n", None])
    assert_maps(spark, "string", cells.parse_geo_code(F.col("x"), 5), expected)


def test_parse_year_and_parse_int_validate_format(spark):
    years = {" 2010": 2010, "210": None, "20100": None, "2006-2010": None}
    assert_maps(spark, "string", cells.parse_year(F.col("x")), years)
    integers = {" 12 ": 12, "999999999": 999999999, "1000000000": None, "-1": None}
    assert_maps(spark, "string", cells.parse_int(F.col("x")), integers)


def test_csv_parsing_handles_quotes_whitespace_and_missing_fields(spark):
    long_name = 'a "b", ' * 20_000
    expected = {
        ' "01", plain ,"a, ""b"""': ["01", " plain ", 'a, "b"'],
        ',"",': [None, None, None],
        "a": ["a", None, None],
        'a""b,"""",c,surplus': ['a""b', '"', "c"],
        '1,"{}",3'.format(long_name.replace('"', '""')): ["1", long_name, "3"],
        None: [None, None, None],
    }
    assert parse_fields(spark, expected, 3) == list(expected.values())


@settings(max_examples=8)
@given(
    st.lists(
        st.tuples(*[st.text(' ,"aé1\\', max_size=6)] * 3), min_size=20, max_size=40
    )
)
def test_csv_fields_round_trip_through_stdlib_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert parse_fields(spark, buffer.getvalue().splitlines(), 3) == expected


def test_income_bin_bounds_are_inclusive(spark):
    expected = {-5: 1, 9999: 1, 10000: 2, 59999: 10, 199999: 15, 200000: 16, None: None}
    assert_maps(spark, "bigint", intervals.income_bin(F.col("x")), expected)


def test_percentile_bands_are_right_closed(spark):
    expected = {0.0: 1, 37 / 500: 1, 0.0741: 2, 0.962: 15, 1.0: 16, None: None}
    assert_maps(spark, "double", intervals.percentile_band(F.col("x")), expected)


def test_bin_and_band_labels_match_ids(spark):
    labels = {
        1: "< $10,000",
        13: "$100,000 to $124,999",
        16: "$200,000 or more",
        None: None,
    }
    assert_maps(spark, "int", intervals.bin_label(F.col("x")), labels)
    bin_ids = {label: bin_id for bin_id, label in labels.items()} | {
        "All households": None
    }
    assert_maps(spark, "string", intervals.bin_id_from_label(F.col("x")), bin_ids)
    band_labels = {1: "(-Inf,0.074]", 2: "(0.074,0.132]", 16: "(0.962,1]", None: None}
    assert_maps(spark, "int", intervals.band_interval(F.col("x")), band_labels)


@pytest.mark.parametrize("gini", [binned.gini_of_bins, binned.gini_of_points])
def test_binned_gini_matches_known_values(spark, gini):
    cases = [
        ([5000, 55000, 250000], [50, 30, 20], 19 / 30),
        ([5000, 55000, 300000], [40, 30, 30], 1269 / 2170),
        ([0, 100], [3, 1], 0.75),
        ([-100, 200], [1, 1], 1.5),
        ([10.1, 20.7], [0, 3.3], 0.0),
        ([10, 20], [0, 0], None),
        ([-10, 10], [1, 1], None),
        ([10, 20], [1, None], None),
        ([10, None, 30], [1, 0, 1], None),
    ]
    rows = [(x + [10**6] * (16 - len(x)), w + [0] * (16 - len(w))) for x, w, _ in cases]
    result = (
        make_df(spark, "x array<double>, w array<double>", rows)
        .select(gini("x", "w"))
        .collect()
    )
    assert [row[0] for row in result] == approx_list(
        [case[2] for case in cases], abs=0, rel=1e-12
    )


def test_binned_ginis_match_pairwise_definition(spark):
    rng = random.Random(1)
    samples = [
        [(rng.uniform(-9, 99), rng.uniform(0, 5)) for _ in range(16)] for _ in range(30)
    ]
    rows = [(*zip(*points), *zip(*sorted(points))) for points in samples]
    schema = "x array<double>, w array<double>, rising_x array<double>, rising_w array<double>"
    result_df = make_df(spark, schema, rows).select(
        binned.gini_of_points("x", "w"), binned.gini_of_bins("rising_x", "rising_w")
    )
    for points, row in zip(samples, result_df.collect()):
        assert list(row) == pytest.approx([brute_force.gini(points)] * 2, rel=1e-12)


def test_arithmetic_handles_nulls_and_division_by_zero(spark):
    df = make_df(spark, "a double, b double", [(6, 0), (None, 2), (3, 4)])
    a, b = F.col("a"), F.col("b")
    assert [row[0] for row in df.select(arithmetic.percent(a, b)).collect()] == [
        None,
        None,
        75,
    ]
    aggregated_df = df.agg(
        arithmetic.strict_aggregate(F.max(a), a),
        arithmetic.strict_aggregate(F.max(b), b),
        arithmetic.weighted_mean(a, b),
        arithmetic.ratio_of_sums(a, b),
        arithmetic.sum_where(a > math.inf, b),
    )
    assert list(aggregated_df.first()) == [None, 4, 3, 9 / 4, 0]
