"""Tests for schemes other than the default 16 bins, using synthetic counties with hand-computed Ginis."""

import pytest
from pyspark.sql import functions as F

from ginigrid.analysis import bands
from ginigrid.analysis.bridging import Publication
from ginigrid.analysis.observed import income_tally
from ginigrid.bin_schemes import DEFAULT_BIN_SCHEME, BinScheme, find_common_scheme
from ginigrid.definitions import BAND_BREAKS, BIN_EDGES
from ginigrid.errors import DuplicateKeyError, SetupError
from ginigrid.functions.intervals import bin_label, bin_id_from_label, income_bin
from ginigrid.jobs.county_tables import GINI_STAGE
from ginigrid.jobs.gini_bridge import write_bridged_ginis
from ginigrid.options import PanelOptions
from ginigrid.sources.survey import read_households
from tests import brute_force
from tests.building import (
    collect_by_key,
    make_count_cells,
    append_raw_rows,
    make_df,
    make_person_row,
)

# $10,000-wide bins, each with one household $1,000 above its lower edge, so percent ranks are multiples of 1/9.
TEN_BIN_SCHEME = BinScheme(
    range(10_000, 100_000, 10_000),
    [(rank + 0.5) / 9 for rank in range(9)],
    not_applicable=-1,
)
INCOMES = [10_000 * i + 1000 for i in range(10)]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("schemes")
    years = (2006, 2007, 2008)
    append_raw_rows(
        data_dir,
        "survey_persons",
        [
            make_person_row(n, income, year)
            for year in years
            for n, income in enumerate([*INCOMES, -1])
        ],
    )
    append_raw_rows(data_dir, "survey_persons_2018", [])
    return str(data_dir)


def make_publication(spark, scheme, rows):
    columns = [f"bin{i}" for i in range(scheme.n_bins)]
    schema = ", ".join(
        ["year int", "fips string", *(f"{name} string" for name in columns)]
    )
    return Publication.from_table(
        make_df(spark, schema, [(y, fips, *map(str, c)) for y, fips, c in rows]),
        columns,
        scheme,
    )


def test_default_scheme_is_unchanged_and_can_be_coarsened():
    assert (
        BinScheme(BIN_EDGES, BAND_BREAKS) == DEFAULT_BIN_SCHEME == PanelOptions().scheme
    )
    common = find_common_scheme([DEFAULT_BIN_SCHEME, TEN_BIN_SCHEME])
    assert (common.edges[-2:], common.breaks[-2:], common.labels[-1]) == (
        (50000, 60000),
        (0.503, 0.589),
        "$60,000 or more",
    )
    assert [list(bin_ids) for bin_ids in common.parts_in(DEFAULT_BIN_SCHEME)][:3] == [
        [1],
        [2, 3],
        [4, 5],
    ]
    with pytest.raises(SetupError, match="70000 lies inside a bin"):
        TEN_BIN_SCHEME.parts_in(DEFAULT_BIN_SCHEME)


@pytest.mark.parametrize(
    "scheme",
    [
        ([], []),
        ([2, 1], [0.1, 0.2]),
        ([1.5], [0.5]),
        ([1], [1]),
        ([1], [0.5], ["a", "a"]),
    ],
)
def test_rejects_invalid_scheme(scheme):
    with pytest.raises(SetupError):
        BinScheme(*scheme)


def test_assigns_income_bins_and_labels_from_scheme(spark):
    scheme = BinScheme([100, 500], [0.2, 0.9], ["low", "middle", "high"])
    label = bin_label(income_bin(F.col("x"), scheme), scheme)
    df = make_df(spark, "x bigint", [[-5], [99], [100], [499], [500], [None]]).select(
        label, bin_id_from_label(label, scheme)
    )
    assert df.collect() == [
        ("low", 1),
        ("low", 1),
        ("middle", 2),
        ("middle", 2),
        ("high", 3),
        (None, None),
    ]


def test_derives_band_breaks_for_custom_scheme(spark, data):
    incomes = income_tally(read_households(spark, data, not_applicable=-1))
    assert bands.derive_breaks(
        incomes, scheme=BinScheme([31_000, 61_000], [0.1, 0.2])
    ) == [0.333, 0.667]


def test_bridges_scheme_change_using_common_bins(spark, data):
    two_bin_scheme = BinScheme([50_000], [0.5], not_applicable=-1)
    fine = make_publication(
        spark,
        TEN_BIN_SCHEME,
        [
            (2007, "3001", [1] * 10),
            (2007, "3003", [1] * 9 + ["N"]),
            (2007, "Total", [1] * 10),
        ],
    )
    coarse = make_publication(
        spark,
        two_bin_scheme,
        [(2006, "3001", [3, 1]), (2008, "3001", [2, 2]), (2008, "03001", [3, 3])],
    )
    ginis = collect_by_key(write_bridged_ginis([fine, coarse], data), "year", "fips")

    # Ten households $10,000 apart: Gini = sum of pairwise differences ($1,650,000) / (10 * total income of $460,000).
    # With two bins, the bin medians are $21,000 and $71,000.
    ten_bin_gini = 165 / 460
    two_bin_gini = 50 / (2 * 92)
    predicted = 3 * 50 / (4 * 134)
    assert ginis[2007, "03001"][2:] == pytest.approx(
        (10, ten_bin_gini, ten_bin_gini, two_bin_gini, predicted, predicted)
    )
    assert ginis[2008, "03001"][2:] == pytest.approx(
        (2, two_bin_gini, two_bin_gini, two_bin_gini, predicted, predicted)
    )
    assert (
        ginis[2007, "03003"][2:] == (10, None, None, None, None, None)
        and len(ginis) == 3
    )
    with pytest.raises(DuplicateKeyError):
        write_bridged_ginis([fine, fine], data)


def test_builds_panel_with_merged_bins_and_custom_not_applicable_code(
    spark, data, tmp_path
):
    early_rows = [
        {
            "file_name": f"{year}_with_ann.csv",
            "geo_id2": "3001",
            **make_count_cells([1] * 16),
        }
        for year in (2006, 2007)
    ]
    append_raw_rows(data, "county_bins_early", early_rows)
    append_raw_rows(data, "county_bins_late", [])
    (row,) = GINI_STAGE.run(
        spark, data, str(tmp_path), PanelOptions(edges=[50_000], not_applicable=-1)
    ).collect()
    assert row[2:] == pytest.approx([brute_force.gini([(21_000, 9), (71_000, 7)])] * 4)
