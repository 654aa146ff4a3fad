"""Instrument Gini: an area's inequality as predicted by national income changes alone.

The area's base-year bin counts are held fixed and valued at each other year's national band
medians. Local events and migration cannot affect the result, which makes it an instrument for the
observed Gini (Boustan, Ferreira, Winkler and Zolt, 2013).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.analysis.bands import (
    with_band_growth,
    compute_band_medians,
    assign_income_bands,
    compute_breaks_by_year,
)
from ginigrid.analysis.observed import (
    STATE_YEAR,
    observed_gini_columns,
    compute_state_bin_values,
)
from ginigrid.bin_schemes import DEFAULT_BIN_SCHEME, BinScheme
from ginigrid.definitions import BAND_BREAKS, BASE_YEAR, BIN_EDGES, N_BINS
from ginigrid.functions.binned import (
    GiniFunction,
    array_product,
    gini_of_points,
    mask_bins,
)
from ginigrid.functions.intervals import interval_number
from ginigrid.operators.joins import lookup_join
from ginigrid.operators.leave_out import leave_one_out_medians
from ginigrid.operators.quantiles import weighted_quantiles
from ginigrid.operators.ranks import percent_ranks
from ginigrid.operators.reshape import pivot_bins
from ginigrid.operators.tally import merge_groups
from ginigrid.workspace import collect_bounded, materialize, materialize_concurrently

_INSTRUMENTS = {"iv_gini_uw": "band_uw", "iv_gini_w": "band_w"}


def collect_band_values(national_medians: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Pivot medians into yearly ``band_uw`` and ``band_w`` arrays, with non-empty ``bin_ids``."""
    renamed = national_medians.withColumnsRenamed(
        {"median_income": "band_uw", "w_median_inc": "band_w"}
    )
    return pivot_bins(
        renamed, ["year"], ["band_uw", "band_w"], absent=0.0, n_bins=n_bins
    )


def build_predicted_bins(
    areas: DataFrame,
    area_col: str,
    national_medians: DataFrame,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Join each area's base-year bin counts to the matching band medians of all other years."""
    year = F.col("year")
    base_bins = (
        areas.filter(year == base_year)
        .select(area_col, F.posexplode("counts").alias("index", "n_households"))
        .withColumn("bin_id", F.col("index") + 1)
    )
    joined = lookup_join(
        base_bins, national_medians.filter(year != base_year), ["bin_id"], "inner"
    )
    return joined.select(
        "year", area_col, "bin_id", "n_households", "median_income", "w_median_inc"
    )


def compute_instrument_ginis(
    areas: DataFrame,
    area_col: str,
    national_medians: DataFrame,
    base_year: int = BASE_YEAR,
    gini: GiniFunction = gini_of_points,
    n_bins: int = N_BINS,
) -> DataFrame:
    """Compute ``iv_gini_uw`` and ``iv_gini_w`` per non-base year for areas with base-year counts.

    ``areas`` are counties or tracts, identified by ``area_col``. For tracts, pass
    :func:`ginigrid.functions.binned.gini_of_bins`, which is faster on many rows of 16 bins.
    """
    joined = _join_base_counts_to_years(
        areas, collect_band_values(national_medians, n_bins), base_year
    )
    return _compute_predicted_ginis(
        joined, ["year", area_col], _INSTRUMENTS, gini, n_bins
    )


def county_ginis(
    counties: DataFrame,
    incomes: DataFrame,
    base_year: int = BASE_YEAR,
    breaks: Sequence[float] | None = None,
    scheme: BinScheme = DEFAULT_BIN_SCHEME,
) -> DataFrame:
    """Compute observed and instrument Ginis for every published county-year after the base year.

    ``incomes`` is a frequency table by state. A county without base-year counts has null
    instruments. Counts must be binned by ``scheme``; ``breaks`` overrides the scheme's band breaks.
    """
    state_values, band_values = materialize_concurrently(
        incomes.sparkSession,
        lambda: compute_state_bin_values(incomes, scheme),
        lambda: collect_band_values(
            _compute_national_medians(incomes, breaks or scheme.breaks), scheme.n_bins
        ),
    )
    year = F.col("year")
    base_counts = counties.filter(year == base_year).selectExpr(
        "fips", "counts AS base_counts"
    )
    joined = (
        counties.filter(year > base_year)
        .join(state_values, STATE_YEAR, "left")
        .join(base_counts, "fips", "left")
        .join(band_values, "year", "left")
    )
    observed_cols = ["year", "fips", *observed_gini_columns()]
    return _compute_predicted_ginis(
        joined, observed_cols, _INSTRUMENTS, n_bins=scheme.n_bins
    )


def compute_growth_instrument_ginis(
    counties: DataFrame, incomes: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute ``iv_gini_growth`` from base-year state bin values scaled by national band growth.

    Unlike the standard instrument, this preserves the county's initial income levels.
    """
    band_growth, base_values = materialize_concurrently(
        incomes.sparkSession,
        lambda: with_band_growth(
            _compute_national_medians(incomes, BAND_BREAKS), base_year
        ),
        lambda: compute_state_bin_values(
            incomes.filter(F.col("year") == base_year)
        ).drop("year"),
    )
    growth_by_year = pivot_bins(band_growth, ["year"], ["growth_since_base"])
    projected_values = array_product("w_median_inc", "growth_since_base")
    return (
        _join_base_counts_to_years(counties, growth_by_year, base_year)
        .join(base_values, "state", "left")
        .withColumn("grown", projected_values)
        .select(
            "year",
            "fips",
            gini_of_points("grown", "base_counts").alias("iv_gini_growth"),
        )
    )


def compute_leave_state_out_ginis(
    counties: DataFrame, incomes: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute ``iv_gini_outside`` from band medians that exclude the county's own state.

    A large state influences the national medians; excluding it removes that source of endogeneity.
    """
    banded = assign_income_bands(merge_groups(incomes, ["year"]))
    state_id = F.col("state").try_cast("int")
    banded_by_state = incomes.join(
        banded.select("year", "value", "bin_id"), ["year", "value"]
    )
    states = counties.filter(F.col("year") == base_year).select(state_id).distinct()
    leave_out_medians = leave_one_out_medians(
        materialize(banded_by_state.withColumn("state", state_id)),
        ["year", "bin_id"],
        "state",
        [state for (state,) in collect_bounded(states, "states", 100)],
    )
    band_values = pivot_bins(
        leave_out_medians, ["year", "left_out"], ["weighted_median"]
    ).drop("bin_ids")
    joined = (
        _join_base_counts_to_years(counties, _collect_occupied_bands(banded), base_year)
        .withColumn("left_out", state_id)
        .join(band_values, ["year", "left_out"], "left")
        .withColumn("weighted_median", mask_bins("weighted_median", "bin_ids"))
    )
    return _compute_predicted_ginis(
        joined, ["year", "fips"], {"iv_gini_outside": "weighted_median"}
    )


def compute_ginis_by_base_year(
    counties: DataFrame, national_incomes: DataFrame
) -> DataFrame:
    """Compute ``iv_gini_w`` with each survey year as the base, calibrating the bands to that year.

    ``national_incomes`` is a frequency table by year. Incomes are ranked once; only the band
    assignment is repeated.
    """
    breaks = compute_breaks_by_year(national_incomes)
    years = [
        year for (year,) in collect_bounded(breaks.select("base_year"), "survey years")
    ]
    later_years = F.filter(
        F.lit(years).cast("array<int>"), lambda year: year > F.col("base_year")
    )
    ranked = materialize(percent_ranks(national_incomes, ["year"]))
    break_cols = [F.col("breaks")[index] for index in range(len(BIN_EDGES))]
    banded = (
        lookup_join(
            ranked, breaks.withColumn("year", F.explode(later_years)), ["year"], "inner"
        )
        .withColumn("bin_id", interval_number(F.col("pctile"), break_cols))
        .drop("breaks", "pctile")
    )
    band_medians = weighted_quantiles(
        banded, ["base_year", "year", "bin_id"], {"band_w": 0.5}
    )
    band_values = pivot_bins(
        band_medians, ["base_year", "year"], ["band_w"], absent=0.0
    )
    joined = lookup_join(
        _rename_to_base_columns(counties), band_values, ["base_year"], "inner", width=4
    )
    return _compute_predicted_ginis(
        joined, ["base_year", "year", "fips"], {"iv_gini_w": "band_w"}
    )


def _compute_national_medians(incomes: DataFrame, breaks: Sequence[float]) -> DataFrame:
    return compute_band_medians(
        assign_income_bands(merge_groups(incomes, ["year"]), breaks)
    )


def _collect_occupied_bands(banded: DataFrame) -> DataFrame:
    bands = banded.select("year", "bin_id").distinct()
    return bands.groupBy("year").agg(F.collect_list("bin_id").alias("bin_ids"))


def _rename_to_base_columns(areas: DataFrame) -> DataFrame:
    return areas.withColumnsRenamed({"year": "base_year", "counts": "base_counts"})


def _join_base_counts_to_years(
    areas: DataFrame, yearly_values: DataFrame, base_year: int
) -> DataFrame:
    """Join each area's ``base_counts`` to every non-base-year row of ``yearly_values``."""
    year = F.col("year")
    other_years = yearly_values.filter(year != base_year).withColumn(
        "base_year", F.lit(base_year)
    )
    base_counts = _rename_to_base_columns(areas.filter(year == base_year))
    return lookup_join(base_counts, other_years, ["base_year"], "inner", width=4)


def _compute_predicted_ginis(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    value_cols: Mapping[str, str],
    gini: GiniFunction = gini_of_points,
    n_bins: int = N_BINS,
) -> DataFrame:
    """Select ``keep_cols`` and one Gini of ``base_counts`` per entry in ``value_cols``.

    ``value_cols`` maps each output name to an array column of bin values. Bands that are empty in a
    given year have a value of 0 and are excluded regardless of their base counts.
    """
    masked = df.withColumn("base_counts", mask_bins("base_counts", "bin_ids", n_bins))
    ginis = [
        gini(value_col, "base_counts").alias(name)
        for name, value_col in value_cols.items()
    ]
    return masked.select(*keep_cols, *ginis)
