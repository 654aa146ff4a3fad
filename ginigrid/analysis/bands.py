"""National percentile bands: breakpoints, household assignment and income growth.

All ranks are unweighted, and incomes are not adjusted for inflation.
"""

import logging
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.bin_schemes import DEFAULT_BIN_SCHEME, BinScheme
from ginigrid.definitions import BAND_BREAKS, BASE_YEAR, BIN_EDGES, N_BINS
from ginigrid.functions.arithmetic import ratio_to_positive
from ginigrid.functions.intervals import (
    band_interval,
    bin_label,
    income_bin,
    percentile_band,
)
from ginigrid.operators.quantiles import medians
from ginigrid.operators.ranks import percent_rank, percent_ranks, with_percent_rank
from ginigrid.operators.slices import exclusive_running_sum
from ginigrid.workspace import collect_bounded, materialize

log = logging.getLogger(__name__)

BREAK_DIGITS = 3


def compute_edge_percentiles(
    incomes: DataFrame,
    base_year: int = BASE_YEAR,
    scheme: BinScheme = DEFAULT_BIN_SCHEME,
) -> DataFrame:
    """Compute the base-year national ``percentile`` of each bin edge equal to an observed income.

    ``incomes`` holds the household count ``n`` per ``year`` and ``value``; keys need not be unique.
    All incomes below an edge fall in lower bins, so cumulative bin counts avoid ranking incomes.
    """
    value = F.col("value")
    bins = (
        incomes.filter((F.col("year") == base_year) & value.isNotNull())
        .groupBy("year", income_bin(value, scheme).alias("bin_id"))
        .agg(F.sum("n").alias("n"), F.min(value).alias("hhincome"))
    )
    year_window = Window.partitionBy("year")
    cumulative = bins.withColumns(
        {
            "n_below": exclusive_running_sum("n", year_window.orderBy("bin_id")),
            "n_total": F.sum("n").over(year_window),
        }
    )
    edge_rows = cumulative.filter(F.col("hhincome").isin(*scheme.edges))
    return edge_rows.select("year", "hhincome", percent_rank().alias("percentile"))


def add_zero_edge(edges: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Add the first band's lower edge (income 0, percentile 0) to the edge percentiles.

    ``edges`` is the output of :func:`compute_edge_percentiles`.
    """
    zero_edge = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(base_year).alias("year"),
        F.lit(0).alias("hhincome"),
        F.lit(0.0).alias("percentile"),
    )
    return zero_edge.unionByName(edges)


def build_bands_from_edges(edges: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Build contiguous bands covering 0 to 1 from rounded edge percentiles, numbered from 1.

    ``edges`` is the output of :func:`compute_edge_percentiles`.
    """
    income_window = Window.partitionBy("year").orderBy("hhincome")
    lbound = F.bround("percentile", BREAK_DIGITS)
    return add_zero_edge(edges, base_year).select(
        F.row_number().over(income_window).alias("band_no"),
        "hhincome",
        "percentile",
        lbound.alias("lbound"),
        F.coalesce(F.lead(lbound).over(income_window), F.lit(1.0)).alias("ubound"),
    )


def get_valid_breaks(bands: DataFrame, n_bins: int = N_BINS) -> list[float] | None:
    """Return the interior breaks from the output of :func:`build_bands_from_edges`.

    Logs a warning and returns None if a band is missing or the bounds are not strictly increasing.
    """
    rows = collect_bounded(bands.select("band_no", "ubound"), "bands", n_bins)
    bounds = [row.ubound for row in sorted(rows)]
    if len(bounds) != n_bins:
        reason = f"nobody earns exactly {n_bins - len(bounds)} of the bin edges"
    elif any(low >= high for low, high in pairwise(bounds)):
        reason = f"they do not rise strictly: {bounds}"
    else:
        return bounds[:-1]
    log.warning("derived band breaks rejected: %s", reason)
    return None


def derive_breaks(
    incomes: DataFrame,
    base_year: int = BASE_YEAR,
    scheme: BinScheme = DEFAULT_BIN_SCHEME,
) -> list[float] | None:
    """Derive band breaks from base-year incomes; None if :func:`get_valid_breaks` rejects them."""
    bands = build_bands_from_edges(
        compute_edge_percentiles(incomes, base_year, scheme), base_year
    )
    return get_valid_breaks(bands, scheme.n_bins)


def compute_breaks_by_year(national_incomes: DataFrame) -> DataFrame:
    """Compute rounded percent ranks of bin edges per ``base_year`` with at least two incomes."""
    ranks_sql = ", ".join(
        f"bround(try_divide(sum(if(value < {edge}, n, 0)), sum(n) - 1), {BREAK_DIGITS})"
        for edge in BIN_EDGES
    )
    return (
        national_incomes.groupBy(F.col("year").alias("base_year"))
        .agg(F.expr(f"array({ranks_sql}) AS breaks"), F.sum("n").alias("n_incomes"))
        .filter("n_incomes >= 2")
        .drop("n_incomes")
    )


def with_bands(
    households: DataFrame, scheme: BinScheme = DEFAULT_BIN_SCHEME
) -> DataFrame:
    """Add each household's national ``pctile`` within its year, its band and both band labels."""
    band, breaks = F.col("bin_id"), scheme.breaks
    labels = {
        "inc_group": bin_label(band, scheme),
        "band_interval": band_interval(band, breaks),
    }
    return (
        with_percent_rank(households, ["year"], "hhincome")
        .withColumn("bin_id", percentile_band(F.col("pctile"), breaks))
        .withColumns(labels)
    )


def assign_income_bands(
    national_incomes: DataFrame, breaks: Sequence[float] = BAND_BREAKS
) -> DataFrame:
    """Add each income's band as ``bin_id`` to a yearly frequency table and materialize the result.

    Tied incomes share a rank, so bands can be assigned without rereading the household rows.
    """
    ranked = percent_ranks(national_incomes, ["year"]).filter("pctile IS NOT NULL")
    banded = ranked.withColumn("bin_id", percentile_band(F.col("pctile"), breaks))
    return materialize(banded.drop("pctile"))


def compute_band_medians(banded_incomes: DataFrame) -> DataFrame:
    """Compute ``median_income`` and the weighted ``w_median_inc`` per year and non-empty band."""
    return medians(banded_incomes, ["year", "bin_id"]).selectExpr(
        "year", "bin_id", "median AS median_income", "weighted_median AS w_median_inc"
    )


def build_band_report(
    national_medians: DataFrame, scheme: BinScheme = DEFAULT_BIN_SCHEME
) -> DataFrame:
    """Label the output of :func:`compute_band_medians` and number its rows by band, then year.

    The input has only a few rows per year, so an unpartitioned window is safe.
    """
    return national_medians.select(
        "year",
        "bin_id",
        bin_label(F.col("bin_id"), scheme).alias("inc_group"),
        "median_income",
        "w_median_inc",
        F.row_number().over(Window.orderBy("bin_id", "year")).alias("sort_pos"),
    )


def with_band_growth(
    national_medians: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Add growth factors ``growth_1y`` and ``growth_since_base`` of each band's weighted median."""
    income = F.col("w_median_inc")
    band_window = Window.partitionBy("bin_id")
    prev_year_income = F.max(income).over(
        band_window.orderBy("year").rangeBetween(-1, -1)
    )
    base_year_income = F.max(F.when(F.col("year") == base_year, income)).over(
        band_window
    )
    return national_medians.withColumns(
        {
            "growth_1y": ratio_to_positive(income, prev_year_income),
            "growth_since_base": ratio_to_positive(income, base_year_income),
        }
    )
