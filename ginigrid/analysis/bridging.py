"""Compute comparable Ginis across publications whose income bins change over time.

Wider bins understate inequality more, so a change of bins causes a spurious break in the series.
Each year's Gini is therefore computed twice: with its own bins and with those common to all years.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.analysis.instrument import county_ginis
from ginigrid.analysis.observed import compute_observed_ginis
from ginigrid.analysis.panel import PANEL_KEY
from ginigrid.bin_schemes import BinScheme, find_common_scheme
from ginigrid.definitions import BASE_YEAR
from ginigrid.errors import LayoutError
from ginigrid.functions.binned import merge_bins, pool_counts
from ginigrid.functions.cells import (
    parse_year,
    parse_geo_code,
    parse_double_columns,
    extract_state_fips,
)
from ginigrid.operators.dedupe import require_unique
from ginigrid.operators.reshape import union_by_name
from ginigrid.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class Publication:
    """County bin ``counts`` by ``year``, ``fips`` and ``state``, with their bin ``scheme``."""

    counties: DataFrame
    scheme: BinScheme

    @classmethod
    def from_table(
        cls, df: DataFrame, count_columns: Sequence[str], scheme: BinScheme
    ) -> "Publication":
        """Parse a wide table with ``year``, ``fips`` and one string or numeric column per bin.

        Rows without a year or county are dropped, unparseable counts become null, and rows with
        duplicate keys are aggregated.
        """
        if len(count_columns) != scheme.n_bins:
            raise LayoutError(
                f"{scheme.n_bins} bins cannot be in {len(count_columns)} columns"
            )
        bin_cols = [f"cell_{i}" for i in range(scheme.n_bins)]
        as_strings = df.selectExpr(
            *[f"string(`{name}`)" for name in (*PANEL_KEY, *count_columns)]
        )
        parsed = as_strings.toDF(*PANEL_KEY, *bin_cols).select(
            parse_year(F.col("year")).alias("year"),
            parse_geo_code(F.col("fips"), 5).alias("fips"),
            parse_double_columns(bin_cols).alias("counts"),
        )
        grouped = parsed.dropna(subset=PANEL_KEY).groupBy(
            *PANEL_KEY, extract_state_fips("fips").alias("state")
        )
        return cls(
            grouped.agg(pool_counts("counts", scheme.n_bins).alias("counts")), scheme
        )

    def restated(self, coarser_scheme: BinScheme) -> "Publication":
        """Rebin the counts to a coarser scheme. A merged count is null if any input is null."""
        counts = merge_bins("counts", coarser_scheme.parts_in(self.scheme))
        return Publication(self.counties.withColumn("counts", counts), coarser_scheme)


def compute_bridged_ginis(
    publications: Sequence[Publication], incomes: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute Ginis per county-year after the base year. Keys must be unique across publications.

    ``gini_uw`` and ``gini_w`` use the ``n_bins`` of their own publication. ``gini_w_common`` and
    both instruments use the common bins, with the bands of the first publication. The median of a
    merged bin is computed from its households in ``incomes``, a frequency table by state.
    """
    spark = incomes.sparkSession
    common_scheme = find_common_scheme([pub.scheme for pub in publications])
    rebinned = materialize(
        union_by_name([pub.restated(common_scheme).counties for pub in publications])
    )
    require_unique(rebinned, PANEL_KEY)

    def compute_native_ginis(pub: Publication) -> DataFrame:
        ginis = compute_observed_ginis(pub.counties, incomes, pub.scheme)
        return ginis.withColumn("n_bins", F.lit(pub.scheme.n_bins))

    common_ginis, *native_ginis = run_concurrently(
        spark,
        partial(county_ginis, rebinned, incomes, base_year, scheme=common_scheme),
        *[partial(compute_native_ginis, pub) for pub in publications],
    )
    common_ginis = common_ginis.drop("gini_uw").withColumnRenamed(
        "gini_w", "gini_w_common"
    )
    return common_ginis.join(union_by_name(native_ginis), PANEL_KEY).select(
        *PANEL_KEY,
        "n_bins",
        "gini_uw",
        "gini_w",
        "gini_w_common",
        "iv_gini_uw",
        "iv_gini_w",
    )
