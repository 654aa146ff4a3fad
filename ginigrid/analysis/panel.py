"""Assembly and summary statistics of the county-year panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.analysis.distribution import NATION
from ginigrid.analysis.housing import COVARIATES
from ginigrid.functions.arithmetic import percent, ratio_of_sums, weighted_mean
from ginigrid.functions.cells import extract_state_fips

PANEL_KEY = ["year", "fips"]
GINI_MEASURES = ("gini_uw", "gini_w", "iv_gini_uw", "iv_gini_w")

# Maps each percentage column to its (numerator, denominator) columns.
RATES = {
    "poverty_rate": ("pov_pop", "pov_universe"),
    "extreme_pov_rate": ("extreme_pov_pop", "pov_universe"),
    "pct_black": ("black_pop", "total_population"),
    "pct_hispanic": ("hispanic_pop", "total_population"),
    "pct_burdened_owners": ("burdened_owners1", "owner_units"),
    "pct_burdened_renters": ("burdened_renters", "renter_units"),
    "pct_poor_burdened": ("poor_burdened_renters", "poor_renter_units"),
}
PANEL_COLUMNS = (
    *PANEL_KEY,
    *GINI_MEASURES,
    *(name for name in COVARIATES if name not in ("gini3", "no_burden_info4")),
    "med_rent_2br",
    "real_gdp",
    "rucc_2013",
    "acs_gini",
    *RATES,
)


def with_rates(covariates: DataFrame) -> DataFrame:
    """Add the percentage columns and the published ``acs_gini``, and recompute ``pop_density``."""
    rates = {name: percent(num, denom) for name, (num, denom) in RATES.items()}
    density = F.try_divide("total_population", "land_area")
    return covariates.withColumns(
        {"acs_gini": F.col("gini3"), "pop_density": density, **rates}
    )


def assemble_panel(
    ginis: DataFrame,
    covariates: DataFrame,
    rents: DataFrame,
    gdp: DataFrame,
    rural_urban_codes: DataFrame,
    also: Sequence[str] = (),
) -> DataFrame:
    """Build the 37-column panel, plus any extra source columns listed in ``also``.

    ``ginis`` determines the output rows; the other sources are left joined to it.
    """
    panel = ginis
    for yearly_source in (with_rates(covariates), rents, gdp):
        panel = panel.join(yearly_source, PANEL_KEY, "left")
    return panel.join(rural_urban_codes, "fips", "left").selectExpr(
        *PANEL_COLUMNS, *also
    )


def compute_yearly_changes(panel: DataFrame) -> DataFrame:
    """Compute each county's year-over-year changes and three-year rolling mean Gini.

    The windows use range frames rather than row frames, so a missing year yields null instead of
    pulling in an earlier year.
    """
    county_window = Window.partitionBy("fips").orderBy("year")
    rolling_window = county_window.rangeBetween(-2, 0)

    def lag_one_year(name: str) -> Column:
        return F.max(name).over(county_window.rangeBetween(-1, -1))

    diff_cols = ("gini_w", "iv_gini_w", "poverty_rate")
    has_full_window = F.count("gini_w").over(rolling_window) == 3
    return panel.select(
        *PANEL_KEY,
        *[(F.col(name) - lag_one_year(name)).alias(f"d_{name}") for name in diff_cols],
        F.try_divide("med_rent_2br", lag_one_year("med_rent_2br")).alias("rent_growth"),
        F.try_divide("real_gdp", lag_one_year("real_gdp")).alias("gdp_growth"),
        F.when(has_full_window, F.avg("gini_w").over(rolling_window)).alias(
            "gini_w_3y"
        ),
    )


def compute_state_rates(covariates: DataFrame) -> DataFrame:
    """Compute state and national rates as ratios of sums, so counties are weighted by size."""
    rates = [
        (ratio_of_sums(*map(F.col, RATES[name])) * 100).alias(name)
        for name in ("poverty_rate", "pct_burdened_renters", "pct_burdened_owners")
    ]
    density = ratio_of_sums(F.col("total_population"), F.col("land_area"))
    return (
        covariates.withColumn(
            "state", F.explode(F.array(extract_state_fips("fips"), F.lit(NATION)))
        )
        .groupBy("year", "state")
        .agg(F.count("*").alias("n_counties"), *rates, density.alias("pop_density"))
    )


def aggregate_by_rural_urban_code(panel: DataFrame) -> DataFrame:
    """Compute population-weighted Ginis and rent per year and rural-urban code (0 if unknown)."""
    population = F.col("total_population")
    mean_cols = {
        "mean_gini_w": "gini_w",
        "mean_iv_gini_w": "iv_gini_w",
        "mean_rent": "med_rent_2br",
    }
    return (
        panel.fillna({"rucc_2013": 0})
        .groupBy("year", "rucc_2013")
        .agg(
            F.count("*").alias("n_counties"),
            F.sum(population).alias("population"),
            *[
                weighted_mean(F.col(col), population).alias(name)
                for name, col in mean_cols.items()
            ],
        )
    )


def compare_with_published_ginis(ginis: DataFrame, measures: DataFrame) -> DataFrame:
    """Compare each computed Gini to the published one by year: bias, RMSE and correlation."""
    unpivoted = ginis.join(
        measures.select(*PANEL_KEY, "gini3"), PANEL_KEY, "left"
    ).unpivot(["year", "gini3"], list(GINI_MEASURES), "measure", "computed")
    computed = F.when(F.isnotnull("gini3"), F.col("computed"))
    published = F.when(F.isnotnull("computed"), F.col("gini3"))
    diff = computed - published
    both_vary = (F.min(computed) < F.max(computed)) & (
        F.min(published) < F.max(published)
    )
    pearson = F.try_divide(
        F.covar_pop(computed, published),
        F.stddev_pop(computed) * F.stddev_pop(published),
    )
    return unpivoted.groupBy("year", "measure").agg(
        F.count(diff).alias("n_counties"),
        F.avg(diff).alias("mean_diff"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.when(both_vary, pearson).alias("correlation"),
    )
