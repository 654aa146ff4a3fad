"""The county panel, its covariates and summaries, computed without writing output."""

from pyspark.sql import DataFrame, SparkSession

from ginigrid.analysis import boundaries, housing, panel
from ginigrid.analysis.area_links import (
    BASIS_COLUMNS,
    MISSING_SOURCE_DEFAULTS,
    allocate_linked_gdp,
    aggregate_linked_rents,
)
from ginigrid.plans.instruments import county_gini
from ginigrid.plans.shared import run_plans_concurrently, stored
from ginigrid.sources.crosswalk import parse_area_links, read_combined_members
from ginigrid.sources.gdp import extract_real_gdp, read_all_real_gdp
from ginigrid.sources.profiles import read_measures
from ginigrid.sources.rents import read_county_rents, read_parsed_lines
from ginigrid.sources.rural import read_counties, read_rural_grades
from ginigrid.sources.tables import read_table
from ginigrid.workspace import materialize, materialize_concurrently, run_concurrently


def county_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build demographic and housing-cost-burden covariates per county and year."""
    return housing.county_covariates(read_measures(spark, data_dir))


def panel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's rates, density and published Gini for each profiled county and year."""
    rates = panel.with_rates(county_covariates(spark, data_dir))
    return rates.select(*panel.PANEL_KEY, "acs_gini", "pop_density", *panel.RATES)


def county_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 37-column county-by-year panel."""
    sources = (
        county_covariates,
        read_county_rents,
        read_all_real_gdp,
        read_rural_grades,
    )
    return panel.assemble_panel(
        *run_plans_concurrently(spark, data_dir, county_gini, *map(stored, sources))
    )


def panel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year changes and three-year means of inequality, rent and GDP per county."""
    return panel.compute_yearly_changes(county_panel(spark, data_dir))


def state_panel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up county poverty, cost burden and density to state and national level."""
    return panel.compute_state_rates(county_covariates(spark, data_dir))


def rural_urban_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inequality and rent by rural-urban code and year."""
    return panel.aggregate_by_rural_urban_code(county_panel(spark, data_dir))


def severe_owner_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected severe owner burden count and rate, and the panel's double count."""
    return housing.compute_severe_owner_burden_rates(read_measures(spark, data_dir))


def harmonise_county_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with rents and GDP mapped to current county boundaries via the crosswalk."""
    sources = (
        county_gini,
        county_covariates,
        read_county_rents,
        read_all_real_gdp,
        read_rural_grades,
    )
    ginis, covariates, rents, gdp, rural_codes = run_plans_concurrently(
        spark, data_dir, *map(stored, sources)
    )
    links = materialize(
        parse_area_links(read_table(spark, data_dir, "county_crosswalk"))
    )
    harmonized = materialize_concurrently(
        spark,
        lambda: aggregate_linked_rents(rents, links),
        lambda: allocate_linked_gdp(gdp, links, ginis),
    )
    panel_df = panel.assemble_panel(
        ginis, covariates, *harmonized, rural_codes, also=BASIS_COLUMNS
    )
    return panel_df.fillna(MISSING_SOURCE_DEFAULTS)


def infer_county_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonize the panel using source code changes and names, where no crosswalk covers them."""
    (ginis, covariates), harmonized = run_concurrently(
        spark,
        lambda: run_plans_concurrently(
            spark, data_dir, county_gini, stored(county_covariates)
        ),
        lambda: _load_harmonized_sources(spark, data_dir),
    )
    return panel.assemble_panel(ginis, covariates, *harmonized, also=BASIS_COLUMNS)


def _load_harmonized_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return rents and GDP mapped to current county boundaries, followed by the county list."""
    county_list = materialize(read_counties(spark, data_dir))
    area_rents = boundaries.aggregate_rents_by_area_code(
        read_parsed_lines(spark, data_dir)
    )
    crosswalk = materialize(boundaries.build_area_crosswalk(area_rents))
    gdp = extract_real_gdp(read_table(spark, data_dir, "gdp_lines"))
    members = read_combined_members(spark, data_dir)
    harmonized = materialize_concurrently(
        spark,
        lambda: boundaries.harmonize_rents(area_rents, crosswalk),
        lambda: boundaries.harmonize_gdp(gdp, county_list, crosswalk, members),
    )
    return [*harmonized, county_list]
