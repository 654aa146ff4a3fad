"""Reports on source data quality and missing data in the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ginigrid.analysis import distribution, quality
from ginigrid.analysis.panel import PANEL_KEY, compare_with_published_ginis
from ginigrid.definitions import BASE_YEAR
from ginigrid.plans.instruments import county_gini
from ginigrid.plans.shared import county_counts, run_plans_concurrently, state_incomes
from ginigrid.sources.county_bins import read_published_rows
from ginigrid.sources.gdp import read_real_gdp
from ginigrid.sources.profiles import read_measures
from ginigrid.sources.rents import read_county_rents
from ginigrid.sources.rural import read_rural_grades
from ginigrid.sources.survey import read_households, read_vintages


def survey_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing or negative incomes, invalid weights and unknown counties.

    Results are broken down by survey delivery.
    """
    return quality.profile_survey(read_vintages(spark, data_dir))


def household_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households with conflicting rows, where keep-first deduplication affects the result."""
    return quality.find_conflicting_households(read_vintages(spark, data_dir))


def null_gini_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why the weighted observed Gini is missing for each affected county-year."""
    counties, incomes = run_plans_concurrently(
        spark, data_dir, county_counts, state_incomes
    )
    return quality.diagnose_missing_ginis(counties, incomes)


def panel_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's coverage of the panel's county-years and the unmatched rows per join."""
    readers = (read_published_rows, read_measures, read_county_rents, read_real_gdp)
    published, measures, rents, gdp = run_plans_concurrently(spark, data_dir, *readers)
    return quality.compute_join_coverage(
        published.filter(F.col("year") > BASE_YEAR).select(*PANEL_KEY).distinct(),
        {
            "covariates": (measures, "total_population"),
            "rent": (rents, "med_rent_2br"),
            "gdp": (gdp, "real_gdp"),
            "rural": (read_rural_grades(spark, data_dir), "rucc_2013"),
        },
    )


def survey_vs_published_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the survey and published income distributions by county."""
    households, counties = run_plans_concurrently(
        spark, data_dir, read_households, county_counts
    )
    return quality.compare_bin_distributions(
        distribution.aggregate_survey_bin_counts(households), counties
    )


def gini_measure_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four computed Ginis with the published Gini by year."""
    return compare_with_published_ginis(
        *run_plans_concurrently(spark, data_dir, county_gini, read_measures)
    )
