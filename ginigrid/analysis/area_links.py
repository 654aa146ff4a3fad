"""Map rents and GDP to current counties using a published crosswalk.

Each area is allocated to the counties it is linked to in that year, in proportion to the population
of each overlap. An area with no active link maps to itself. ``links`` is the output of
:func:`ginigrid.sources.crosswalk.parse_area_links`. When no crosswalk is available,
:mod:`ginigrid.analysis.boundaries` infers one from the source files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.analysis.panel import PANEL_KEY
from ginigrid.functions.arithmetic import strict_aggregate
from ginigrid.workspace import materialize

# Provenance columns for a county's values, and their defaults when it has no source.
BASIS_COLUMNS = ("rent_basis", "gdp_basis", "gdp_area", "n_unmatched_members")
MISSING_SOURCE_DEFAULTS = {
    "rent_basis": "none",
    "gdp_basis": "none",
    "n_unmatched_members": 0,
}


def map_areas_to_counties(area_values: DataFrame, links: DataFrame) -> DataFrame:
    """Expand each area-year row into one row per county that the area maps to.

    Renames the area's ``fips`` to ``area`` and adds the county's ``fips``, ``is_linked`` and
    ``share``. With multiple links, shares are null unless all populations are known and their sum
    is positive. With a single link, the share is 1 for a dissolved area and null otherwise.
    """
    join_condition = F.expr("area = origin AND coalesce(year <= last_year, true)")
    joined = area_values.withColumnRenamed("fips", "area").join(
        links, join_condition, "left"
    )
    area_window = Window.partitionBy("area", "year")
    n_links = F.count("origin").over(area_window)
    total_pop = F.sum("population").over(area_window)
    has_valid_pop = (F.count("population").over(area_window) == n_links) & (
        total_pop > 0
    )
    share = (
        F.when(n_links == 0, 1.0)
        .when(n_links == 1, F.when(F.col("change") == "dissolved", 1.0))
        .when(has_valid_pop, F.col("population") / total_pop)
    )
    link_cols = {
        "share": share,
        "is_linked": n_links > 0,
        "fips": F.coalesce("fips", "area"),
    }
    return joined.withColumns(link_cols).drop(
        "origin", "change", "last_year", "population"
    )


def aggregate_linked_rents(rents: DataFrame, links: DataFrame) -> DataFrame:
    """Return each county's maximum ``med_rent_2br`` over its source areas; null if any is null."""
    max_rent = strict_aggregate(F.max("med_rent_2br"), "med_rent_2br").alias(
        "med_rent_2br"
    )
    return (
        map_areas_to_counties(rents, links)
        .groupBy(*PANEL_KEY)
        .agg(max_rent, _link_basis().alias("rent_basis"))
    )


def allocate_linked_gdp(
    gdp: DataFrame, links: DataFrame, panel: DataFrame
) -> DataFrame:
    """Sum the ``real_gdp`` allocated to each county; null if any share or source value is null.

    ``gdp_area`` is the lowest linked source area code. ``n_unmatched_members`` counts that area's
    counties missing from ``panel`` in that year, whose GDP therefore appears in no panel row.
    """
    mapped = materialize(map_areas_to_counties(gdp, links))
    allocated_gdp = F.col("real_gdp") * F.col("share")
    county_gdp = mapped.groupBy(*PANEL_KEY).agg(
        strict_aggregate(F.sum(allocated_gdp), allocated_gdp).alias("real_gdp"),
        _link_basis().alias("gdp_basis"),
        F.min(F.when(F.col("is_linked"), F.col("area"))).alias("gdp_area"),
    )
    unmatched_counts = (
        mapped.filter("is_linked")
        .join(panel, PANEL_KEY, "left_anti")
        .groupBy("year", F.col("area").alias("gdp_area"))
        .agg(F.count("*").cast("int").alias("n_unmatched_members"))
    )
    return county_gdp.join(unmatched_counts, ["year", "gdp_area"], "left")


def _link_basis() -> Column:
    return F.when(F.bool_or("is_linked"), "crosswalk").otherwise("own")
