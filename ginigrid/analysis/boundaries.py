"""Harmonize rents and GDP to current county boundaries.

The panel uses county codes as a join key, so values reported under a different code go unmatched:
early rent files use codes that were later replaced, and the GDP file reports some counties only as
part of a combined area. Code changes are inferred from the rent files. The members of a combined
area come from the county crosswalk or, if the area is missing there, are parsed from its name.

Inputs: ``parsed_rents`` comes from :func:`ginigrid.sources.rents.parse_lines`, ``county_list`` from
:func:`ginigrid.sources.rural.counties` and ``members`` from
:func:`ginigrid.sources.crosswalk.get_combined_area_members`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.functions.arithmetic import strict_aggregate
from ginigrid.functions.cells import extract_county_fips, extract_state_fips
from ginigrid.operators.dedupe import latest_per_key
from ginigrid.operators.reshape import union_by_name
from ginigrid.workspace import materialize


def aggregate_rents_by_area_code(parsed_rents: DataFrame) -> DataFrame:
    """Aggregate rents to one row per year and area code combination, and materialize the result."""
    return materialize(
        parsed_rents.filter("area_code IS NOT NULL")
        .groupBy("year", "area_code", "old_code", "new_code")
        .agg(
            F.count("*").alias("n_lines"),
            strict_aggregate(F.max("rent_2br"), "rent_2br").alias("rent_2br"),
        )
    )


def build_area_crosswalk(area_rents: DataFrame) -> DataFrame:
    """Map each ``old_code`` to the ``current_code`` it is most frequently paired with."""
    pair_counts = (
        area_rents.filter("old_code IS NOT NULL AND new_code IS NOT NULL")
        .groupBy("old_code", F.col("new_code").alias("current_code"))
        .agg(F.sum("n_lines").alias("n_lines"))
    )
    return latest_per_key(pair_counts, ["old_code"], ["n_lines", "current_code"]).drop(
        "n_lines"
    )


def harmonize_rents(area_rents: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute ``med_rent_2br`` per county and year, mapping each area to its current county.

    ``rent_basis`` is 'recoded' if any of the areas was reported under another county that year.
    """
    current_fips = extract_county_fips(
        F.coalesce("new_code", "current_code", "area_code")
    )
    is_recoded = F.bool_or(current_fips != extract_county_fips("area_code"))
    return (
        area_rents.join(
            crosswalk.withColumnRenamed("old_code", "area_code"), "area_code", "left"
        )
        .groupBy("year", current_fips.alias("fips"))
        .agg(
            strict_aggregate(F.max("rent_2br"), "rent_2br").alias("med_rent_2br"),
            F.when(is_recoded, "recoded").otherwise("reported").alias("rent_basis"),
        )
    )


def harmonize_gdp(
    gdp: DataFrame,
    county_list: DataFrame,
    crosswalk: DataFrame,
    members: DataFrame | None = None,
) -> DataFrame:
    """Compute ``real_gdp`` per current county and year. ``gdp`` must include ``geo_name``.

    A county with its own row keeps that value, as 'reported'. Otherwise it is allocated a share of
    a 'combined' area, weighted by population, and of each 'recoded' predecessor county, weighted by
    number of rent areas. Each area's shares sum to 1, so no GDP is lost or double-counted.

    ``gdp_area`` is the source area's code, and ``n_unmatched_members`` counts its members with an
    unknown county or population. If there are any, their GDP is allocated to the matched members
    and the basis is 'incomplete_area'.
    """
    gdp = materialize(gdp)
    areas = gdp.select("fips", "geo_name").distinct()
    unmatched_areas = areas.join(county_list, "fips", "left_anti").withColumnRenamed(
        "fips", "origin"
    )
    missing_counties = county_list.join(areas, "fips", "left_anti")
    if members is not None:
        members = members.join(areas, "fips", "left_anti")

    allocation_weights = materialize(
        _match_combined_areas(unmatched_areas, missing_counties, members).unionByName(
            _match_recoded_areas(
                unmatched_areas, missing_counties, crosswalk
            ).withColumn("n_unmatched", F.lit(0))
        )
    )
    share = F.col("claim") / F.sum("claim").over(Window.partitionBy("origin"))
    allocated_gdp = F.col("real_gdp") * F.col("share")
    allocated = (
        allocation_weights.withColumn("share", share)
        .join(gdp.withColumnRenamed("fips", "origin"), "origin")
        .groupBy("year", "fips")
        .agg(
            strict_aggregate(F.sum(allocated_gdp), allocated_gdp).alias("real_gdp"),
            F.max(F.struct("n_unmatched", "basis"))["basis"].alias("gdp_basis"),
            F.min("origin").alias("gdp_area"),
            F.sum("n_unmatched").cast("int").alias("n_unmatched_members"),
        )
    )
    reported = gdp.selectExpr("year", "fips", "real_gdp", "'reported' AS gdp_basis")
    source_areas = allocation_weights.select(F.col("origin").alias("fips"))
    return union_by_name([reported.join(source_areas, "fips", "left_anti"), allocated])


def _match_combined_areas(
    unmatched_areas: DataFrame, missing_counties: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Match combined areas, named like 'County A + County B, State', to their member counties."""
    member_names = F.split(F.regexp_replace("geo_name", r",[^,]*\z", ""), r" \+ |, ")
    parsed_members = (
        unmatched_areas.filter(F.col("geo_name").contains(" + "))
        .withColumn("member", F.explode(member_names))
        .select(
            "origin",
            extract_state_fips("origin").alias("state"),
            _normalize_county_name("member").alias("name"),
        )
    )
    counties = missing_counties.withColumns(
        {
            "state": extract_state_fips("fips"),
            "name": _normalize_county_name("county_name"),
        }
    )
    matched = (
        parsed_members.distinct()
        .join(counties, ["state", "name"])
        .selectExpr(
            "origin",
            "fips",
            "if(population_2010 > 0, population_2010, null) AS population",
        )
    )
    if members is not None:
        matched = matched.join(members, "origin", "left_anti").unionByName(members)
    n_with_population = F.count("population").over(Window.partitionBy("origin"))
    return (
        matched.join(
            parsed_members.groupBy("origin").agg(F.count("*").alias("n_named")),
            "origin",
        )
        .withColumn(
            "n_unmatched", F.greatest(F.col("n_named") - n_with_population, F.lit(0))
        )
        .selectExpr(
            "origin",
            "fips",
            "greatest(population, 1D) AS claim",
            "n_unmatched",
            "if(n_unmatched > 0, 'incomplete_area', 'combined') AS basis",
        )
    )


def _match_recoded_areas(
    unmatched_areas: DataFrame, missing_counties: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Match obsolete counties to the successor counties that now contain their rent areas."""
    origin_fips = extract_county_fips("old_code")
    successor_fips = extract_county_fips("current_code")
    return (
        crosswalk.groupBy(origin_fips.alias("origin"), successor_fips.alias("fips"))
        .agg(
            F.count("*").cast("double").alias("claim"), F.lit("recoded").alias("basis")
        )
        .join(unmatched_areas, "origin", "left_semi")
        .join(missing_counties, "fips", "left_semi")
    )


def _normalize_county_name(name_col: str) -> Column:
    return F.regexp_replace(
        F.lower(F.trim(name_col)), r" (county|parish|borough|city)\z", ""
    )
