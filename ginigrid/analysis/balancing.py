"""Build a balanced area-by-year panel by interpolating bin counts for missing years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.definitions import BASE_YEAR, LAST_YEAR
from ginigrid.functions.binned import bin_total, interpolate_counts


def interpolate_bin_counts(
    areas: DataFrame,
    area_col: str,
    first_year: int = BASE_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return yearly ``counts``, ``n_households`` and ``basis`` for each area with a valid year.

    ``areas`` has one row per ``area_col`` and year. A year is valid if its counts have no nulls and
    are not all zero; its basis is 'observed'. Years between valid ones are linearly 'interpolated',
    bin by bin, from the nearest valid year on each side. The rest are 'outside', with null counts.

    Each area's few years are collected into one row, so this needs one shuffle and no join or sort.
    """
    in_range = F.col("year").between(first_year, last_year)
    valid = areas.filter(in_range & (bin_total("counts") > 0))
    counts_by_year = F.map_from_entries(
        F.collect_list(F.struct("year", "counts"))
    ).alias("known")
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    nearest_years = (
        valid.groupBy(area_col)
        .agg(counts_by_year)
        .select(area_col, "known", years)
        .selectExpr(
            "*",
            "array_max(filter(map_keys(known), other -> other <= year)) AS earlier",
            "array_min(filter(map_keys(known), other -> other >= year)) AS later",
        )
    )
    endpoints = nearest_years.selectExpr(
        "year",
        area_col,
        "CASE WHEN earlier = later THEN 'observed' WHEN earlier < later THEN 'interpolated'"
        " ELSE 'outside' END AS basis",
        "known[earlier] AS before",
        "known[later] AS after",
        "year - earlier AS elapsed",
        "greatest(later - earlier, 1) AS span",
    )
    interpolated = endpoints.select(
        "year",
        area_col,
        "basis",
        interpolate_counts("before", "after", "elapsed", "span").alias("counts"),
    )
    return interpolated.withColumn("n_households", bin_total("counts"))
