"""Inequality within and between census tracts, the subdivisions of counties.

``bin_values`` is the output of :func:`ginigrid.analysis.observed.compute_state_bin_values` and
``ginis`` that of :func:`compute_non_null_ginis`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.analysis.observed import (
    STATE_YEAR,
    compute_bin_scores,
    observed_gini_columns,
)
from ginigrid.definitions import BASE_YEAR, BIN_EDGES, BIN_IDS, LAST_YEAR
from ginigrid.functions.arithmetic import weighted_mean
from ginigrid.functions.binned import (
    bin_income,
    bin_total,
    gini_of_bins,
    gini_of_points,
    pool_counts,
    cumulative_counts,
)
from ginigrid.operators.dedupe import latest_per_key
from ginigrid.operators.fixed_effects import two_way_residuals
from ginigrid.operators.joins import lookup_join
from ginigrid.operators.ranks import join_by_value
from ginigrid.operators.sequences import with_lag_and_lead
from ginigrid.operators.slices import choose_bucket_size
from ginigrid.operators.tally import with_running_totals, tally
from ginigrid.sources.tracts import TRACT_KEY
from ginigrid.workspace import materialize

LOW_INCOME_LIMIT = 25_000
HIGH_INCOME_LIMIT = 100_000

# Round Ginis to this many decimals before comparing, so floating-point error does not break ties.
_COMPARISON_DIGITS = 9


def with_tract_ginis(tracts: DataFrame, bin_values: DataFrame) -> DataFrame:
    """Add ``gini_uw`` and ``gini_w`` to every tract-year, using the same bin values as counties."""
    joined = _join_bin_values(tracts, bin_values)
    return joined.select(*tracts.columns, *observed_gini_columns(gini_of_bins))


def compute_non_null_ginis(tracts: DataFrame, bin_values: DataFrame) -> DataFrame:
    """Add ``gini_w`` and the state's bin values, keeping tract-years whose Gini is not null."""
    # Filtering on the Gini itself would make Spark evaluate the expression twice.
    has_gini = F.col("n_households") * bin_income("w_median_inc", "counts") != 0
    joined = _join_bin_values(tracts, bin_values).filter(has_gini)
    return joined.withColumn("gini_w", gini_of_bins("w_median_inc", "counts"))


def compute_tract_bin_scores(tracts: DataFrame, bin_values: DataFrame) -> DataFrame:
    """Apply :func:`ginigrid.analysis.observed.compute_bin_scores` to every tract-year."""
    return compute_bin_scores(_join_bin_values(tracts, bin_values), "geoid")


def roll_up_to_county(ginis: DataFrame) -> DataFrame:
    """Compute the pooled Gini and the household-weighted mean tract Gini per year and county.

    The difference between the two is the between-tract inequality.
    """
    return (
        ginis.groupBy("year", "fips", "w_median_inc")
        .agg(
            F.count("*").alias("n_tracts"),
            F.sum("n_households").alias("n_households"),
            pool_counts("counts").alias("counts"),
            weighted_mean(F.col("gini_w"), F.col("n_households")).alias(
                "mean_tract_gini"
            ),
        )
        .withColumn("gini_pooled", gini_of_points("w_median_inc", "counts"))
        .select(
            "year", "fips", "n_tracts", "n_households", "gini_pooled", "mean_tract_gini"
        )
    )


def interpolate_medians(tracts: DataFrame) -> DataFrame:
    """Find each tract's ``median_bin`` and linearly interpolate ``median_inc`` within it.

    The top bin is open-ended, so a median in that bin is set to its lower bound.
    """
    bounds = F.lit([0, *BIN_EDGES, BIN_EDGES[-1]])
    half = F.col("half")
    index = F.col("median_bin") - 1
    count = F.get("counts", index)
    fraction = (half - (F.get("running", index) - count)) / count
    lower = F.get(bounds, index)
    upper = F.get(bounds, index + 1)
    n_bins_below = F.size(F.filter("running", lambda cumulative: cumulative < half))
    return (
        tracts.withColumns(
            {"running": cumulative_counts("counts"), "half": F.col("n_households") / 2}
        )
        .withColumn("median_bin", F.when(half > 0, n_bins_below + 1))
        .withColumn("median_inc", lower + (upper - lower) * fraction)
        .select("year", "geoid", "median_bin", "median_inc")
    )


def compute_segregation_indices(
    tracts: DataFrame,
    low_limit: int = LOW_INCOME_LIMIT,
    high_limit: int = HIGH_INCOME_LIMIT,
) -> DataFrame:
    """Measure segregation between low- and high-income households per year and county.

    Both limits must be bin edges. ``dissimilarity`` is the share of either group that would have
    to move for an even distribution across tracts, and ``isolation`` is the low-income share in
    the tract of the average low-income household.
    """
    keys = ["year", "fips"]
    group_counts = materialize(
        tracts.filter("n_households > 0").select(
            *keys,
            "n_households",
            bin_total("counts", BIN_IDS[: BIN_EDGES.index(low_limit) + 1]).alias("low"),
            bin_total("counts", BIN_IDS[BIN_EDGES.index(high_limit) + 1 :]).alias(
                "high"
            ),
        )
    )
    county_totals = group_counts.groupBy(*keys).agg(
        F.count("*").alias("n_tracts"),
        F.sum("low").alias("county_low"),
        F.sum("high").alias("county_high"),
    )
    share_diff = F.abs(
        F.try_divide("low", "county_low") - F.try_divide("high", "county_high")
    )
    low_count = F.col("low")
    return (
        lookup_join(group_counts, county_totals, keys, matches="n_tracts")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_tracts"),
            _clip_to_one(F.sum(share_diff) / 2).alias("dissimilarity"),
            _clip_to_one(
                weighted_mean(low_count / F.col("n_households"), low_count)
            ).alias("isolation"),
        )
    )


def get_most_unequal_tracts(ginis: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` tracts by Gini for each state and year.

    Spark applies the limit within each task before the shuffle.
    """
    rank_window = Window.partitionBy(*STATE_YEAR).orderBy(F.desc("compared"), "geoid")
    return (
        ginis.withColumn("compared", F.round("gini_w", _COMPARISON_DIGITS))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(*STATE_YEAR, "place", "geoid", "gini_w", "n_households")
    )


def count_quintile_transitions(ginis: DataFrame) -> DataFrame:
    """Count year-over-year tract transitions between national quintiles of ``gini_w``."""
    rounded_gini = F.round("gini_w", _COMPARISON_DIGITS).alias("gini")
    tract_ginis = materialize(ginis.select("year", "geoid", rounded_gini))
    ranks = with_running_totals(tally(tract_ginis, ["year"], "gini"), ["year"], ["n"])
    quintiles = ranks.withColumn("to_fifth", F.expr("int(1 + 5 * n_below DIV n_total)"))
    previous_year_window = (
        Window.partitionBy("geoid").orderBy("year").rangeBetween(-1, -1)
    )
    from_quintile_window = Window.partitionBy("year", "from_fifth")
    return (
        join_by_value(tract_ginis, quintiles, ["year"], "gini", ["to_fifth"])
        .withColumn("from_fifth", F.max("to_fifth").over(previous_year_window))
        .filter("from_fifth IS NOT NULL")
        .groupBy("year", "from_fifth", "to_fifth")
        .agg(F.count("*").alias("n_tracts"))
        .withColumn(
            "share", F.col("n_tracts") / F.sum("n_tracts").over(from_quintile_window)
        )
    )


def demean_ginis(ginis: DataFrame) -> DataFrame:
    """Decompose ``gini_w`` into ``fitted`` (tract and state-year effects) and ``residual``."""
    panel = ginis.select("state", "geoid", "year", "gini_w")
    return two_way_residuals(panel, ["state"], "geoid", "year", ["gini_w"]).selectExpr(
        "year",
        "geoid",
        "gini_w",
        "gini_w - gini_w_residual AS fitted",
        "gini_w_residual AS residual",
    )


def find_valid_year_runs(
    tracts: DataFrame, first_year: int = BASE_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Find each tract's runs of consecutive years with complete counts and at least one household.

    ``gap_before`` is the number of missing years since the tract's previous run. A run is
    ``balanced`` if it covers the whole period.
    """
    tract_window = Window.partitionBy("geoid")
    previous_end = F.lag("last_year").over(tract_window.orderBy("first_year"))
    start = F.col("first_year")
    end = F.col("last_year")
    return (
        tracts.filter("n_households > 0")
        .withColumn(
            "run", F.col("year") - F.row_number().over(tract_window.orderBy("year"))
        )
        .groupBy("geoid", "run")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        .select(
            "geoid",
            start,
            end,
            (start - previous_end - 1).alias("gap_before"),
            ((start <= first_year) & (end >= last_year)).alias("balanced"),
        )
    )


def build_revision_history(releases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each tract-year's counts, with one row per version.

    ``releases`` is the output of :func:`ginigrid.sources.tracts.parse_tract_releases`. Versions are
    ordered by release time, not arrival time. A release that changes no count adds no version.
    """
    bucket_size = choose_bucket_size(releases, TRACT_KEY)
    deduplicated = latest_per_key(
        releases, [*TRACT_KEY, "issued_at"], ["row_no"]
    ).withColumn("cells", F.array_prepend("counts", F.col("total")))
    unchanged_flags = F.zip_with(
        "cells", "previous", lambda new, old: new.eqNullSafe(old)
    )
    n_changed = F.array_size(F.array_remove(unchanged_flags, True))
    versions = (
        with_lag_and_lead(deduplicated, TRACT_KEY, "issued_at", "cells", bucket_size)
        .filter("previous IS NULL OR cells != previous")
        .select(*TRACT_KEY, "issued_at", n_changed.alias("n_changed"), "total")
    )
    return with_lag_and_lead(
        versions, TRACT_KEY, "issued_at", "issued_at", bucket_size
    ).selectExpr(
        "year",
        "geoid",
        "int(position) AS version",
        "issued_at AS valid_from",
        "following AS valid_to",
        "n_changed",
        "total AS n_households",
    )


def _join_bin_values(tracts: DataFrame, bin_values: DataFrame) -> DataFrame:
    return lookup_join(tracts, bin_values, STATE_YEAR, width=4)


def _clip_to_one(share: Column) -> Column:
    """Cap a share at 1 to correct floating-point error. Unlike ``least``, this preserves nulls."""
    return F.when(share > 1, 1.0).otherwise(share)
