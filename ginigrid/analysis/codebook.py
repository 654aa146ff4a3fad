"""Summary statistics for panel measures: coverage, range and between/within variation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.operators.quantiles import medians
from ginigrid.operators.tally import tally
from ginigrid.workspace import materialize


def describe_panel(
    panel: DataFrame, unit_col: str, measures: Sequence[str]
) -> DataFrame:
    """Summarize each measure's non-null values over all years and units, one row per ``variable``.

    ``sd_between`` is the standard deviation of the unit means. ``sd_within`` is that of the values
    around their unit mean, the only variation a unit fixed-effects regression can use. The median
    is exact. A measure with no values gets only its counts, even if the panel is empty.
    """
    measure_cols = [F.col(name).cast("double").alias(name) for name in measures]
    unpivoted = materialize(
        panel.unpivot(["year", unit_col], measure_cols, "variable", "value")
    )
    observed_year = F.when(F.isnotnull("value"), F.col("year"))
    overall_stats = unpivoted.groupBy("variable").agg(
        F.count("value").alias("n_obs"),
        F.count_if(F.isnull("value")).alias("n_missing"),
        F.min(observed_year).alias("first_year"),
        F.max(observed_year).alias("last_year"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("sd"),
    )
    value_counts = tally(
        unpivoted.withColumn("one", F.lit(1)), ["variable"], "value", "one"
    )
    summary = panel.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(measures))).alias("variable")
    )
    for stats in (
        overall_stats,
        _decompose_variance(unpivoted, unit_col),
        medians(value_counts, ["variable"]),
    ):
        summary = summary.join(stats, "variable", "left")
    return summary.fillna(0, ["n_obs", "n_missing", "n_units"]).select(
        "variable",
        "n_obs",
        "n_missing",
        "n_units",
        "first_year",
        "last_year",
        "mean",
        "min_value",
        "median",
        "max_value",
        "sd",
        "sd_between",
        "sd_within",
    )


def _decompose_variance(unpivoted: DataFrame, unit_col: str) -> DataFrame:
    unit_stats = (
        unpivoted.filter("value IS NOT NULL")
        .groupBy("variable", unit_col)
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
        )
    )
    return unit_stats.groupBy("variable").agg(
        F.count("*").alias("n_units"),
        F.stddev_samp("mean").alias("sd_between"),
        F.expr("sqrt(try_divide(sum(n * variance), sum(n) - 1)) AS sd_within"),
    )
