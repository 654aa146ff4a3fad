"""Exact points of the Lorenz curve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.operators.tally import with_running_totals

# The range of integer percentiles that a row or bucket spans. Adjacent ranges overlap by a small
# epsilon so that floating-point error in the running sums cannot skip a percentile.
_FIRST_PCT_EXPR = "int(ceil(try_divide(100 * weight_below, weight_total) - 1e-7))"
_LAST_PCT_EXPR = (
    "int(floor(try_divide(100 * (weight_below + weight), weight_total) + 1e-7))"
)


def lorenz_points(
    counts: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute the ``income`` of the bottom ``pct``% by weight, and ``income_total``, per group.

    A value that straddles a cutoff contributes only the fraction of its weight below that cutoff.
    """
    requested_pcts = f"array({', '.join(str(int(pct)) for pct in percents)})"
    spanned_pcts = F.expr(
        f"if({_FIRST_PCT_EXPR} <= {_LAST_PCT_EXPR}, array_intersect(sequence({_FIRST_PCT_EXPR}, {_LAST_PCT_EXPR}), {requested_pcts}), array())"
    )
    incomes = counts.filter("weight > 0").withColumn("income", F.expr("value * weight"))
    cumulative_df = with_running_totals(
        incomes, keys, ["weight", "income"], keep=F.size(spanned_pcts) > 0
    )

    # The curve is convex, so when two segments span a cutoff the higher value is the correct one.
    interpolated_income = F.expr(
        "CASE pct WHEN 0 THEN 0D WHEN 100 THEN income_total"
        " ELSE income_below + value * (weight_total * pct / 100 - weight_below) END"
    )
    return (
        cumulative_df.withColumn("pct", F.explode(spanned_pcts))
        .groupBy(*keys, "pct")
        .agg(
            F.max(interpolated_income).alias("income"),
            F.max("income_total").alias("income_total"),
        )
    )
