"""Exact ranks, computed once per distinct value and joined back to the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.operators.joins import lookup_join
from ginigrid.operators.tally import with_running_totals, tally
from ginigrid.workspace import store


def percent_rank() -> Column:
    """Return the percent rank from running totals of ``n``: rows strictly below / (total - 1)."""
    return F.expr("try_divide(n_below, n_total - 1)")


def percent_ranks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's unweighted ``pctile`` to a frequency table; null for single-row groups."""
    cumulative_df = with_running_totals(counts, keys, ["n"])
    return cumulative_df.select(*counts.columns, percent_rank().alias("pctile"))


def with_percent_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``pctile`` to every row. Ties share the lowest rank; nulls are not ranked or counted."""
    df = store(df, "ranked")
    ranks = percent_ranks(tally(df, keys, value_col), keys)
    return join_by_value(df, ranks, keys, value_col, ["pctile"])


def join_by_value(
    df: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left join ``columns`` from a frequency table on keys and value. Null values never match."""

    def build_join_key(column: str) -> Column:
        return F.when(
            F.isnotnull(column), F.struct(*keys, F.col(column).alias("value"))
        )

    lookup_df = counts.select(
        build_join_key("value").alias("entry"), F.col("n").alias("n_matches"), *columns
    )
    keyed_df = df.withColumn("entry", build_join_key(value_col))
    return lookup_join(keyed_df, lookup_df, ["entry"], matches="n_matches").drop(
        "entry", "n_matches"
    )
