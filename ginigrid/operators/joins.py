"""Joins between a large table and a derived lookup table whose size is not known in advance."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.limits import max_broadcast_rows
from ginigrid.workspace import materialize


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    matches: str | None = None,
    width: int = 1,
) -> DataFrame:
    """Add the columns of ``lookup_df`` to ``df`` with a ``left`` or ``inner`` join on ``keys``.

    The lookup table is materialized and counted first, with each row counting as ``width`` narrow
    rows. If it is within the broadcast limit, ``df`` is not shuffled. Otherwise a sort-merge join
    is used and Spark splits skewed partitions. If ``matches`` names a lookup column with each
    key's match count, hot keys are still broadcast and only the rest are shuffled, at the cost of
    scanning ``df`` twice.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or inner join, not {how!r}")
    keys, lookup_df = list(keys), materialize(lookup_df)
    lookup_count, total_matches = lookup_df.agg(
        F.count("*"), F.sum(matches or F.lit(0))
    ).first()
    broadcast_limit = max(max_broadcast_rows(df.sparkSession) // width, 1)
    if lookup_count <= broadcast_limit:
        return df.join(F.broadcast(lookup_df), keys, how)
    if matches is None:
        return df.join(lookup_df.hint("merge"), keys, how)

    # Fewer than `broadcast_limit` keys can exceed this threshold, so they are safe to broadcast.
    is_hot_key = F.col(matches) > total_matches / broadcast_limit
    joined_df = df.join(F.broadcast(lookup_df.filter(is_hot_key)), keys, "left")
    is_matched = F.col(matches).isNotNull()
    is_resolved = reduce(or_, [F.col(key).isNull() for key in keys], is_matched)
    unresolved_df = joined_df.filter(~is_resolved).select(*df.columns)
    return joined_df.filter(is_resolved if how == "left" else is_matched).unionByName(
        unresolved_df.join(lookup_df.filter(~is_hot_key).hint("merge"), keys, how)
    )
