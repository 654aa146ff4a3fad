"""Deduplication by key.

These operators use aggregates rather than windows, so duplicates are combined map-side before the
shuffle. Even a key with a billion duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.errors import DuplicateKeyError
from ginigrid.operators.joins import lookup_join


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, packed: bool = False
) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key, preserving nulls.

    Rows of a key that tie on ``order_col`` must be exact duplicates. Each column is aggregated
    separately, so unused columns are pruned from the scan and numeric columns need no sort.
    If a dozen or more columns are all needed, ``packed`` is faster: it aggregates a single struct.
    """
    if packed:
        return _select_row_per_key(df, keys, F.min_by, F.col(order_col))
    non_key_cols = [name for name in df.columns if name not in keys]
    agg_exprs = [
        F.expr(f"min_by(`{name}`, `{order_col}`) AS `{name}`") for name in non_key_cols
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def with_first_row_flag(
    df: DataFrame, keys: Sequence[str], order_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for each key's row with the lowest ``order_col``, a unique row number.

    First rows are recorded in 64-word bitmaps, each covering 4,096 row numbers. At one bit per
    row, the bitmaps can be broadcast for hundreds of millions of rows, so the join needs no
    shuffle. ``df`` is scanned twice and should be materialized.
    """
    block = F.shiftright(order_col, 12).alias("block")
    word_index = f"int(shiftright(`{order_col}`, 6) & 63)"
    bit_index = f"int(`{order_col}` & 63)"
    bitmaps = (
        df.groupBy(*keys)
        .agg(F.min(order_col).alias(order_col))
        .groupBy(block, F.expr(f"{word_index} AS word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, {bit_index})) AS bits"))
        .groupBy("block")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
        .selectExpr(
            "block",
            "transform(sequence(0, 63), n -> try_element_at(words, n)) AS bitmap",
        )
    )
    joined_df = lookup_join(df.select("*", block), bitmaps, ["block"], width=6)
    return joined_df.select(
        *df.columns,
        F.expr(f"getbit(bitmap[{word_index}], {bit_index}) <=> 1").alias(flag_col),
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols``."""
    return _select_row_per_key(df, keys, F.max_by, F.struct(*order_cols))


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if any key has more than one row."""
    duplicate = df.groupBy(*keys).count().filter("count > 1").first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"({', '.join(keys)}) is not unique: {duplicate.asDict()}"
        )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_expr: Column,
) -> DataFrame:
    payload = F.struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_func(payload, order_expr).alias("picked"))
        .select(*keys, "picked.*")
    )
