"""Operators to align, union and reshape tables with different schemas."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.definitions import N_BINS
from ginigrid.errors import LayoutError

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def normalise_column_names(
    names: Sequence[str], aliases: Mapping[str, str] | None = None
) -> list[str]:
    """Lower-case and trim column names, then replace those listed in ``aliases``."""
    normalised = [name.replace(BYTE_ORDER_MARK, "").strip().lower() for name in names]
    return [(aliases or {}).get(name, name) for name in normalised]


def normalise_headers(
    df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename all columns using :func:`normalise_column_names`."""
    return df.toDF(*normalise_column_names(df.columns, aliases))


def select_by_position(
    df: DataFrame, positions: Mapping[str, int], keep: Sequence[str] = ()
) -> DataFrame:
    """Select and rename columns by 1-based position. ``keep`` columns pass through uncounted."""
    fields = [name for name in df.columns if name not in keep]
    max_position = max(positions.values())
    if len(fields) < max_position:
        raise LayoutError(
            f"the layout needs {max_position} positions, but the input has {len(fields)}"
        )
    select_exprs = [
        f"`{fields[position - 1]}` AS `{name}`" for name, position in positions.items()
    ]
    return df.selectExpr(*keep, *select_exprs)


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Apply :func:`union_by_name`, adding a leading ``source_col`` with each row's table name."""
    return union_by_name(
        [df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()]
    )


def pivot_bins(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    absent: float | None = None,
    n_bins: int = N_BINS,
) -> DataFrame:
    """Pivot one row per key and ``bin_id`` into one row per key with an array for each column.

    Any of the ``n_bins`` that is missing is filled with ``absent``. ``bin_ids`` lists those present.
    """
    bin_map = F.map_from_entries(F.collect_list(F.struct("bin_id", F.struct(*columns))))
    fill_value = "null" if absent is None else f"{absent}D"
    array_exprs = [
        f"transform(sequence(1, {n_bins}),"
        f" id -> if(by_bin[id] IS NULL, {fill_value}, by_bin[id].`{name}`)) AS `{name}`"
        for name in columns
    ]
    return (
        df.groupBy(*keys)
        .agg(bin_map.alias("by_bin"))
        .selectExpr(*keys, "sort_array(map_keys(by_bin)) AS bin_ids", *array_exprs)
    )
