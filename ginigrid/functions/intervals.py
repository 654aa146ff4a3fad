"""Bin values into right-closed intervals and label those intervals."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from ginigrid.bin_schemes import DEFAULT_BIN_SCHEME, BinScheme
from ginigrid.definitions import BAND_BREAKS, BIN_LABELS


def interval_number(value: Column, breaks: Sequence[float | Column]) -> Column:
    """Return the 1-based index of the right-closed interval that contains ``value``.

    ``breaks`` must be ascending. The first and last intervals are unbounded. Nulls stay null.
    """
    case_expr = F.when(value <= breaks[0], 1)
    for index, upper_bound in enumerate(breaks[1:], start=2):
        case_expr = case_expr.when(value <= upper_bound, index)
    return case_expr.when(value > breaks[-1], len(breaks) + 1)


def income_bin(income: Column, scheme: BinScheme = DEFAULT_BIN_SCHEME) -> Column:
    """Return the 1-based bin ID of an income in whole dollars. Negative incomes fall in bin 1."""
    return interval_number(income, [edge - 1 for edge in scheme.edges])


def percentile_band(
    percent_rank: Column, breaks: Sequence[float] = BAND_BREAKS
) -> Column:
    """Return the band of a percent rank. A rank exactly on a break belongs to the lower band."""
    return interval_number(percent_rank, breaks)


def bin_label(bin_id: Column, scheme: BinScheme = DEFAULT_BIN_SCHEME) -> Column:
    """Return the published label of a bin, such as ``$10,000 to $14,999``. Bin 0 is the total."""
    return F.get(F.lit([BIN_LABELS[0], *scheme.labels]), bin_id)


def bin_id_from_label(label: Column, scheme: BinScheme = DEFAULT_BIN_SCHEME) -> Column:
    """Return the 1-based bin ID for a label, or null if the label is unknown.

    Use this as the sort key, because labels do not sort correctly as strings.
    """
    position = F.array_position(F.lit(list(scheme.labels)), label)
    return F.nullif(position, F.lit(0)).cast("int")


def band_interval(band: Column, breaks: Sequence[float] = BAND_BREAKS) -> Column:
    """A band's percent ranks in interval notation, such as ``(0.074,0.132]``."""
    bounds = ["-Inf", *(f"{bound:g}" for bound in breaks), "1"]
    return F.get(F.lit([f"({low},{high}]" for low, high in pairwise(bounds)]), band - 1)


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements ``<= value`` in a sorted array of size ``length``, using binary search."""
    steps = F.array(
        *[F.lit(1 << bit) for bit in reversed(range(max(length.bit_length(), 1)))]
    )

    def advance(count: Column, step: Column) -> Column:
        return count + F.when(
            F.get(sorted_array, count + step - 1) <= value, step
        ).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance)
