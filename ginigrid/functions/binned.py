"""Statistics for binned distributions stored as array columns.

An area's 16 counts are stored in one array, so computing its Gini needs neither a row per bin nor
a shuffle. Null elements propagate to the result.

Most functions unroll the arithmetic for 16 bins so that Spark can generate code for it.
:func:`gini_of_points` and the ``array_`` functions use higher-order functions instead. Those are
about 20 times slower per row but avoid the compilation overhead, which makes them the faster choice
for tables with one row per county or state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ginigrid.definitions import BIN_IDS, N_BINS

GiniFunction = Callable[[str, str], Column]


def bin_total(counts: str, bin_ids: Sequence[int] = BIN_IDS) -> Column:
    """Sum the household counts in the given bins."""
    return F.expr(_sum_sql(_bin_elements_sql(counts, bin_ids)))


def bin_income(values: str, counts: str) -> Column:
    """Compute total income, assuming every household earns the value of its bin."""
    return F.expr(
        _total_income_sql(_bin_elements_sql(values), _bin_elements_sql(counts))
    )


def cumulative_counts(counts: str) -> Column:
    """Return the cumulative household count up to and including each bin."""
    elements = _bin_elements_sql(counts)
    return _array_from_sql([_sum_sql(elements[:bin_id]) for bin_id in BIN_IDS])


def mask_bins(amounts: str, bin_ids_col: str, n_bins: int = N_BINS) -> Column:
    """Set ``amounts`` to 0 in every bin not listed in the array column ``bin_ids_col``."""
    elements = enumerate(_bin_elements_sql(amounts, range(1, n_bins + 1)), start=1)
    return _array_from_sql(
        [
            f"if(array_contains(`{bin_ids_col}`, {bin_id}), {elem}, 0D)"
            for bin_id, elem in elements
        ]
    )


def pool_counts(counts: str, n_bins: int = N_BINS) -> Column:
    """Aggregate: sum the count arrays element-wise. A bin is null if it is null in any row."""
    elements = _bin_elements_sql(counts, range(1, n_bins + 1))
    return _array_from_sql(
        [f"if(count({elem}) = count(*), sum({elem}), null)" for elem in elements]
    )


def merge_bins(counts: str, bin_groups: Sequence[Sequence[int]]) -> Column:
    """Sum the counts into coarser bins, one for each group of bin IDs in ``bin_groups``."""
    return _array_from_sql(
        [_sum_sql(_bin_elements_sql(counts, bin_ids)) for bin_ids in bin_groups]
    )


def interpolate_counts(
    start_counts: str, end_counts: str, elapsed: str, span: str
) -> Column:
    """Linearly interpolate between two count arrays at the fraction ``elapsed / span``."""
    endpoints = zip(_bin_elements_sql(start_counts), _bin_elements_sql(end_counts))
    return _array_from_sql(
        [
            f"{start} + ({end} - {start}) * `{elapsed}` / `{span}`"
            for start, end in endpoints
        ]
    )


def gini_of_bins(values: str, counts: str) -> Column:
    """Compute the Gini coefficient of bins with ascending ``values``, weighted by ``counts``.

    This is the weighted sum of pairwise differences, divided by total weight times total income.
    There is no small-sample correction and no clamping; zero total weight or income gives null.
    """
    # Temporarily replace null with NaN, which propagates the same way without per-step null checks.
    x = [f"coalesce({elem}, double('NaN'))" for elem in _bin_elements_sql(values)]
    w = [f"coalesce({elem}, double('NaN'))" for elem in _bin_elements_sql(counts)]
    return F.expr(
        f"nanvl(try_divide({_pairwise_differences_sql(x, w)}, {_sum_sql(w)} * {_total_income_sql(x, w)}), null)"
    )


def gini_of_points(values: str, weights: str) -> Column:
    """Compute the same Gini as :func:`gini_of_bins` for any number of points in any order.

    After sorting, the differences between a point and all lower points are derived from their
    cumulative weight and income.
    """
    return F.expr(f"""aggregate(
            sort_array(zip_with(`{values}`, `{weights}`, (x, w) -> named_struct('x', x, 'w', w))),
            named_struct('weight', 0D, 'income', 0D, 'gaps', 0D),
            (poorer, point) -> named_struct(
                'weight', poorer.weight + point.w,
                'income', poorer.income + point.w * point.x,
                'gaps', poorer.gaps + point.w * (point.x * poorer.weight - poorer.income)),
            total -> try_divide(total.gaps, total.weight * total.income))""")


def array_sum(array: Column | str) -> Column:
    """Sum the elements of an array of any length."""
    return F.aggregate(array, F.lit(0.0), lambda acc, x: acc + x)


def array_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two arrays of any length element-wise."""
    return F.zip_with(left, right, lambda x, y: x * y)


def _bin_elements_sql(array: str, bin_ids: Sequence[int] = BIN_IDS) -> list[str]:
    return [f"get(`{array}`, {bin_id - 1})" for bin_id in bin_ids]


def _array_from_sql(elements: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(elements)})")


def _sum_sql(terms: Sequence[str]) -> str:
    return f"({' + '.join(terms)})"


def _total_income_sql(x: Sequence[str], w: Sequence[str]) -> str:
    return _sum_sql([f"{value} * {weight}" for value, weight in zip(x, w)])


def _pairwise_differences_sql(x: Sequence[str], w: Sequence[str]) -> str:
    """Build SQL that sums weighted pairwise differences across two halves and within each half."""
    if len(x) == 1:
        return "0D"
    lower = slice(len(x) // 2)
    upper = slice(len(x) // 2, None)
    return (
        f"({_sum_sql(w[lower])} * {_total_income_sql(x[upper], w[upper])}"
        f" - {_sum_sql(w[upper])} * {_total_income_sql(x[lower], w[lower])}"
        f" + {_pairwise_differences_sql(x[lower], w[lower])} + {_pairwise_differences_sql(x[upper], w[upper])})"
    )
