"""Exact, non-iterative removal of unit and period fixed effects from an unbalanced panel.

Demeaning by unit removes the unit effects. The period effects then follow from a linear system
with one equation per period, which is aggregated in Spark and solved once per group.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ginigrid.operators.joins import lookup_join
from ginigrid.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def two_way_residuals(
    panel_df: DataFrame,
    group_cols: Sequence[str],
    unit_col: str,
    period_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<column>_residual``, the least-squares residual after fitting unit and period effects.

    Each group in ``group_cols`` is fitted independently. The panel must have no nulls and one row
    per group, unit and period. Units may have high cardinality; periods must be few, such as years.
    """
    unit_window = Window.partitionBy(*group_cols, unit_col)
    deviations = {
        f"{name}_residual": F.col(name) - F.avg(name).over(unit_window)
        for name in value_cols
    }
    observed_periods = F.sort_array(F.collect_list(period_col).over(unit_window))
    demeaned_df = materialize(
        panel_df.withColumns({**deviations, "unit_periods": observed_periods})
    )

    effects_df = _estimate_period_effects(
        demeaned_df, list(group_cols), period_col, list(deviations)
    )
    residual_exprs = {
        name: F.expr(
            f"`{name}` - effects[`{period_col}`].`{name}`"
            f" + aggregate(unit_periods, 0D, (total, p) -> total + effects[p].`{name}`)"
            " / size(unit_periods)"
        )
        for name in deviations
    }
    residuals_df = lookup_join(demeaned_df, effects_df, group_cols).withColumns(
        residual_exprs
    )
    return residuals_df.select(*panel_df.columns, *deviations)


def _estimate_period_effects(
    demeaned_df: DataFrame,
    group_cols: list[str],
    period_col: str,
    deviations: list[str],
) -> DataFrame:
    """Return one ``effects`` map per group, from period to its effect on each demeaned column."""
    # Units observed in the same periods contribute to the same terms, so aggregate before exploding.
    period_patterns_df = demeaned_df.groupBy(
        *group_cols, "unit_periods", period_col
    ).agg(F.count("*").alias("link"), *[F.sum(name).alias(name) for name in deviations])
    n_periods = F.size("unit_periods")
    weighted_sums = [
        F.sum(F.col(name) / n_periods).alias(name) for name in ["link", *deviations]
    ]
    equations_df = (
        period_patterns_df.withColumn("other_period", F.explode("unit_periods"))
        .groupBy(*group_cols, period_col, "other_period")
        .agg(*weighted_sums)
    )

    def solve_normal_equations(terms_pdf: pd.DataFrame) -> pd.DataFrame:
        periods, row_indices = np.unique(
            terms_pdf[period_col].to_numpy(), return_inverse=True
        )
        adjacency = np.zeros((len(periods), len(periods)))
        adjacency[row_indices, np.searchsorted(periods, terms_pdf["other_period"])] = (
            terms_pdf["link"]
        )
        np.fill_diagonal(adjacency, 0.0)
        period_totals = np.column_stack(
            [np.bincount(row_indices, terms_pdf[name]) for name in deviations]
        )
        # Effects are identified only up to a constant per connected set of periods; any solution is valid.
        solution = np.linalg.lstsq(
            np.diag(adjacency.sum(axis=1)) - adjacency, period_totals, rcond=1e-13
        )[0]
        group_key = {name: terms_pdf[name].iloc[0] for name in group_cols}
        return pd.DataFrame(
            {**group_key, period_col: periods, **dict(zip(deviations, solution.T))}
        )

    effects_by_period = F.map_from_entries(
        F.collect_list(F.struct(period_col, F.struct(*deviations)))
    )
    return (
        equations_df.groupBy(*group_cols)
        .applyInPandas(
            solve_normal_equations,
            equations_df.select(*group_cols, period_col, *deviations).schema,
        )
        .groupBy(*group_cols)
        .agg(effects_by_period.alias("effects"))
    )
