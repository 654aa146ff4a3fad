"""Rake survey weights to the published income and tenure shares of each state and year.

Households with the same income bin and tenure always get the same factor. The iterations therefore
run on one row of 32 totals per state and year, and the factors are applied once at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.analysis.housing import OWNS, RENTS
from ginigrid.analysis.observed import STATE_YEAR
from ginigrid.definitions import BIN_IDS, N_BINS
from ginigrid.functions.binned import array_product, array_sum
from ginigrid.functions.cells import extract_state_fips
from ginigrid.functions.intervals import income_bin
from ginigrid.operators.joins import lookup_join
from ginigrid.sources.survey import filter_valid_weighted_incomes
from ginigrid.workspace import store


def rake_weights(
    households: DataFrame,
    county_bins: DataFrame,
    measures: DataFrame,
    n_iterations: int = 20,
) -> DataFrame:
    """Return owners and renters that have a valid income and weight, adding ``raked_weight``.

    ``county_bins`` is the output of :func:`ginigrid.sources.county_bins.union_bin_layouts` and
    ``measures`` that of :func:`ginigrid.sources.profiles.parse_measures`. Each iteration matches
    the income shares, then the tenure shares, and preserves the total weight. An adjustment is
    skipped for a state-year that has households in a category without a positive target.
    """
    # Cells 0 to 15 are the owners by income bin, and 16 to 31 the renters.
    cell = (
        income_bin(F.col("hhincome"))
        - 1
        + (F.col("ownershp") == RENTS).cast("int") * N_BINS
    )
    eligible = filter_valid_weighted_incomes(households).filter(
        F.col("ownershp").isin(OWNS, RENTS)
    )
    with_cells = store(eligible.withColumn("cell", cell), "households")
    sums_sql = ", ".join(
        f"sum(if(cell = {index}, weight, 0D))" for index in range(2 * N_BINS)
    )
    initial = F.col("start")
    totals = (
        with_cells.groupBy(*STATE_YEAR, "cell")
        .agg(F.sum("hhwt").alias("weight"))
        .groupBy(*STATE_YEAR)
        .agg(F.expr(f"array({sums_sql}) AS start"))
        .join(_compute_bin_targets(county_bins), STATE_YEAR, "left")
        .join(_compute_tenure_targets(measures), STATE_YEAR, "left")
        .withColumns(
            {
                "bin_goals": _target_weights(
                    _sum_by_bin(initial), F.col("bin_targets")
                ),
                "tenure_goals": _target_weights(
                    _sum_by_tenure(initial), F.col("tenure_targets")
                ),
            }
        )
    )
    raked = F.aggregate(
        F.flatten(F.array_repeat(F.lit([True, False]), n_iterations)),
        initial,
        _rake_cells,
    )
    factors = totals.select(
        *STATE_YEAR, _raking_factors(raked, initial).alias("factors")
    )
    return (
        lookup_join(with_cells, factors, STATE_YEAR, width=4)
        .withColumn("raked_weight", F.expr("hhwt * factors[cell]"))
        .select(*households.columns, "raked_weight")
    )


def _compute_bin_targets(county_bins: DataFrame) -> DataFrame:
    sums_sql = ", ".join(
        f"sum(if(cells[{bin_id}] > 0, cells[{bin_id}], null))" for bin_id in BIN_IDS
    )
    return county_bins.groupBy(*STATE_YEAR).agg(
        F.expr(f"array({sums_sql}) AS bin_targets")
    )


def _compute_tenure_targets(measures: DataFrame) -> DataFrame:
    unit_counts = [F.col("owner_occupied_units"), F.col("renter_occupied_units")]
    targets = F.array(*[F.sum(F.when(count > 0, count)) for count in unit_counts])
    by_state = measures.groupBy("year", extract_state_fips("fips").alias("state"))
    return by_state.agg(targets.alias("tenure_targets"))


def _sum_by_bin(cells: Column) -> Column:
    owners = F.slice(cells, 1, N_BINS)
    renters = F.slice(cells, N_BINS + 1, N_BINS)
    return F.zip_with(
        owners,
        renters,
        lambda owner_weight, renter_weight: owner_weight + renter_weight,
    )


def _sum_by_tenure(cells: Column) -> Column:
    return F.array(
        *[array_sum(F.slice(cells, start, N_BINS)) for start in (1, N_BINS + 1)]
    )


def _target_weights(weights: Column, targets: Column) -> Column:
    """Scale the targets to the total weight; all null if a non-empty category has no target."""
    masked_targets = F.zip_with(
        weights,
        targets,
        lambda weight, target: F.when(weight > 0, target).otherwise(0.0),
    )
    scale = F.try_divide(array_sum(weights), array_sum(masked_targets))
    return array_product(masked_targets, F.array_repeat(scale, F.size(weights)))


def _raking_factors(targets: Column, weights: Column) -> Column:
    """Divide targets by weights, defaulting to 1 where either is null or the weight is zero."""
    return F.zip_with(
        targets, weights, lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(1.0))
    )


def _rake_cells(cells: Column, to_bins: Column) -> Column:
    bin_factors = _raking_factors(F.col("bin_goals"), _sum_by_bin(cells))
    tenure_factors = _raking_factors(F.col("tenure_goals"), _sum_by_tenure(cells))
    factors_by_tenure = F.when(to_bins, F.array_repeat(bin_factors, 2)).otherwise(
        F.transform(tenure_factors, lambda factor: F.array_repeat(factor, N_BINS))
    )
    return F.coalesce(array_product(cells, F.flatten(factors_by_tenure)), cells)
