"""Ratios and aggregates that return null when undefined, never an error, NaN or imputed value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a percentage, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator) * 100


def ratio_to_positive(value: Column, base: Column) -> Column:
    """Return ``value / base``, such as a growth factor, or null if the base is not positive."""
    return F.when(base > 0, F.try_divide(value, base))


def strict_aggregate(aggregate: Column, value: Column | str) -> Column:
    """Return ``aggregate``, or null if any ``value`` is null. By default, Spark skips nulls."""
    return F.when(F.count(value) == F.count("*"), aggregate)


def sum_where(condition: Column, amount: Column) -> Column:
    """Aggregate: sum ``amount`` over the rows matching ``condition``; 0 if none match."""
    return F.sum(F.when(condition, amount).otherwise(0.0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate: compute the weighted mean of rows with a non-null value and a positive weight."""
    valid_weight = F.when(value.isNotNull() & (weight > 0), weight)
    return F.try_divide(F.sum(value * valid_weight), F.sum(valid_weight))


def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
    """Aggregate: compute ``sum(numerator) / sum(denominator)`` over rows where neither is null."""
    both_non_null = numerator.isNotNull() & denominator.isNotNull()
    return F.try_divide(
        F.sum(F.when(both_non_null, numerator)),
        F.sum(F.when(both_non_null, denominator)),
    )
