"""Brute-force reference statistics for small inputs, using exact arithmetic where practical."""

from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np


def gini(points):
    """Compute the weighted Gini coefficient of (value, weight) points over all ordered pairs."""
    exact_points = [(Fraction(x), Fraction(w)) for x, w in points]
    denominator = (
        2 * sum(w for _, w in exact_points) * sum(x * w for x, w in exact_points)
    )
    abs_diff_sum = sum(
        w * v * abs(x - y) for x, w in exact_points for y, v in exact_points
    )
    return float(abs_diff_sum / denominator) if denominator else None


def weighted_quantile(points, quantile=0.5):
    """Interpolate the weighted quantile, placing each row at its cumulative weight minus half its own weight."""
    rows = sorted((Fraction(x), Fraction(w)) for x, w in points if w > 0)
    if not rows:
        return None
    cumulative_weights = list(accumulate(w for _, w in rows))
    knots = [(end - w / 2, x) for end, (x, w) in zip(cumulative_weights, rows)]
    target = cumulative_weights[-1] * Fraction(quantile)
    for (start, low), (end, high) in pairwise(knots):
        if start <= target <= end:
            return float(low + (high - low) * (target - start) / (end - start))
    return float(rows[0][0] if target < knots[0][0] else rows[-1][0])


def cumulative_income(points, pct):
    """Return the total income of the poorest ``pct`` percent of the weighted population."""
    rows = sorted((Fraction(x), Fraction(w)) for x, w in points if w > 0)
    remaining_weight = sum(w for _, w in rows) * pct / 100
    income = 0
    for x, w in rows:
        income += x * min(w, remaining_weight)
        remaining_weight -= min(w, remaining_weight)
    return float(income)


def fixed_effect_residuals(values, *factors):
    """Return the residuals of an OLS regression of the values on dummies for every factor level."""
    dummies = np.array(
        [
            [entry == level for entry in factor]
            for factor in factors
            for level in set(factor)
        ],
        float,
    ).T
    values = np.array(values, float)
    return values - dummies @ np.linalg.lstsq(dummies, values, rcond=None)[0]
