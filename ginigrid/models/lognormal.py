"""Fit a lognormal income distribution to each tract's bin counts by maximum likelihood.

Unlike a Gini computed from bin medians, the fitted Gini includes within-bin inequality. The
log-likelihood is concave in ``mu / sigma`` and ``1 / sigma``, so Newton's method with step halving
always converges to the maximum. Spark SQL has no normal CDF, so the optimisation runs in NumPy,
vectorised over all tracts in an Arrow batch.
"""

import logging
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ginigrid.definitions import BIN_EDGES, N_BINS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With fewer non-empty bins, the likelihood may have no maximum.
MIN_OCCUPIED_BINS = 3

_LOG_EDGE_MEAN = float(np.log(BIN_EDGES).mean())
_CENTRED_LOG_EDGES = np.log(BIN_EDGES) - _LOG_EDGE_MEAN
_MAX_STEPS = 500
_STEP_TOLERANCE = 1e-7
_TAIL_DEGREE = 26


def fit_lognormals(tracts: DataFrame) -> DataFrame:
    """Estimate ``mu`` and ``sigma`` of log income and the implied ``gini`` for each tract-year.

    All three are null if a count is missing, fewer than three bins are non-empty, or the fit does
    not converge. Non-convergence also logs a warning on the executor.
    """
    schema = "year int, geoid string, mu double, sigma double, gini double"
    return tracts.select("year", "geoid", "counts").mapInArrow(_fit_batches, schema)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (
            batch["counts"].flatten().to_numpy(zero_copy_only=False).reshape(-1, N_BINS)
        )
        is_valid = ~np.isnan(counts).any(axis=1) & (
            (counts > 0).sum(axis=1) >= MIN_OCCUPIED_BINS
        )
        params = np.full((len(counts), 2), np.nan)
        with np.errstate(all="ignore"):
            params[is_valid] = _maximise_likelihood(
                counts[is_valid] / counts[is_valid].sum(axis=1, keepdims=True)
            )
        sigma = 1 / params[:, 1]
        mu = _LOG_EDGE_MEAN + params[:, 0] * sigma
        gini = 1 - 2 * np.exp(_log_normal_sf(sigma / math.sqrt(2)))
        results = {"mu": mu, "sigma": sigma, "gini": gini}
        nullable_columns = {
            name: pa.array(values, from_pandas=True) for name, values in results.items()
        }
        yield pa.record_batch(
            {"year": batch["year"], "geoid": batch["geoid"], **nullable_columns}
        )


def _maximise_likelihood(shares: np.ndarray) -> np.ndarray:
    """Estimate ``mu / sigma`` and ``1 / sigma`` for each row, initialised from its bin moments."""
    midpoints = np.r_[
        _CENTRED_LOG_EDGES[0] - 0.5,
        (_CENTRED_LOG_EDGES[1:] + _CENTRED_LOG_EDGES[:-1]) / 2,
        _CENTRED_LOG_EDGES[-1] + 0.4,
    ]
    mean = (shares * midpoints).sum(axis=1)
    std = np.sqrt((shares * (midpoints - mean[:, None]) ** 2).sum(axis=1) + 1e-3)
    params = np.column_stack([mean / std, 1 / std])
    loglik = np.full(len(shares), -np.inf)
    step = np.zeros_like(params)
    active = np.arange(len(shares))
    for _ in range(_MAX_STEPS):
        if not active.size:
            break
        trial = params[active] + step[active]
        trial_loglik, next_step = _newton_step(shares[active], trial)
        improved = (trial[:, 1] > 0) & (trial_loglik >= loglik[active] * (1 + 1e-12))
        accepted = active[improved]
        params[accepted], loglik[accepted], step[accepted] = (
            trial[improved],
            trial_loglik[improved],
            next_step[improved],
        )
        step[active[~improved]] /= 2
        active = active[
            np.abs(step[active]).max(axis=1) > _STEP_TOLERANCE * params[active, 1]
        ]
    if active.size:
        logging.getLogger(__name__).warning(
            "%d fits did not converge and are null", active.size
        )
        params[active] = np.nan
    return params + step


def _newton_step(shares: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and the Newton step at the given parameters."""
    z = at[:, 1:] * _CENTRED_LOG_EDGES - at[:, :1]
    log_p = _log_bin_probabilities(z)
    log_density = -0.5 * z * z - 0.5 * math.log(2 * math.pi)
    # Ratio of the density at each edge to the probability of the bin below it and the bin above it.
    ratio_below = np.exp(log_density - log_p[:, :-1])
    ratio_above = np.exp(log_density - log_p[:, 1:])

    def diff_bin_edges(edge_values: np.ndarray | float) -> np.ndarray:
        diff = np.zeros_like(log_p)
        diff[:, :-1] = ratio_below * edge_values
        diff[:, 1:] -= ratio_above * edge_values
        return diff

    def weighted_mean(bin_values: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", shares, bin_values)

    da = diff_bin_edges(-1.0)
    db = diff_bin_edges(_CENTRED_LOG_EDGES)
    grad_a = weighted_mean(da)
    grad_b = weighted_mean(db)
    h_aa = weighted_mean(da * da + diff_bin_edges(z))
    h_ab = weighted_mean(da * db - diff_bin_edges(z * _CENTRED_LOG_EDGES))
    h_bb = weighted_mean(db * db + diff_bin_edges(z * _CENTRED_LOG_EDGES**2))
    step = (
        np.column_stack([h_bb * grad_a - h_ab * grad_b, h_aa * grad_b - h_ab * grad_a])
        / (h_aa * h_bb - h_ab * h_ab)[:, None]
    )
    return weighted_mean(log_p), step


def _log_bin_probabilities(z: np.ndarray) -> np.ndarray:
    """Return each bin's log probability under a normal, using the nearer tail to avoid underflow."""
    log_tails = np.pad(
        _log_normal_sf(np.abs(z)), ((0, 0), (1, 1)), constant_values=-np.inf
    )
    inner = np.maximum(log_tails[:, :-1], log_tails[:, 1:])
    outer = np.minimum(log_tails[:, :-1], log_tails[:, 1:])
    log_p = inner + np.log1p(-np.exp(outer - inner))
    central_bin = np.arange(len(z)), (z < 0).sum(axis=1)
    log_p[central_bin] = np.log1p(
        -np.exp(inner[central_bin]) - np.exp(outer[central_bin])
    )
    return log_p


def _log_normal_sf(z: np.ndarray) -> np.ndarray:
    """Return the log of the standard normal survival function for z >= 0, to about 14 digits."""
    t = 3 / (3 + z)
    u, scaled_tail = 2 * t - 1, np.zeros_like(t)
    for coefficient in _TAIL_POLYNOMIAL:
        scaled_tail *= u
        scaled_tail += coefficient
    return np.log(t * scaled_tail) - 0.5 * z * z


def _scaled_tail(u: float) -> float:
    """Return the tail divided by its decay and asymptote, as fitted for :func:`_log_normal_sf`."""
    t = (u + 1) / 2
    z = 3 / t - 3
    if z < 3:
        return 0.5 * math.erfc(z / math.sqrt(2)) * math.exp(0.5 * z * z) / t
    # Use Laplace's continued fraction where the product above would lose precision or overflow.
    fraction = z
    for term in range(100, 0, -1):
        fraction = z + term / fraction
    return 1 / (fraction * math.sqrt(2 * math.pi) * t)


_TAIL_POLYNOMIAL = chebyshev.cheb2poly(
    chebyshev.chebinterpolate(np.vectorize(_scaled_tail), _TAIL_DEGREE)
)[::-1]
