"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass

import numpy as np

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 2000
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_CALIBRATION_STRIDE = 5
_WEIGHT_PENALTIES = (0.001, 0.01, 0.1)
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        inputs = (features - self.centre) / self.scale
        return _sigmoid(_compute_logits(self.layers, inputs) / self.temperature)


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> MLPClassifier:
    """Train on a stratified 80% split and tune the L2 penalty and temperature on the holdout.

    If either class is missing, the model predicts the smoothed frequency of label 1 for every row.
    """
    n_features = features.shape[1]
    if len(np.unique(labels)) < 2:
        log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        bias_only_layers = [
            np.zeros((n_features, 1)),
            np.zeros(1),
            np.zeros(1),
            log_odds,
        ]
        return MLPClassifier(
            np.zeros(n_features), np.ones(n_features), bias_only_layers, 1.0
        )

    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = (features - centre) / scale
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    models = [
        _train_with_adam(inputs[~is_holdout], labels[~is_holdout], penalty, seed)
        for penalty in _WEIGHT_PENALTIES
    ]
    calibrations = [
        _calibrate_temperature(
            _compute_logits(layers, inputs[is_holdout]), labels[is_holdout]
        )
        for layers in models
    ]
    best_index = int(np.argmin([loss for loss, _ in calibrations]))
    return MLPClassifier(centre, scale, models[best_index], calibrations[best_index][1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _compute_logits(layers: list[np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass, using ``einsum`` over ``@`` so rounding does not depend on the batch."""
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(np.einsum("ij,jk->ik", inputs, hidden_weights) + hidden_bias, 0)
    return np.einsum("ik,k->i", hidden, output_weights) + output_bias


def _train_with_adam(
    inputs: np.ndarray, labels: np.ndarray, penalty: float, seed: int
) -> list[np.ndarray]:
    """Minimise L2-regularised log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    n_features = inputs.shape[1]
    layers = [
        rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
        np.zeros(1),
    ]
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(0, len(labels), _BATCH_SIZE)
        batch = inputs[batch_indices].astype(float)
        hidden = np.maximum(batch @ hidden_weights + hidden_bias, 0)
        error = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = [
            batch.T @ hidden_error + penalty * hidden_weights,
            hidden_error.sum(axis=0),
            error @ hidden + penalty * output_weights,
            error.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, first_moment, second_moment, gradient in zip(
            layers, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return layers


def _calibrate_temperature(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Grid-search the temperature and return the best ``(log_loss, temperature)`` (Guo et al., 2017).

    Targets are smoothed as in Platt scaling to avoid overconfidence on a small, perfectly
    classified holdout set.
    """
    n_positive = labels.sum()
    if not 0 < n_positive < len(labels):
        return 0.0, 1.0
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )

    def log_loss(scaled_logits: np.ndarray) -> float:
        return float((np.logaddexp(0, scaled_logits) - targets * scaled_logits).mean())

    return min(
        (log_loss(logits / temperature), temperature)
        for temperature in _TEMPERATURES.tolist()
    )
