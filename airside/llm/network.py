"""A two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., ICML 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 256
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001
_CALIBRATION_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.25, 16, 121)


class MlpClassifier(NamedTuple):
    """Binary classifier with standardised inputs, one ReLU hidden layer and a single output."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.mean) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    steps: int = 2000,
    seed: int = 0,
) -> MlpClassifier:
    """Train on pre-shuffled rows with 0/1 labels, holding out the last 20% to calibrate the temperature.

    If the input is empty, the model always predicts a probability of 0.5.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden_weights = rng.standard_normal((n_features, hidden_units)) / np.sqrt(
        n_features
    )
    layers = [
        hidden_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]
    if not len(labels):
        return MlpClassifier(np.zeros(n_features), np.ones(n_features), layers)
    network = MlpClassifier(features.mean(axis=0), features.std(axis=0) + 1e-3, layers)
    n_train = len(labels) - int(len(labels) * _CALIBRATION_FRACTION)
    _train_with_adam(
        layers,
        (features[:n_train] - network.mean) / network.spread,
        labels[:n_train],
        steps,
        rng,
    )
    return network._replace(
        temperature=fit_temperature(
            network.logits(features[n_train:]), labels[n_train:]
        )
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy.

    Uses Platt's smoothed targets to avoid overconfidence on small samples.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train_with_adam(
    layers: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray, steps: int, rng
) -> None:
    """Update ``layers`` in place to minimise cross-entropy, using Adam with linear learning rate decay to zero."""
    first_moments = [np.zeros_like(param) for param in layers]
    second_moments = [np.zeros_like(param) for param in layers]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden, logits = _forward(layers, inputs[batch_indices])
        output_grad = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        hidden_grad = np.outer(output_grad, layers[2]) * (hidden > 0)
        grads = [
            inputs[batch_indices].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            output_grad @ hidden,
            output_grad.sum(),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            layers, grads, first_moments, second_moments
        ):
            regularised_grad = grad + _WEIGHT_DECAY * param
            first_moment += 0.1 * (regularised_grad - first_moment)
            second_moment += 0.001 * (regularised_grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
