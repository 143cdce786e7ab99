"""A two-layer neural network for binary classification, calibrated with temperature scaling.

Temperature scaling follows Guo et al., "On Calibration of Modern Neural Networks" (2017).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 128
_EPOCHS = 20
_MIN_STEPS = 400
_LEARNING_RATE = 0.005
_MOMENTUM = 0.9
_WEIGHT_DECAY = 0.003
_TEMPERATURES = np.geomspace(0.25, 8, 101)

# Every n-th row is held out from training and used to fit the temperature.
_CALIBRATION_STRIDE = 6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardized inputs, one ReLU hidden layer, and a logit divided by ``temperature``."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        hidden_units: int = 32,
        seed: int = 0,
    ) -> Network:
        """Train with Adam and calibrate on a holdout set. A model fitted on empty input always predicts 0.5."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        hidden_weights = rng.normal(
            0, 0.3 / np.sqrt(num_features), (num_features, hidden_units)
        )
        weights = (
            hidden_weights,
            np.zeros(hidden_units),
            np.zeros(hidden_units),
            np.zeros(1),
        )
        if not len(labels):
            return cls(np.zeros(num_features), np.ones(num_features), weights)

        label_order = np.argsort(labels, kind="stable")
        calibration_indices = label_order[
            _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
        ]
        model = cls(features.mean(axis=0), features.std(axis=0) + 1e-6, weights)
        train_indices = np.setdiff1d(label_order, calibration_indices)

        def compute_gradients() -> tuple[np.ndarray, ...]:
            batch_indices = rng.choice(train_indices, _BATCH_ROWS)
            return model._gradients(features[batch_indices], labels[batch_indices])

        minimize_with_adam(
            weights,
            compute_gradients,
            max(_MIN_STEPS, _EPOCHS * len(train_indices) // _BATCH_ROWS),
            _LEARNING_RATE,
        )
        temperature = fit_temperature(
            model.logits(features[calibration_indices]), labels[calibration_indices]
        )
        return replace(model, temperature=temperature)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[-1]

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features.astype(float) - self.mean) / self.deviation
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        hidden_weights, _, output_weights, _ = self.weights
        inputs, hidden, logits = self._forward(features)
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
        return (
            inputs.T @ hidden_grads + _WEIGHT_DECAY * hidden_weights,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + _WEIGHT_DECAY * output_weights,
            logit_grads.sum(keepdims=True),
        )


def minimize_with_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
    memory: float = 0.999,
) -> None:
    """Update weights in place with Adam, decaying the learning rate linearly to zero. ``memory`` is Adam's beta2."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - step / steps)
            * np.sqrt(1 - memory**step)
            / (1 - _MOMENTUM**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - memory) * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximizes the likelihood of the held-out labels.

    Labels are Laplace-smoothed to avoid overconfidence when a small holdout set is classified perfectly.
    """
    if not len(labels):
        return 1.0
    smoothed_labels = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - smoothed_labels * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )
