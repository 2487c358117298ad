"""A two-layer neural network for binary classification in NumPy, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 48
TRAINING_STEPS = 1200

_NUM_FOLDS = 3
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.002
_INPUT_NOISE = 0.3
_MAX_Z_SCORE = 6
_TEMPERATURES = np.geomspace(0.5, 8, 41)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        seed: int = 0,
    ) -> "Network":
        """Train on all rows and select the temperature that minimizes the out-of-fold log loss."""
        folds = np.arange(len(labels)) % _NUM_FOLDS
        oof_logits = np.zeros(len(labels))
        for fold in range(_NUM_FOLDS):
            is_train = folds != fold
            oof_logits[~is_train] = cls._train(
                features[is_train], labels[is_train], weights[is_train], seed
            ).logits(features[~is_train])
        losses = (
            np.logaddexp(
                0, np.where(labels, -oof_logits, oof_logits) / _TEMPERATURES[:, None]
            )
            @ weights
        )
        return replace(
            cls._train(features, labels, weights, seed),
            temperature=_TEMPERATURES[losses.argmin()],
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, _standardize(features, self.centre, self.scale))[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        # Round for reproducibility: the low-order bits of a matrix product depend on the rest of the batch.
        return sigmoid(self.logits(features) / self.temperature).round(10)

    @classmethod
    def _train(
        cls, features: np.ndarray, labels: np.ndarray, weights: np.ndarray, seed: int
    ) -> "Network":
        """Train with Adam on noisy mini-batches. The output layer starts at zero, so with no rows all logits stay 0."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        hidden_weights = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
        layers = (
            hidden_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        if not len(labels):
            return cls(np.zeros(num_features), np.ones(num_features), layers)

        centre = features.mean(axis=0, dtype=float)
        scale = features.std(axis=0, dtype=float) + 1e-3
        standardized = _standardize(features, centre, scale)
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in layers] for _ in range(2)
        )
        noise = rng.normal(
            0, _INPUT_NOISE, (TRAINING_STEPS + _BATCH_SIZE, num_features)
        )
        for step, batch in enumerate(
            rng.integers(len(labels), size=(TRAINING_STEPS, _BATCH_SIZE)), 1
        ):
            gradients = _compute_gradients(
                layers,
                standardized[batch] + noise[step : step + _BATCH_SIZE],
                labels[batch],
                weights[batch],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / TRAINING_STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for layer, gradient, first_moment, second_moment in zip(
                layers, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return cls(centre, scale, layers)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def compute_class_weights(labels: np.ndarray, positive_rate: float) -> np.ndarray:
    """Return row weights with mean 1 that reweight a stratified sample to the corpus's positive rate."""
    num_positive = np.count_nonzero(labels)
    return len(labels) * np.where(
        labels,
        positive_rate / max(num_positive, 1),
        (1 - positive_rate) / max(len(labels) - num_positive, 1),
    )


def _standardize(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Return z-scores, clipped so that a single out-of-distribution feature cannot dominate the others."""
    return np.clip((features - centre) / scale, -_MAX_Z_SCORE, _MAX_Z_SCORE)


def _forward(
    layers: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _compute_gradients(
    layers: tuple[np.ndarray, ...],
    inputs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> list[np.ndarray]:
    """Return the gradient of the weighted cross-entropy plus weight decay for each parameter array."""
    hidden_weights, _, output_weights, _ = layers
    hidden, logits = _forward(layers, inputs)
    output_errors = weights * (sigmoid(logits) - labels) / len(labels)
    hidden_errors = np.outer(output_errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ output_errors + _WEIGHT_DECAY * output_weights,
        output_errors.sum(keepdims=True),
    ]
