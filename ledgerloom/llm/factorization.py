"""A factorization machine for rows of binary features (Rendle, 2010).

A row's logit is the sum of a bias, its feature weights, and the pairwise dot products of its
features' latent factors. Rows use a CSR layout: a flat array of feature indices plus row offsets.
"""

from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.batches import bounds_from_sizes, segment_ids, ranges

# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99
_FACTOR_INIT_SCALE = 0.05


@dataclass(frozen=True)
class FitOptions:
    """Training hyperparameters. Both penalties are relative to the summed log loss.

    Attributes:
        rank: The number of factors per feature. With 0, the model is additive.
        sparsity: The L1 penalty on a weight's distance from its prior.
        shrinkage: The L2 penalty on the factors.
    """

    rank: int = 4
    steps: int = 400
    batch_rows: int = 4096
    weight_step: float = 0.3
    factor_step: float = 0.1
    sparsity: float = 0.2
    shrinkage: float = 3.0
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Model parameters. ``weights`` and each row of ``factors`` have one entry per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        row_ids = segment_ids(bounds)
        num_rows = len(bounds) - 1
        linear_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        logits = self.bias + np.bincount(row_ids, linear_terms[features], num_rows)
        for factor in self.factors:
            logits += np.bincount(row_ids, factor[features], num_rows) ** 2 / 2
        return np.exp(-np.logaddexp(0, -logits))

    def gradients(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""
        row_ids = segment_ids(bounds)
        num_features = len(self.weights)
        errors = (self.probabilities(features, bounds) - labels) / len(labels)
        weight_grads = np.bincount(features, errors[row_ids], num_features)
        factor_grads = -self.factors * weight_grads
        for factor, gradient in zip(self.factors, factor_grads, strict=True):
            factor_sums = np.bincount(row_ids, factor[features], len(labels))
            gradient += np.bincount(
                features, (errors * factor_sums)[row_ids], num_features
            )
        return [errors.sum(keepdims=True), weight_grads, factor_grads]


def fit_factorization_machine(
    features: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    prior_weights: np.ndarray,
    options: FitOptions,
) -> FactorizationMachine:
    """Train with proximal Adam and linear learning rate decay. Both classes must be present."""
    rng = np.random.default_rng(options.seed)
    num_rows = len(labels)
    sizes = np.diff(bounds)
    model = FactorizationMachine(
        np.log([labels.mean() / (1 - labels.mean())]),
        prior_weights.copy(),
        rng.normal(0, _FACTOR_INIT_SCALE, (options.rank, len(prior_weights))),
    )
    optimizers = [
        _ProximalAdam(model.bias, options.weight_step),
        _ProximalAdam(
            model.weights, options.weight_step, l1=options.sparsity / num_rows
        ),
        _ProximalAdam(
            model.factors, options.factor_step, l2=options.shrinkage / num_rows
        ),
    ]
    for step in range(1, options.steps + 1):
        row_ids = rng.permutation(num_rows)[: options.batch_rows]
        batch = (
            features[ranges(bounds[row_ids], sizes[row_ids])],
            bounds_from_sizes(sizes[row_ids]),
            labels[row_ids],
        )
        for optimizer, gradient in zip(
            optimizers, model.gradients(*batch), strict=True
        ):
            optimizer.advance(gradient, step, options.steps)
    return model


class _ProximalAdam:
    """In-place optimizer. ``l1`` shrinks parameters toward their initial values, ``l2`` toward 0."""

    def __init__(
        self, values: np.ndarray, step_size: float, l1: float = 0.0, l2: float = 0.0
    ):
        self._values, self._start = values, values.copy()
        self._step_size = step_size
        self._l1 = l1
        self._l2 = l2
        self._mean, self._square = np.zeros((2, *values.shape))

    def advance(self, gradient: np.ndarray, step: int, total_steps: int) -> None:
        gradient = gradient + self._l2 * self._values
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _SQUARE_MOMENTUM) * (gradient**2 - self._square)
        scale = (
            np.sqrt(self._square / (1 - _SQUARE_MOMENTUM**step))
            + self._l1
            + self._l2
            + 1e-12
        )
        effective_lr = self._step_size * (1 - step / (total_steps + 1)) / scale
        self._values -= effective_lr * self._mean / (1 - _MOMENTUM**step)
        self._values -= np.clip(
            self._values - self._start,
            -effective_lr * self._l1,
            effective_lr * self._l1,
        )
