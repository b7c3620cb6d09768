"""Regularised quadratic discriminant analysis for two classes (Friedman, JASA 1989)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Keeps the covariance matrix invertible even if a feature is constant.
VARIANCE_FLOOR = 1e-6


def compute_moments(features: np.ndarray) -> np.ndarray:
    """Return the row count, feature sums and sums of products as one matrix that is additive across partitions."""
    augmented = np.column_stack([np.ones(len(features)), features])
    return augmented.T @ augmented


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density. `whitening` is the precomputed inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        squared_mahalanobis = (((features - self.mean) @ self.whitening.T) ** 2).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """The prior log odds of label 1 and one density per class. `classes` is empty if either label has no samples."""

    prior: float
    classes: tuple[Gaussian, ...]

    @classmethod
    def fit(
        cls, class_moments: np.ndarray, pooling: float, shrinkage: float
    ) -> Discriminant:
        """Fit the model from the `compute_moments` matrices of labels 0 and 1.

        Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards the pooled
        diagonal by `shrinkage`, so the result does not depend on feature scale.
        """
        counts = class_moments[:, 0, 0]
        prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(prior, ())
        means = class_moments[:, 0, 1:] / counts[:, None]
        covariances = (
            class_moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled = np.average(covariances, axis=0, weights=counts)
        blended = (1 - pooling) * covariances + pooling * pooled
        shrunk = (1 - shrinkage) * blended + np.diag(
            shrinkage * np.diag(pooled) + VARIANCE_FLOOR
        )
        return cls(
            prior,
            tuple(map(Gaussian, means, np.linalg.inv(np.linalg.cholesky(shrunk)))),
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row."""
        log_odds = np.full(len(features), self.prior)
        if self.classes:
            log_odds += self.classes[1].log_density(features) - self.classes[
                0
            ].log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))
