"""The Bradley-Terry model: a beats b with probability sigmoid(strength(a) - strength(b))."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_NUM_SEGMENTS = 6
_PAIRS_PER_BATCH = 4096
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class StrengthModel:
    """Models strength as a sum of piecewise linear functions, one per feature.

    Each function is constant outside the training range, so strengths are bounded.
    """

    low: np.ndarray
    piece_width: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        winners: np.ndarray,
        losers: np.ndarray,
        l2_penalty: float,
    ) -> StrengthModel:
        """Minimise the logistic loss on pairwise feature differences using Newton's method."""
        if not len(winners):
            features = np.zeros((1, features.shape[1]))
        feature_min = features.min(axis=0)
        feature_range = np.ptp(features, axis=0)
        weights = np.zeros(len(feature_min) * _NUM_SEGMENTS)
        model = cls(
            feature_min,
            np.where(feature_range > 0, feature_range, 1) / _NUM_SEGMENTS,
            weights,
        )
        basis = model._pieces(features)
        for _ in range(_MAX_ITERATIONS):
            gradient = l2_penalty * weights
            hessian = l2_penalty * np.eye(len(weights))
            for start in range(0, len(winners), _PAIRS_PER_BATCH):
                batch = slice(start, start + _PAIRS_PER_BATCH)
                differences = basis[winners[batch]] - basis[losers[batch]]
                error_prob = np.exp(-np.logaddexp(0, differences @ weights))
                gradient -= error_prob @ differences
                hessian += (
                    differences.T * (error_prob * (1 - error_prob))
                ) @ differences
            step = np.linalg.solve(hessian, gradient)
            weights = weights - step
            if gradient @ step < _CONVERGENCE_TOLERANCE:
                break
        return replace(model, weights=weights)

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return each row's strength. Avoids a matrix product, whose rounding varies by batch."""
        return (self._pieces(features) * self.weights).sum(axis=1)

    def _pieces(self, features: np.ndarray) -> np.ndarray:
        segment_offsets = ((features - self.low) / self.piece_width)[
            :, :, None
        ] - np.arange(_NUM_SEGMENTS)
        return segment_offsets.clip(0, 1).reshape(len(features), len(self.weights))
