"""Surrogate model for Bayesian hyperparameter optimization.

A Gaussian process with a Matern 5/2 kernel (Snoek et al., 2012) models the score over the unit cube, and
the point that minimizes the lower confidence bound (Srinivas et al., 2010) is evaluated next. The input has
only one row per completed trial, so this module uses NumPy; the trials themselves run on Spark.
"""

import numpy as np

# Confidence bound width in standard deviations, corresponding to a 99% interval.
EXPLORATION_WEIGHT = 2.576

_LENGTH_SCALES = (0.25, 0.5, 1.0, 2.0, 4.0)
_NOISE = 1e-6


def select_next_candidate(
    trial_points: np.ndarray, scores: np.ndarray, candidates: np.ndarray
) -> int:
    """Return the index of the candidate that minimizes the lower confidence bound. Lower scores are better."""
    mean, std = posterior(trial_points, scores, candidates)
    return int(np.argmin(mean - EXPLORATION_WEIGHT * std))


def posterior(
    trial_points: np.ndarray, scores: np.ndarray, query_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior mean and standard deviation of the score at each query point."""
    score_mean = scores.mean()
    score_std = scores.std() or 1.0
    standardized = (scores - score_mean) / score_std

    def covariance(length_scale):
        return _matern_kernel(
            trial_points, trial_points, length_scale
        ) + _NOISE * np.eye(len(trial_points))

    def negative_log_likelihood(length_scale):
        cov = covariance(length_scale)
        return (
            standardized @ np.linalg.solve(cov, standardized)
            + np.linalg.slogdet(cov).logabsdet
        )

    best_length_scale = min(_LENGTH_SCALES, key=negative_log_likelihood)
    cross_cov = _matern_kernel(trial_points, query_points, best_length_scale)
    weights = np.linalg.solve(covariance(best_length_scale), cross_cov)
    variance = np.maximum(1 - (weights * cross_cov).sum(axis=0), 0)
    return score_mean + score_std * (standardized @ weights), score_std * np.sqrt(
        variance
    )


def _matern_kernel(
    left: np.ndarray, right: np.ndarray, length_scale: float
) -> np.ndarray:
    distance = (
        np.sqrt(5) * np.linalg.norm(left[:, None] - right[None], axis=2) / length_scale
    )
    return (1 + distance + distance**2 / 3) * np.exp(-distance)
