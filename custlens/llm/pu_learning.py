"""Train a linear classifier by non-negative positive-unlabelled learning (Kiryo et al., 2017).

With score s and class prior p (the fraction of unlabelled rows that are positive), it minimises

    p * mean over positives of (1 - s) + max(0, mean over all of s - p * mean over positives of s)

The second term is an unbiased estimate of the loss on the unobserved negatives. Clamping it at
zero prevents the model from overfitting the trusted rows. The prior p is estimated from the
top-scoring rows, alternating with the weight updates (Garg et al., 2021).

Each iteration is one pass over the data that tries several step sizes and returns only sums.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

NEWTON_STEPS = 6
STEP_SIZES = (0, 1 / 16, 1 / 4, 1, 2, 4)
SCORE_BINS = 100
# L2 penalty on the standardised weights, in misclassified positives, so that a small trusted set
# gets a simple decision boundary. Its lower bound is a fixed fraction of the positives.
PENALTY_ROWS, LEAST_PENALTY = 2, 2e-4
INITIAL_PENALTY = 10
# Failure probability of the confidence bound used to select the top-scoring rows.
PRIOR_BOUND_DELTA = 0.1


class FitResult(NamedTuple):
    """Weights on the original feature scale, the intercept and the estimated class prior."""

    weights: tuple[float, ...]
    intercept: float
    prior: float


class _TrialStats(NamedTuple):
    """Mean statistics for one weight vector. The first index is 0 for all rows, 1 for positives."""

    weights: np.ndarray
    score: np.ndarray
    histogram: np.ndarray
    curvature: np.ndarray

    def negative_risk(self, prior: float) -> float:
        return self.score[0] - prior * self.score[1]

    def risk(self, prior: float, penalty: float) -> float:
        loss = prior * (1 - self.score[1]) + max(0, self.negative_risk(prior))
        return loss + penalty / 2 * self.weights[1:] @ self.weights[1:]


def fit_positive_unlabelled(train_df: DataFrame, n_features: int) -> FitResult:
    """Fit on a materialised DataFrame of `features` and `trusted`, using all rows as unlabelled.

    If there are no trusted rows, all weights are zero and the prior is NaN.
    """
    n_params = n_features + 1
    gram_matrices = _sum_statistics(train_df, lambda x: x.T @ x, n_params).reshape(
        2, n_params, n_params
    )
    counts = gram_matrices[:, 0, 0]
    if not counts[1]:
        return FitResult((0.0,) * n_features, 0.0, math.nan)
    scaling = _standardisation_matrix(gram_matrices[0] / counts[0])
    moments = scaling.T @ (gram_matrices / counts[:, None, None]) @ scaling

    # Initialise from a least-squares estimate of the density ratio of positives to all rows.
    ratio_weights = np.linalg.solve(
        moments[0] + INITIAL_PENALTY * _penalty_matrix(n_params), moments[1, 0]
    )
    initial_weights = 4 * (
        ratio_weights - ratio_weights @ moments[1, 0] / 2 * np.eye(n_params)[0]
    )
    (best,) = _evaluate_candidates(train_df, [initial_weights], scaling, counts)
    penalty = max(PENALTY_ROWS / counts[1], LEAST_PENALTY)
    for _ in range(NEWTON_STEPS):
        prior = _estimate_class_prior(best.histogram, counts)
        step = _newton_step(best, prior, penalty)
        trials = _evaluate_candidates(
            train_df,
            [best.weights + step * step_size for step_size in STEP_SIZES],
            scaling,
            counts,
        )
        best = trials[np.argmin([trial.risk(prior, penalty) for trial in trials])]
    intercept, *weights = (scaling @ best.weights).tolist()
    return FitResult(
        tuple(weights), intercept, _estimate_class_prior(best.histogram, counts)
    )


def _estimate_class_prior(histogram: np.ndarray, counts: np.ndarray) -> float:
    """Estimate the prior as the fraction of all rows above a threshold over that of the positives.

    Rows above the score threshold are assumed positive. The threshold is chosen to minimise an
    upper confidence bound on the ratio.
    """
    tail_fractions = np.cumsum(histogram[:, ::-1], axis=1)
    tail_all, tail_positives = tail_fractions[:, tail_fractions[1] > 0]
    confidence_margin = np.sqrt(math.log(4 / PRIOR_BOUND_DELTA) / (2 * counts)).sum()
    best_bin = np.argmin((tail_all + confidence_margin) / tail_positives)
    return min(float(tail_all[best_bin] / tail_positives[best_bin]), 1.0)


def _newton_step(stats: _TrialStats, prior: float, penalty: float) -> np.ndarray:
    """Return the step minimising a quadratic model of the risk that keeps the non-smooth max term."""
    grad_all, grad_positives = stats.curvature[:, 0]
    pos_risk_grad = (
        penalty * _penalty_matrix(len(stats.weights)) @ stats.weights
        - prior * grad_positives
    )
    neg_risk_grad = grad_all - prior * grad_positives
    inv_hessian = np.linalg.inv(
        stats.curvature[0] + penalty * np.eye(len(stats.weights))
    )
    predicted_neg_risk = (
        stats.negative_risk(prior) - neg_risk_grad @ inv_hessian @ pos_risk_grad
    )
    multiplier = np.clip(
        predicted_neg_risk / max(neg_risk_grad @ inv_hessian @ neg_risk_grad, 1e-30),
        0,
        1,
    )
    return -inv_hessian @ (pos_risk_grad + multiplier * neg_risk_grad)


def _evaluate_candidates(
    train_df: DataFrame,
    candidates: list[np.ndarray],
    scaling: np.ndarray,
    counts: np.ndarray,
) -> list[_TrialStats]:
    def compute_stats(x: np.ndarray) -> np.ndarray:
        scaled, parts = x @ scaling, []
        for weights in candidates:
            score = (1 + np.tanh(scaled @ weights / 2)) / 2
            curvature = scaled.T * (score * (1 - score)) @ scaled
            parts += [
                [score.sum()],
                np.histogram(score, SCORE_BINS, (0, 1))[0],
                curvature.ravel(),
            ]
        return np.concatenate(parts)

    n_params = len(scaling)
    means = np.split(
        _sum_statistics(train_df, compute_stats, n_params) / counts[:, None],
        len(candidates),
        axis=1,
    )
    trials = []
    for weights, flat_stats in zip(candidates, means, strict=True):
        score, histogram, curvature = np.split(flat_stats, [1, 1 + SCORE_BINS], axis=1)
        trials.append(
            _TrialStats(
                weights,
                score[:, 0],
                histogram,
                curvature.reshape(2, n_params, n_params),
            )
        )
    return trials


def _sum_statistics(
    train_df: DataFrame,
    compute_stats: Callable[[np.ndarray], np.ndarray],
    n_params: int,
) -> np.ndarray:
    """Sum additive statistics of (1, features) over all rows and, separately, over trusted rows."""
    n_stats = compute_stats(np.zeros((0, n_params))).size

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, n_stats))
        for batch in batches:
            x = np.ones((len(batch), n_params))
            x[:, 1:] = batch["features"].flatten().to_numpy().reshape(-1, n_params - 1)
            sums[0] += compute_stats(x).ravel()
            sums[1] += compute_stats(
                x[batch["trusted"].to_numpy(zero_copy_only=False)]
            ).ravel()
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    totals = (
        train_df.mapInArrow(aggregate_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    return totals.toArrow().sort_by("place")[1].to_numpy().reshape(2, n_stats)


def _standardisation_matrix(moments: np.ndarray) -> np.ndarray:
    """Build the matrix that maps (1, features) to (1, z-scores). Constant features map to zero."""
    mean = moments[0]
    variance = np.diag(moments) - mean**2
    scaling = np.diag(np.where(variance > 1e-9, np.maximum(variance, 1e-9) ** -0.5, 0))
    scaling[0] = -mean * np.diag(scaling)
    scaling[0, 0] = 1
    return scaling


def _penalty_matrix(n_params: int) -> np.ndarray:
    return np.diag(np.arange(n_params) > 0)
