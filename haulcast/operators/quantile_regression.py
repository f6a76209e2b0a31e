"""Distributed linear quantile regression, which Spark MLlib does not provide.

The pinball loss is not differentiable at zero, so it is smoothed as in an interior-point method and minimised
by Newton steps as the smoothing decreases. Each iteration is one pass over the data, in which tasks sum the loss,
gradient and Hessian for several step lengths at once. Only those sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulcast.errors import ConvergenceError
from haulcast.functions.loss import check_quantile
from haulcast.operators.vectors import as_matrix, sum_over_tasks

_STEP_LENGTHS = np.array([0.0, 0.003, 0.02, 0.1, 0.25, 0.5, 1.0, 2.0, 8.0])
_SHRINK_FACTOR = 0.1
_MIN_DAMPING = 1e-15
_MAX_PASSES = 200
_EXACT_FIT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class QuantileFit:
    """Regression coefficients and their mean pinball loss."""

    coefficients: np.ndarray
    mean_loss: float


@dataclass(frozen=True)
class _Trial:
    """Loss, gradient and Hessian averaged over all examples, for one coefficient vector and smoothing level."""

    fit: QuantileFit
    n_examples: int
    smoothed_loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_quantile(
    train_df: DataFrame,
    q: float,
    initial_fit: QuantileFit,
    *,
    non_negative: bool = False,
    tolerance: float = 0.002,
) -> QuantileFit:
    """Regress ``label`` on the ``features`` array, to within the relative ``tolerance`` of the minimum loss.

    ``train_df`` is scanned many times and should be checkpointed. The result is never worse than ``initial_fit``.
    """
    check_quantile(q)
    best_fit = initial_fit
    smoothing = initial_fit.mean_loss / 10
    damping = 1.0
    candidates = initial_fit.coefficients[None, :]
    for _ in range(_MAX_PASSES):
        if best_fit.mean_loss <= _EXACT_FIT_TOLERANCE * initial_fit.mean_loss:
            return best_fit
        trials = _evaluate(
            train_df, q, candidates, (smoothing, smoothing * _SHRINK_FACTOR)
        )
        best_fit = min(
            best_fit,
            *(current.fit for current, _ in trials),
            key=lambda fit: fit.mean_loss,
        )
        current, less_smoothed = min(trials, key=lambda pair: pair[0].smoothed_loss)
        step = _newton_step(current, non_negative)
        expected_decrease = -current.gradient @ step

        # If the zero-length step was best, all others overshot. One outlier can cause this, so try much shorter steps.
        damping = (
            damping * _STEP_LENGTHS[1] / _STEP_LENGTHS[-2]
            if len(trials) > 1 and current is trials[0][0]
            else 1.0
        )
        is_stalled = damping < _MIN_DAMPING
        # At the smoothed optimum, the loss is within 2 * smoothing of its minimum.
        if 2 * smoothing <= tolerance * best_fit.mean_loss:
            if is_stalled or expected_decrease * current.n_examples <= smoothing / 4:
                return best_fit
        elif is_stalled or expected_decrease <= smoothing / 2:
            smoothing = smoothing * _SHRINK_FACTOR
            damping = 1.0
            step = _newton_step(less_smoothed, non_negative)
        candidates = current.fit.coefficients + damping * _STEP_LENGTHS[:, None] * step
        if non_negative:
            candidates = np.maximum(candidates, 0.0)
    raise ConvergenceError(
        f"Quantile regression could not confirm its tolerance in {_MAX_PASSES} passes."
    )


def _evaluate(
    train_df: DataFrame,
    q: float,
    candidates: np.ndarray,
    smoothing_levels: tuple[float, ...],
) -> list[list[_Trial]]:
    """Evaluate each candidate coefficient vector at each smoothing level in one pass over the data."""
    n_features = candidates.shape[1]
    shape = (len(candidates), len(smoothing_levels), 3 + n_features + n_features**2)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in batches:
            features, label = (
                as_matrix(batch.column("features")),
                batch.column("label").to_numpy(),
            )
            for i, coefficients in enumerate(candidates):
                residual = label - features @ coefficients
                sums[i] += [
                    _batch_sums(features, residual, q, smoothing)
                    for smoothing in smoothing_levels
                ]
        return sums.ravel()

    def build_trial(coefficients: np.ndarray, sums: np.ndarray) -> _Trial:
        (_, loss, smoothed_loss), gradient, hessian = np.split(
            sums / sums[0], [3, 3 + n_features]
        )
        return _Trial(
            QuantileFit(coefficients, float(loss)),
            int(sums[0]),
            smoothed_loss,
            gradient,
            hessian.reshape(n_features, n_features),
        )

    totals = sum_over_tasks(train_df, aggregate_partition).reshape(shape)
    return [
        [build_trial(coefficients, sums) for sums in candidate_totals]
        for coefficients, candidate_totals in zip(candidates, totals)
    ]


def _batch_sums(
    features: np.ndarray, residual: np.ndarray, q: float, smoothing: float
) -> np.ndarray:
    """Return a batch's row count and summed loss, smoothed loss, gradient and Hessian as one flat vector.

    The residual is split into a positive and a negative part, each kept away from zero by a logarithmic
    barrier; ``smoothed_abs`` is their sum at the optimal split.
    """
    root = np.sqrt(residual**2 + 4 * smoothing**2)
    smoothed_abs = root + 2 * smoothing
    linear_term = (q - 0.5) * residual
    loss = np.sum(linear_term + np.abs(residual) / 2)
    smoothed_loss = np.sum(
        linear_term + smoothed_abs / 2 - smoothing * np.log(smoothed_abs / smoothing)
    )
    gradient = -(q - 0.5 + residual / (2 * smoothed_abs)) @ features
    hessian = (features.T * (smoothing / (smoothed_abs * root))) @ features
    return np.concatenate(
        [[len(residual), loss, smoothed_loss], gradient, hessian.ravel()]
    )


def _newton_step(trial: _Trial, non_negative: bool) -> np.ndarray:
    # Scale to a unit diagonal and add a tiny ridge term to handle all-zero, duplicate and poorly scaled features.
    scale = np.sqrt(np.diag(trial.hessian))
    scale = np.where(scale > 0, scale, 1.0)
    hessian = trial.hessian / np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    lower_bounds = (
        -trial.fit.coefficients * scale
        if non_negative
        else np.full(len(scale), -np.inf)
    )
    return (
        _solve_bounded_quadratic(hessian, trial.gradient / scale, lower_bounds) / scale
    )


def _solve_bounded_quadratic(
    hessian: np.ndarray, gradient: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic model subject to ``step >= lower_bounds`` by the active-set method, starting from zero."""
    step = np.zeros(len(gradient))
    is_free = lower_bounds < 0
    for _ in range(10 * len(step)):
        direction = np.zeros(len(step))
        direction[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], -(gradient + hessian @ step)[is_free]
        )
        max_step_lengths = np.divide(
            lower_bounds - step,
            direction,
            out=np.full(len(step), np.inf),
            where=direction < 0,
        )
        if max_step_lengths.min() < 1:
            step += max_step_lengths.min() * direction
            is_free[max_step_lengths.argmin()] = False
            continue
        step += direction
        lagrange_multipliers = np.where(is_free, 0.0, gradient + hessian @ step)
        if lagrange_multipliers.min() >= 0:
            break
        is_free[lagrange_multipliers.argmin()] = True
    return step
