"""Linear models with a logistic or Huber loss, fitted by Newton's method.

Each step is one aggregation that returns a gradient and a Hessian. With a handful of
predictors that takes far fewer passes than MLlib's L-BFGS. It also allows a fixed Huber
threshold, and detects when a logistic fit does not exist.

Every pass uses a basis whitened under the current row weights, so a single huge sentinel value
does not determine the step size, the stopping criterion or whether a fit exists.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.operators.filters import drop_missing
from stationlake.operators.least_squares import LinearModel
from stationlake.operators.normal_equations import COLLINEARITY_TOLERANCE

log = logging.getLogger(__name__)

# The square of this approximates the remaining possible decrease in mean loss.
GRADIENT_TOLERANCE = 1e-7
MAX_PASSES = 300

# Relative tolerance within which two mean losses are treated as equal.
_LOSS_TOLERANCE = 1e-13

# At a true minimum the next Newton step changes every row's score by less than this fraction.
# When the weights diverge, it changes some scores by several percent.
_STEP_TOLERANCE = 1e-3

# Maps a score and a label to the loss, its first two derivatives with respect to the score, and
# a positive weight that substitutes for the second derivative where that is 0.
Loss = Callable[[Column, Column], tuple[Column, Column, Column, Column]]


@dataclass(frozen=True)
class ConvexFit:
    """A fitted model. ``model.unique`` is true only at a finite and strict minimum."""

    model: LinearModel
    rows: int
    mean_label: float
    mean_loss: float


class _Point(NamedTuple):
    """The intercept and slopes, with the loss's derivatives along the columns of ``basis``."""

    weights: np.ndarray
    loss: float
    basis: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray
    metric: np.ndarray

    def along(self, transform: np.ndarray) -> "_Point":
        """Return the same point after the change of basis given by ``transform``."""
        hessian, metric = (
            transform.T @ matrix @ transform for matrix in (self.hessian, self.metric)
        )
        return _Point(
            *self[:2],
            self.basis @ transform,
            transform.T @ self.gradient,
            hessian,
            metric,
        )

    def evened_out(self) -> "_Point":
        """Return the same point in a whitened basis, orthonormal with respect to ``metric``."""
        scale = np.sqrt(np.where(np.diag(self.metric) > 0, np.diag(self.metric), 1))
        eigenvalues, eigenvectors = np.linalg.eigh(self.metric / np.outer(scale, scale))
        return self.along(
            eigenvectors
            / np.sqrt(np.maximum(eigenvalues, COLLINEARITY_TOLERANCE))
            / scale[:, None]
        )


def sigmoid(score: Column) -> Column:
    """Convert a logistic model's score to a probability."""
    return 1 / (1 + F.exp(-score))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str
) -> ConvexFit | None:
    """Fit a maximum-likelihood logistic regression to a 0/1 label.

    Returns ``None`` if there is no unique finite solution: the input is empty, the predictors are
    collinear, or the labels are linearly separable.
    """

    def logistic_loss(
        score: Column, outcome: Column
    ) -> tuple[Column, Column, Column, Column]:
        exp_neg_abs = F.exp(-F.abs(score))
        error_sign = 1 - 2 * outcome
        abs_error = F.when(error_sign * score >= 0, 1.0).otherwise(exp_neg_abs) / (
            1 + exp_neg_abs
        )
        value = F.greatest(error_sign * score, F.lit(0.0)) + F.log1p(exp_neg_abs)
        curvature = exp_neg_abs / ((1 + exp_neg_abs) * (1 + exp_neg_abs))
        return value, error_sign * abs_error, curvature, curvature

    fit = _fit_convex_model(df, features, label, logistic_loss)
    return fit if fit and fit.model.unique else None


def fit_huber(
    df: DataFrame, features: Sequence[str], label: str, threshold: float
) -> ConvexFit | None:
    """Fit a Huber regression, whose loss is quadratic up to ``threshold`` and linear beyond it."""
    if threshold <= 0:
        raise ValueError(f"The threshold must be positive, not {threshold}")

    def huber_loss(
        score: Column, actual: Column
    ) -> tuple[Column, Column, Column, Column]:
        error = score - actual
        clipped = F.greatest(F.least(error, F.lit(threshold)), F.lit(-threshold))
        weight = threshold / F.greatest(F.abs(error), F.lit(threshold))
        return (
            clipped * (error - clipped / 2),
            clipped,
            (error == clipped).cast("double"),
            weight,
        )

    return _fit_convex_model(df, features, label, huber_loss)


def _fit_convex_model(
    df: DataFrame, features: Sequence[str], label: str, loss_fn: Loss
) -> ConvexFit | None:
    training_df = drop_missing(df.select(*features, label)).persist()
    try:
        num_rows, *means = training_df.agg(
            F.count("*"), *map(F.avg, training_df.columns)
        ).first()
        if num_rows == 0:
            return None
        if not np.isfinite(means).all():
            log.warning(
                "No model of %s has a finite loss: some values are infinite", label
            )
            return None

        objective = _build_objective(training_df, features, label, loss_fn)
        optimum = _minimise(objective, _starting_point(objective, len(features) + 1))
        last_step = _final_newton_step(training_df, features, optimum)
    finally:
        training_df.unpersist()

    is_unique = last_step is not None and len(optimum.gradient) == len(optimum.weights)
    intercept, *slopes = (
        optimum.weights - last_step if is_unique else optimum.weights
    ).tolist()
    return ConvexFit(
        LinearModel(list(features), slopes, intercept, is_unique),
        num_rows,
        means[-1],
        optimum.loss,
    )


def _linear_score(features: Sequence[str], weights: np.ndarray) -> Column:
    intercept, *slopes = weights.tolist()
    return LinearModel(list(features), slopes, intercept).score()


def _build_objective(
    training_df: DataFrame, features: Sequence[str], label: str, loss_fn: Loss
) -> Callable[[np.ndarray, np.ndarray], _Point]:
    """Build a function that evaluates the mean loss and its derivatives in a basis, in one pass."""
    names = ("loss", "slope", "bend", "weight")
    derivatives = dict(zip(names, loss_fn(F.col("score"), F.col("label"))))

    def evaluate(weights: np.ndarray, basis: np.ndarray) -> _Point:
        terms = [f"term_{i}" for i in range(basis.shape[1])]
        upper_indices = np.triu_indices(len(terms))
        products = [f"{terms[i]} * {terms[j]}" for i, j in zip(*upper_indices)]
        scored_df = training_df.select(
            F.col(label).alias("label"),
            _linear_score(features, weights).alias("score"),
            *(
                _linear_score(features, direction).alias(term)
                for term, direction in zip(terms, basis.T)
            ),
        )

        def average_products(factor: str, exprs: list[str]) -> Column:
            return F.expr(
                f"array({', '.join(f'avg({factor} * {expr})' for expr in exprs)})"
            )

        aggregates = [F.avg("loss"), average_products("slope", terms)]
        aggregates += [
            average_products("bend", products),
            average_products("weight", products),
        ]
        mean_loss, gradient, *triangles = (
            scored_df.withColumns(derivatives).agg(*aggregates).first()
        )
        matrices = np.zeros((2, len(terms), len(terms)))
        for matrix, triangle in zip(matrices, triangles):
            matrix[upper_indices] = matrix.T[upper_indices] = triangle
        return _Point(weights, mean_loss, basis, np.array(gradient), *matrices)

    return evaluate


def _starting_point(
    objective: Callable[[np.ndarray, np.ndarray], _Point], num_weights: int
) -> _Point:
    """Return the origin, with a basis that excludes directions in which predictors are collinear.

    One pass cannot distinguish those from directions masked by a huge sentinel value. A second
    pass in the whitened basis can, because a collinear direction leaves only rounding error.
    """
    origin = np.zeros(num_weights)
    point = objective(origin, objective(origin, np.eye(num_weights)).evened_out().basis)
    eigenvalues, eigenvectors = np.linalg.eigh(point.metric)
    return point.along(
        eigenvectors[:, eigenvalues > COLLINEARITY_TOLERANCE]
    ).evened_out()


def _minimise(
    objective: Callable[[np.ndarray, np.ndarray], _Point], point: _Point
) -> _Point:
    """Take damped Newton steps, lowering damping on accepted steps and raising it on rejected ones."""
    damping = 1e-3
    for _ in range(MAX_PASSES):
        damped_hessian = point.hessian + damping * np.eye(len(point.gradient))
        step = np.linalg.solve(damped_hessian, point.gradient)
        weights = point.weights - point.basis @ step
        stalled = np.allclose(weights, point.weights, rtol=1e-15, atol=0)
        if stalled or np.linalg.norm(point.gradient) <= GRADIENT_TOLERANCE:
            return point
        trial = objective(weights, point.basis)
        if trial.loss <= point.loss * (1 + _LOSS_TOLERANCE):
            point = trial.evened_out()
            damping = max(damping / 10, 1e-14)
        else:
            # Enough damping to at least halve the step.
            damping = 2 * np.linalg.norm(point.gradient) / np.linalg.norm(step)
    raise RuntimeError(f"The fit did not converge in {MAX_PASSES} passes")


def _final_newton_step(
    training_df: DataFrame, features: Sequence[str], point: _Point
) -> np.ndarray | None:
    """Return the final small Newton step to a strict minimum, or ``None`` if there is none."""
    if np.linalg.eigvalsh(point.hessian)[0] <= COLLINEARITY_TOLERANCE:
        return None
    step = point.basis @ np.linalg.solve(point.hessian, point.gradient)
    relative_change = F.abs(_linear_score(features, step)) / (
        1 + F.abs(_linear_score(features, point.weights))
    )
    return (
        step
        if training_df.agg(F.max(relative_change)).first()[0] < _STEP_TOLERANCE
        else None
    )
