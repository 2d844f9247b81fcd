"""Ordinary least squares with an intercept, for a single model or millions of per-group models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.normal_equations import (
    ILL_CONDITIONED_THRESHOLD,
    compute_moments,
    solve_normal_equations,
    solve_with_refinement,
)
from stationlake.sources.publish import write_if_absent
from stationlake.sources.tables import literal_table

_MODEL_SCHEMA = "features array<string>, coefficients array<double>, intercept double, unique boolean"


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of columns. ``unique`` is false if other weights would fit equally well."""

    features: list[str]
    coefficients: list[float]
    intercept: float
    unique: bool = True

    def score(self) -> Column:
        """Return the linear predictor for each row, without clamping."""
        terms = (
            F.col(name) * weight
            for name, weight in zip(self.features, self.coefficients)
        )
        return sum(terms, F.lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> bool:
        """Save the model as a one-row Parquet table. Return false if one already exists."""
        return write_if_absent(
            literal_table(spark, [asdict(self)], _MODEL_SCHEMA), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by :meth:`save`."""
        return cls(**spark.read.schema(_MODEL_SCHEMA).parquet(path).first().asDict())


def fit_linear(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit one model to the whole DataFrame, or return ``None`` if there are no rows.

    A huge sentinel value in two predictors makes them appear collinear. In that case the fit is
    repeated on predictors orthogonalised using the first pass, which separates them.
    """
    num_features = len(features)
    fit = solve_normal_equations(
        compute_moments(df, [*features, label]), num_features
    ).first()
    if fit.rows == 0:
        return None
    if all(
        fit[f"pivot_{i}"] > ILL_CONDITIONED_THRESHOLD * fit[f"initial_{i}"]
        for i in range(num_features)
    ):
        return LinearModel(list(features), fit.coefficients, fit.intercept)

    factor = np.eye(num_features)
    for i, j in combinations(range(num_features), 2):
        factor[i, j] = fit[f"slope_{i}_{j}"]
    inverse_factor = np.linalg.inv(factor)
    residual_cols = {
        f"rest_{i}": LinearModel(list(features), weights, 0.0).score()
        for i, weights in enumerate(inverse_factor.T.tolist())
    }
    floors = [F.lit(fit[f"floor_{i}"]) for i in range(num_features)]
    fit = solve_normal_equations(
        compute_moments(df.withColumns(residual_cols), [*residual_cols, label]),
        num_features,
        floors,
    ).first()
    coefficients = (inverse_factor @ fit.coefficients).tolist()
    return LinearModel(
        list(features), coefficients, fit.intercept, fit.rank == num_features
    )


def predict(df: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add a ``prediction`` column, null if there is no model. Supports streaming DataFrames."""
    return df.withColumn(
        "prediction", model.score() if model else F.lit(None).cast("double")
    )


def model_coefficients(
    spark: SparkSession, model: LinearModel | None, feature_labels: Mapping[str, str]
) -> DataFrame:
    """Return ``term, estimate`` for the given features and the intercept; null without a model."""
    weights = dict(zip(model.features, model.coefficients)) if model else {}
    rows = [
        {"term": label, "estimate": weights.get(name)}
        for name, label in feature_labels.items()
    ]
    rows.append({"term": "intercept", "estimate": model.intercept if model else None})
    return literal_table(spark, rows, "term string, estimate double")


def fit_groups(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    group_cols: Sequence[str],
    bounded: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Fit one model per group, using only complete rows.

    Returns ``group_cols``, ``rows``, ``intercept``, ``coefficients``, ``unique``, the residual and
    total sums of squares, and any extra ``aggregates``. Where the fit is not unique, the redundant
    predictors get the coefficient 0. Set ``bounded`` for predictors such as sines, which cannot
    contain huge sentinel values and so never need a refinement pass.
    """
    num_features = len(features)
    columns = [*features, label]
    if bounded:
        solved_df = solve_normal_equations(
            compute_moments(df, columns, group_cols, **aggregates), num_features
        )
    else:
        solved_df = solve_with_refinement(df, columns, group_cols, **aggregates)
    return solved_df.select(
        *group_cols,
        "rows",
        "intercept",
        "coefficients",
        (F.col("rank") == num_features).alias("unique"),
        "residual_squares",
        "total_squares",
        *aggregates,
    )
