"""Cross-validation of linear models from per-fold sufficient statistics."""

from collections.abc import Mapping
from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stationlake.functions.statistics import has_variation
from stationlake.operators.filters import require
from stationlake.operators.normal_equations import solve_with_refinement
from stationlake.sources.tables import literal_table

# Scaled predictors are collinear if a singular value is below this fraction of the largest.
_RANK_TOLERANCE = 1e-10


def cross_validate(
    df: DataFrame, feature_labels: Mapping[str, str], label: str, fold_col: str
) -> DataFrame:
    """Compute the held-out error of every non-empty feature subset for each fold.

    Returns ``predictors``, the fold, ``test_rows`` and ``rmse``, which is null unless the other
    folds give a unique fit. Spark reduces each fold to a small triangular factor, from which the
    driver derives all fits and errors. ``fold_col`` must be a low-cardinality numeric or string
    column, such as the calendar year.
    """
    columns = [*feature_labels, label]
    display_names = list(feature_labels.values())
    num_features = len(feature_labels)
    constants = {
        f"constant_{i}": F.when(~has_variation(F.col(name)), F.min(name))
        for i, name in enumerate(columns)
    }
    fold_summaries = solve_with_refinement(
        require(df, fold_col), columns, [fold_col], **constants
    ).collect()
    factors = [_triangular_factor(summary, num_features) for summary in fold_summaries]
    zero_factor = np.zeros((num_features + 2, num_features + 2))
    prefix_factors = list(
        accumulate(factors, _merge_triangular_factors, initial=zero_factor)
    )
    suffix_factors = list(
        accumulate(reversed(factors), _merge_triangular_factors, initial=zero_factor)
    )[::-1]

    subsets = [
        subset
        for n in range(1, num_features + 1)
        for subset in combinations(range(num_features), n)
    ]
    results = [
        {
            "predictors": "+".join(display_names[i] for i in subset),
            fold_col: summary[fold_col],
            "test_rows": summary.rows,
            "rmse": _held_out_rmse(
                _merge_triangular_factors(
                    prefix_factors[fold_idx], suffix_factors[fold_idx + 1]
                ),
                factors[fold_idx],
                subset,
            ),
        }
        for fold_idx, summary in enumerate(fold_summaries)
        for subset in subsets
    ]
    fold_type = df.schema[fold_col].dataType.simpleString()
    schema = f"predictors string, `{fold_col}` {fold_type}, test_rows long, rmse double"
    return literal_table(df.sparkSession, results, schema)


def _triangular_factor(summary: Row, num_features: int) -> np.ndarray:
    """Return an upper-triangular factor of a fold's Gram matrix over (1, predictors, label).

    Unlike the Gram matrix itself, the factor retains precision when there is a huge sentinel value.
    """
    factor = np.eye(num_features + 2)
    for i in range(num_features + 1):
        constant = summary[f"constant_{i}"]
        factor[0, i + 1] = summary[f"mean_{i}"] if constant is None else constant
    for i, j in combinations(range(num_features + 1), 2):
        factor[i + 1, j + 1] = summary[f"slope_{i}_{j}"]
    pivots = (summary[f"pivot_{i}"] for i in range(num_features))
    return np.sqrt([summary.rows, *pivots, summary.residual_squares])[:, None] * factor


def _merge_triangular_factors(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack([first, second]), mode="r")


def _held_out_rmse(
    train: np.ndarray, test: np.ndarray, feature_indices: tuple[int, ...]
) -> float | None:
    col_indices = [0, *(i + 1 for i in feature_indices)]
    scale = np.linalg.norm(train[:, col_indices], axis=0)
    if not (scale.all() and np.isfinite([train, test]).all()):
        return None
    weights, _, rank, _ = np.linalg.lstsq(
        train[:, col_indices] / scale, train[:, -1], _RANK_TOLERANCE
    )
    residuals = test[:, col_indices] @ (weights / scale) - test[:, -1]
    return (
        float(np.linalg.norm(residuals) / test[0, 0])
        if rank == len(col_indices)
        else None
    )
