"""Per-group least-squares regression using sufficient statistics and the normal equations.

Means and centred second moments support map-side aggregation, so a single pass handles any number
of groups, regardless of skew. Each group's equations are then solved within its own row using
column expressions. MLlib cannot do this because it fits one model per job.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.statistics import co_moment
from stationlake.operators.filters import drop_missing
from stationlake.sources.scratch import materialise

# A predictor is collinear if earlier ones leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12

# Below this fraction, the normal equations lose enough precision to justify a second pass.
ILL_CONDITIONED_THRESHOLD = 1e-6

# A centred sum of squares below this fraction of the uncentred one is round-off error.
_ROUNDOFF_TOLERANCE = 1e-26

# A residual below this fraction of the label's variance is floating-point noise.
_NOISE_TOLERANCE = 1e-14


def compute_moments(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    **aggregations: Column,
) -> DataFrame:
    """Compute ``rows``, ``mean_<i>`` and ``scatter_<i>_<j>`` (i <= j) over each group's complete rows."""
    values = [F.col(name).cast("double") for name in columns]
    return (
        drop_missing(df, columns)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("rows"),
            *(F.avg(value).alias(f"mean_{i}") for i, value in enumerate(values)),
            *(
                co_moment(values[i], values[j]).alias(cell(i, j))
                for i, j in upper_triangle_indices(len(values))
            ),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
    )


def solve_normal_equations(
    df: DataFrame, num_predictors: int, noise_floors: Sequence[Column] = ()
) -> DataFrame:
    """Solve each row's normal equations by Gaussian elimination.

    The label is at index ``num_predictors``. Adds ``coefficients``, ``intercept``, ``rank``,
    ``residual_squares`` and ``total_squares``. Step ``i`` also records its predictor's centred sum
    of squares before elimination (``initial_<i>``) and after the earlier steps (``pivot_<i>``),
    and the slope of each later column on it (``slope_<i>_<j>``). A predictor is skipped if it is
    collinear with earlier ones or its pivot does not exceed its noise floor, ``floor_<i>``.
    """
    noise_floors = noise_floors or [
        _ROUNDOFF_TOLERANCE
        * (F.abs(cell(i, i)) + F.col("rows") * F.pow(f"mean_{i}", 2))
        for i in range(num_predictors)
    ]
    df = df.withColumns(
        {f"initial_{i}": F.col(cell(i, i)) for i in range(num_predictors + 1)}
        | {f"floor_{i}": floor for i, floor in enumerate(noise_floors)}
    )
    for step in range(num_predictors):
        diagonal = F.col(cell(step, step))
        pivot_threshold = F.greatest(
            f"floor_{step}", COLLINEARITY_TOLERANCE * F.col(f"initial_{step}")
        )
        pivot = F.when(diagonal > pivot_threshold, diagonal)
        slopes = {
            j: F.zeroifnull(F.col(cell(step, j)) / pivot)
            for j in range(step + 1, num_predictors + 1)
        }
        schur_complement = {
            cell(i, j): F.col(cell(i, j)) - F.col(cell(step, i)) * slopes[j]
            for i, j in combinations_with_replacement(slopes, 2)
        }
        slope_cols = {f"slope_{step}_{j}": slope for j, slope in slopes.items()}
        df = df.withColumns(
            {**schur_complement, **slope_cols, f"pivot_{step}": F.zeroifnull(pivot)}
        )

    weights = [F.col(f"weight_{i}") for i in range(num_predictors)]
    for step in reversed(range(num_predictors)):
        solved_terms = sum(
            F.col(f"slope_{step}_{j}") * weights[j]
            for j in range(step + 1, num_predictors)
        )
        df = df.withColumn(
            f"weight_{step}", F.col(f"slope_{step}_{num_predictors}") - solved_terms
        )

    residual_ss = F.col(cell(num_predictors, num_predictors))
    total_ss = F.col(f"initial_{num_predictors}")
    weighted_sum_of_means = sum(
        weight * F.col(f"mean_{i}") for i, weight in enumerate(weights)
    )
    return df.withColumns(
        {
            "coefficients": F.array(*weights),
            "intercept": F.col(f"mean_{num_predictors}") - weighted_sum_of_means,
            "rank": sum(
                (F.col(f"pivot_{i}") > 0).cast("int") for i in range(num_predictors)
            ),
            "residual_squares": F.when(
                residual_ss > _NOISE_TOLERANCE * total_ss, residual_ss
            ).otherwise(0.0),
            "total_squares": total_ss,
        }
    )


def solve_with_refinement(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    **aggregations: Column,
) -> DataFrame:
    """Fit a least-squares model per group, with a second pass for ill-conditioned groups.

    Applies :func:`solve_normal_equations` to the output of :func:`compute_moments`. A single huge
    sentinel value in two predictors makes them appear collinear. Such groups are refitted on the
    predictors' residuals from the first pass, which separates the two. The label is the last
    column, and ``group_cols`` must not contain nulls.
    """
    num_predictors = len(columns) - 1
    first_pass = materialise(
        solve_normal_equations(
            compute_moments(df, columns, group_cols, **aggregations), num_predictors
        )
    )
    small_pivot_flags = (
        F.col(f"pivot_{i}") < ILL_CONDITIONED_THRESHOLD * F.col(f"initial_{i}")
        for i in range(num_predictors)
    )
    is_ill_conditioned = F.greatest(F.lit(False), *small_pivot_flags)
    if first_pass.filter(is_ill_conditioned).isEmpty():
        return first_pass

    def get_slope(stage: str, i: int, j: int) -> Column:
        return F.lit(1.0) if i == j else F.col(f"{stage}.slope_{i}_{j}")

    ill_conditioned_df = materialise(
        first_pass.filter(is_ill_conditioned).select(
            *group_cols, F.struct("*").alias("first")
        )
    )
    residuals_df = df.select(*group_cols, *columns).join(
        ill_conditioned_df, list(group_cols)
    )
    residual_cols = []
    for j, name in enumerate(columns[:num_predictors]):
        explained = sum(
            get_slope("first", i, j) * F.col(residual_col)
            for i, residual_col in enumerate(residual_cols)
        )
        residual_cols.append(f"rest_{j}")
        residuals_df = residuals_df.withColumn(
            residual_cols[j], F.col(name) - explained
        )
    noise_floors = [F.col(f"first.floor_{i}") for i in range(num_predictors)]
    second_pass = solve_normal_equations(
        compute_moments(
            residuals_df, [*residual_cols, columns[num_predictors]], group_cols
        ).join(ill_conditioned_df, list(group_cols)),
        num_predictors,
        noise_floors,
    )

    weights: dict[int, Column] = {}
    for i in reversed(range(num_predictors)):
        solved_terms = sum(
            get_slope("first", i, j) * weight for j, weight in weights.items()
        )
        weights[i] = F.col(f"second.weight_{i}") - solved_terms
    copied_cols = ["intercept", "rank", "residual_squares"]
    copied_cols += [
        name
        for i in range(num_predictors)
        for name in (f"pivot_{i}", f"slope_{i}_{num_predictors}")
    ]
    refined_cols = {name: F.col(f"second.{name}") for name in copied_cols}
    refined_cols["coefficients"] = F.array(*(weights[i] for i in range(num_predictors)))
    for i, j in combinations(range(num_predictors), 2):
        slope_products = (
            get_slope("second", i, k) * get_slope("first", k, j)
            for k in range(i, j + 1)
        )
        refined_cols[f"slope_{i}_{j}"] = sum(slope_products)
    combined_df = second_pass.select("first.*", "first", F.struct("*").alias("second"))
    return first_pass.filter(~is_ill_conditioned).unionByName(
        combined_df.withColumns(refined_cols).drop("first", "second")
    )


def upper_triangle_indices(columns: int) -> list[tuple[int, int]]:
    """Return the upper-triangle indices of a symmetric matrix, including the diagonal."""
    return list(combinations_with_replacement(range(columns), 2))


def cell(i: int, j: int) -> str:
    """Return the column name for entry ``(i, j)`` of the scatter matrix."""
    return f"scatter_{i}_{j}"
