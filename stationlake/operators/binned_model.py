"""Nonlinear regression on hierarchical bins, fitted in a single aggregation.

The coarsest bins predict their training mean. Each finer bin shrinks its mean towards its parent's
prediction, with less shrinkage the more rows it has. Predictions therefore stay within the label
range and automatically become more fine-grained as the training data grows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.sources.scratch import materialise

# Limit the number of grid cells to keep the model small enough to broadcast.
MAX_CELLS = 1_000_000


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high``, plus underflow and overflow bins."""

    column: str
    low: float
    high: float
    count: int

    def index(self) -> Column:
        """Return the bin index of each row."""
        return F.width_bucket(
            F.col(self.column), F.lit(self.low), F.lit(self.high), self.count
        )


@dataclass(frozen=True)
class BinnedModel:
    """Label sums and counts for the finest cells, which are rolled up for each coarser level."""

    levels: Sequence[Bins]
    cells: DataFrame
    parent_weight: float

    def predict(self, df: DataFrame, default: float = 0.0) -> DataFrame:
        """Add ``prediction``, using ``default`` where the coarsest bin had no training rows."""
        bin_columns = _bin_key_columns(self.levels)
        scored_df = df.withColumns({**bin_columns, "prediction": F.lit(default)})
        label_sum = F.col("cell_total")
        row_count = F.col("cell_rows")
        parent_prediction = F.col("prediction")
        for depth in range(len(bin_columns)):
            join_keys = list(bin_columns)[: depth + 1]
            level_totals = self.cells.groupBy(*join_keys).agg(
                F.sum(label_sum).alias("cell_total"),
                F.sum(row_count).alias("cell_rows"),
            )
            weight = self.parent_weight if depth else 0
            smoothed_mean = F.try_divide(
                label_sum + weight * parent_prediction, row_count + weight
            )
            scored_df = (
                scored_df.join(F.broadcast(level_totals), join_keys, "left")
                .withColumn("prediction", F.coalesce(smoothed_mean, parent_prediction))
                .drop("cell_total", "cell_rows")
            )
        return scored_df.select(*df.columns, "prediction")


def fit_binned(
    df: DataFrame, levels: Sequence[Bins], label_col: str, parent_weight: float = 30.0
) -> BinnedModel:
    """Fit a model in which each level subdivides the cells of the previous level.

    ``parent_weight`` is the weight of the parent's prediction in a cell, as a pseudo-count of rows.
    """
    if prod(level.count + 2 for level in levels) > MAX_CELLS:
        raise ValueError(
            f"The bins allow more than {MAX_CELLS} cells; use fewer or wider ones"
        )
    bin_columns = _bin_key_columns(levels)
    cell_totals = (
        df.withColumns(bin_columns)
        .groupBy(*bin_columns)
        .agg(
            F.sum(label_col).alias("cell_total"), F.count(label_col).alias("cell_rows")
        )
    )
    return BinnedModel(levels, materialise(cell_totals), parent_weight)


def _bin_key_columns(levels: Sequence[Bins]) -> dict[str, Column]:
    return {f"bin_{depth}": level.index() for depth, level in enumerate(levels)}
