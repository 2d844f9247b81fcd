"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with follow-the-regularised-leader (FTRL) updates (McMahan et al., "Ad click
prediction: a view from the trenches", 2013). The updates are sequential, so the examples are
partitioned into shards that train in parallel, and their states are averaged after each round.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import sliced_udf, slice_column
from stationlake.llm.ngram_features import (
    DIMENSIONS,
    SparseRows,
    extract_ngram_features,
)
from stationlake.sources.scratch import materialise, releasing_shuffles, scratch_scope

# Target text size per shard, with each example counted as at least one kilobyte.
_SHARD_BYTES = 8 << 20
_EXAMPLE_BYTES = 1 << 10


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser. Its two state rows sum adjusted (z) and squared (n) gradients."""

    learning_rate: float = 4.0
    damping: float = 2.0
    l1: float = 0.1
    l2: float = 0.01
    rounds: int = 2
    epochs_per_round: int = 3

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative loss plus the regularisation terms."""
        z, n = state
        denominator = (self.damping + np.sqrt(n)) / self.learning_rate + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator

    def learn(
        self, state: np.ndarray, examples: SparseRows, labels: np.ndarray
    ) -> None:
        """Update the state in place, one example at a time."""
        z, n = state
        for start, end, label in zip(examples.offsets, examples.offsets[1:], labels):
            columns = examples.columns[start:end]
            values = examples.values[start:end]
            prev_state = state.take(columns, axis=1)
            weights = self.weights(prev_state)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[columns] = new_n = prev_state[1] + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(prev_state[1])) / self.learning_rate
            z[columns] = prev_state[0] + gradient - sigma * weights


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 30_000,
    optimiser: Ftrl = Ftrl(),
    seed: int = 0,
) -> np.ndarray:
    """Fit weights on the ``text`` of documents whose ``doc_id`` has a ``quality`` label of 0 or 1.

    If there are more than ``sample_size`` labelled ids, they are downsampled to about that many.
    Null ids and other label values are ignored, multiple labels for one id are averaged, and
    duplicate documents count once. With no training examples, all weights are 0.
    """
    state = np.zeros((2, DIMENSIONS))
    with scratch_scope(), releasing_shuffles(documents.sparkSession):
        examples = materialise(
            _sample_training_examples(documents, labels, sample_size, seed)
        )
        total_bytes = examples.agg(
            F.sum(F.greatest(F.octet_length("text"), F.lit(_EXAMPLE_BYTES)))
        )
        if num_shards := math.ceil((total_bytes.first()[0] or 0) / _SHARD_BYTES):
            for round_index in range(optimiser.rounds):
                shuffle_key = F.xxhash64(
                    F.lit(seed), F.lit(round_index), "doc_id", "text"
                )
                state = _train_round(
                    examples.withColumn("draw", shuffle_key),
                    num_shards,
                    optimiser,
                    state,
                )
    return optimiser.weights(state)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace ``score``, the probability of label 1, computed from the full ``text`` only.

    A null or empty text is scored by the bias term. All rows are preserved, including duplicates,
    and empty input gives empty output.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(extract_ngram_features(texts).dot(weights)))

    return documents.withColumn("score", sliced_udf(score, "double")("text"))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, size: int, seed: int
) -> DataFrame:
    labelled = materialise(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"), F.lit(max(labelled.count(), 1))
    )
    # Safe to broadcast: about ``size`` (id, label) rows, however many labels there are.
    sampled_labels = F.broadcast(labelled.filter(hash_bucket < size))
    return documents.select("doc_id", "text").join(sampled_labels, "doc_id").distinct()


def _train_round(
    examples: DataFrame, num_shards: int, optimiser: Ftrl, start: np.ndarray
) -> np.ndarray:
    """Train each shard from the initial state ``start`` and return the mean of their states."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, state = shard.sort_by("draw"), start.copy()
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        batches = [
            (extract_ngram_features(texts[rows]), labels[rows])
            for rows in slice_column(texts)
        ]
        for features, targets in batches * optimiser.epochs_per_round:
            optimiser.learn(state, features, targets)
        columns = np.flatnonzero((state != start).any(axis=0))
        delta_z, delta_n = (state - start)[:, columns]
        return pa.table({"column": columns, "pull": delta_z, "squares": delta_n})

    deltas = (
        examples.groupBy(F.pmod("draw", F.lit(num_shards)))
        .applyInArrow(train_shard, "column long, pull double, squares double")
        .groupBy("column")
        .agg(F.sum("pull"), F.sum("squares"))
    )
    columns, *delta_sums = (column.to_numpy() for column in deltas.toArrow().columns)
    state = start.copy()
    state[:, columns] += np.array(delta_sums) / num_shards
    return state
