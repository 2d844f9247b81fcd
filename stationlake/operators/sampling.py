"""Deterministic sampling and splitting, independent of storage layout, row order and retries."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.draws import key_digest, uniform
from stationlake.operators.ordering import limit_rows

DEFAULT_SEED = 42
SAMPLE_FRACTION = 0.1
SAMPLE_CAP = 5000
TRAIN_FRACTION = 0.8

# The low 33 bits of monotonically_increasing_id hold the row number within the partition.
_ROW_NUMBER_MASK = 2**33 - 1


def sample_rows(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = SAMPLE_FRACTION,
    seed: int | None = DEFAULT_SEED,
    max_rows: int = SAMPLE_CAP,
) -> DataFrame:
    """Sample each row with probability ``fraction``, keeping at most ``max_rows`` uniformly.

    ``keys`` must uniquely identify rows. With ``seed=None``, each call draws a new sample. The
    limit keeps the smallest hashes, whereas ``sample().limit()`` would favour the first files.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    digest = key_digest(keys, secrets.randbits(63) if seed is None else seed)
    sampled_df = df.withColumn("digest", digest).filter(
        uniform(F.col("digest")) < fraction
    )
    # A global limit sends the top rows of every partition to a single task. Repartitioning the
    # candidates into fewer partitions first keeps that final step small.
    partition_row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
    candidates = sampled_df.sortWithinPartitions("digest").filter(
        partition_row_index < max_rows
    )
    return limit_rows(candidates.repartition("digest"), max_rows, ["digest"]).drop(
        "digest"
    )


def assign_train_test_split(
    df: DataFrame,
    keys: Sequence[str],
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column: ``'train'`` with probability ``train_share``, otherwise ``'test'``.

    A row's assignment does not change when other rows are added or removed.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_share}"
        )
    is_train = uniform(key_digest(keys, seed)) < train_share
    return df.withColumn("split", F.when(is_train, "train").otherwise("test"))


def get_latest_year(df: DataFrame, date_col: str = "obs_date") -> int | None:
    """Return the latest calendar year in the data."""
    return df.agg(F.year(F.max(date_col))).first()[0]


def split_latest_year(
    df: DataFrame, date_col: str = "obs_date"
) -> tuple[DataFrame, DataFrame]:
    """Split into train (earlier years) and test (latest year) sets, dropping rows with null dates."""
    year = F.year(date_col)
    latest_year = F.lit(get_latest_year(df, date_col))
    return df.filter(year < latest_year), df.filter(year == latest_year)
