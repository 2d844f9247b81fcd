"""Helpers for preserving input rows through joins, regardless of their ids or column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """Return a non-null join key that distinguishes documents with null or duplicate ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct and add working columns without name collisions."""
    return df.select(F.struct("*").alias("row"), *_alias_columns(columns))


def unpack_rows(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``columns``, replacing any with the same name."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in columns
    ]
    return packed_df.select(
        *_alias_columns({name: F.col("row")[name] for name in names} | columns)
    )


def hint_no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for the narrow side of a join, when it grows with the corpus.

    This keeps the query plan the same at any scale and avoids sorting the wide side.
    """
    return df.hint("shuffle_hash")


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
