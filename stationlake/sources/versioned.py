"""Versioned, partitioned Parquet tables that are updated by appending immutable commits.

A commit is a write-once directory, ``commit=<number>``. It contains new rows for some partitions
and a manifest listing the commits that make up each partition as of that version. Commits are
atomic, so an interrupted job leaves the table unchanged. Writing an existing commit number is a
no-op, which makes micro-batch replays idempotent. Each table supports one writer at a time. Old
commits are never deleted here; ``superseded()`` lists what a retention policy may drop.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.sources.folders import Folder, OwnedFolder, join_path
from stationlake.sources.publish import (
    create_staging_folder,
    write_if_absent,
    use_concurrent_writers,
)
from stationlake.sources.tables import to_struct_type, empty_table

COMMIT_COLUMN = "commit"
DELETED_COLUMN = "deleted"

# The values of the partition columns, which are integers.
Partition = tuple[int | None, ...]

_PARTITION_COLUMN = "part"
_DEFERRED_COLUMN = "held_back"
_MANIFEST_FILE = "_manifest.json"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Snapshot(NamedTuple):
    """Table state as of one commit: each partition's commits, oldest first, and writer metadata."""

    number: int
    commits: dict[Partition, list[int]]
    notes: dict[str, Any]


class PendingCommit:
    """The staged files of a commit, which can be read while its remaining rows are computed."""

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str]):
        self._spark = spark
        self._path = path
        self._partition_by = partition_by
        self.kept = OwnedFolder(spark, join_path(path, f"{_DEFERRED_COLUMN}=false"))

    def write(self, rows: DataFrame, deferred_column: str) -> DataFrame:
        """Stage rows in one pass, without a shuffle, and return the staged data.

        Each task writes one file per partition it has rows for, so a task should span few
        partitions. Rows where ``deferred_column`` is true are excluded from the commit. Their
        partition values are set to null, so that they add only one file per task.
        """
        partition_exprs = {
            name: F.when(~F.col(deferred_column), F.col(name))
            for name in self._partition_by
        }
        rows = rows.withColumns(partition_exprs).withColumnRenamed(
            deferred_column, _DEFERRED_COLUMN
        )
        with use_concurrent_writers(self._spark):
            rows.write.partitionBy(_DEFERRED_COLUMN, *self._partition_by).parquet(
                self._path, "append"
            )
        staged_df = self._spark.read.schema(rows.schema).parquet(self._path)
        return staged_df.withColumnRenamed(_DEFERRED_COLUMN, deferred_column)


class PartitionedTable:
    """A versioned table that supports appending to and overwriting partitions.

    A table without partition columns is treated as a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self._partition_by = list(partition_by)

    def version(self, before: int | None = None) -> Snapshot:
        """Return the latest snapshot, or the latest below ``before``. Its number is -1 if none."""
        if before and Folder(self.spark, self.folder(before - 1)).exists():
            number = before - 1
        else:
            name_parts = (
                name.partition("=") for name in Folder(self.spark, self.path).names()
            )
            commit_ids = (
                int(value) for column, _, value in name_parts if column == COMMIT_COLUMN
            )
            number = max(
                (n for n in commit_ids if before is None or n < before), default=-1
            )
        if number < 0:
            return Snapshot(number, {}, {})
        commits, notes = json.loads(
            Folder(self.spark, self.folder(number)).read(_MANIFEST_FILE)
        )
        return Snapshot(
            number, {tuple(partition): ids for partition, ids in commits}, notes
        )

    @contextmanager
    def drafting(self) -> Iterator[PendingCommit]:
        """Open a pending commit. Files not committed with :meth:`commit` are discarded on exit."""
        staging = create_staging_folder(self.spark, self.folder(0))
        try:
            yield PendingCommit(
                self.spark, join_path(staging.path, "draft"), self._partition_by
            )
        finally:
            staging.remove()

    def commit(
        self,
        rows: DataFrame,
        replacing: Collection[Partition] = (),
        notes: Mapping[str, Any] | None = None,
        number: int | None = None,
        attached: Mapping[str, DataFrame] | None = None,
        draft: PendingCommit | None = None,
    ) -> None:
        """Atomically clear the partitions in ``replacing``, append ``rows`` and update ``notes``.

        Writes the next commit, or commit ``number`` unless it already exists. ``attached`` tables
        are stored in the commit directory under their names, which must start with an underscore.
        The files of a ``draft`` become part of the commit without being read or copied.
        """
        base_snapshot = self.version(number)
        commit_id = base_snapshot.number + 1 if number is None else number

        def finalise_commit(staging: Folder) -> None:
            commits = {
                part: ids
                for part, ids in base_snapshot.commits.items()
                if part not in replacing
            }
            for partition in self._partitions_in(staging.path):
                commits[partition] = [*commits.get(partition, ()), commit_id]
            for name, df in (attached or {}).items():
                df.write.parquet(join_path(staging.path, name))
            manifest = [list(commits.items()), {**base_snapshot.notes, **(notes or {})}]
            staging.write(_MANIFEST_FILE, json.dumps(manifest).encode())

        # Rebalancing splits large partitions across tasks and keeps small ones in a single task.
        rows = rows.select(*self.schema.names).hint("rebalance", *self._partition_by)
        draft_folder = draft.kept if draft else None
        with use_concurrent_writers(rows.sparkSession) if draft else nullcontext():
            written = write_if_absent(
                rows,
                self.folder(commit_id),
                "parquet",
                self._partition_by,
                finalise_commit,
                draft_folder,
            )
        if number is None and not written:
            raise FileExistsError(
                f"Another writer took commit {commit_id} of {self.path}"
            )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows of all or selected partitions, without listing any others."""
        commits = _select_partitions(self.version().commits, partitions)
        return self.scan(
            (number, part) for part in commits for number in commits[part]
        ).drop(COMMIT_COLUMN)

    def scan(self, commit_partitions: Iterable[tuple[int, Partition]]) -> DataFrame:
        """Read the given (commit, partition) pairs, including each row's commit number."""
        schema = _extend_schema(self.schema, **{COMMIT_COLUMN: "long"})
        paths = [self.folder(*pair) for pair in commit_partitions]
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def folder(self, number: int, partition: Partition = ()) -> str:
        """Return the path of a commit or one of its partitions, readable as plain Parquet."""
        values = (
            _HIVE_DEFAULT_PARTITION if value is None else value for value in partition
        )
        segments = (
            f"{column}={value}" for column, value in zip(self._partition_by, values)
        )
        return join_path(self.path, f"{COMMIT_COLUMN}={number}", *segments)

    def superseded(self, before: int | None = None) -> list[str]:
        """List the directories replaced by later commits, optionally only those below ``before``."""
        snapshot = self.version(before)
        return [
            self.folder(number, partition)
            for number in range(snapshot.number)
            for partition in self._partitions_in(self.folder(number))
            if number not in snapshot.commits.get(partition, ())
        ]

    def _partitions_in(self, root: str) -> list[Partition]:
        partitions_by_path: dict[str, Partition] = {root: ()}
        for column in self._partition_by:
            partitions_by_path = {
                join_path(parent, name): (
                    *values,
                    None if raw_value == _HIVE_DEFAULT_PARTITION else int(raw_value),
                )
                for parent, values in partitions_by_path.items()
                for name in Folder(self.spark, parent).names()
                if (raw_value := name.removeprefix(f"{column}=")) != name
            }
        return list(partitions_by_path.values())


def hash_bucket(column: str, num_buckets: int = 32) -> Column:
    """Return a partition expression that buckets a keyed table by the hash of a column."""
    return F.pmod(F.hash(column), F.lit(num_buckets))


def by_month(column: str) -> Column:
    """Return a yyyyMM partition expression for a keyed table from a date or timestamp column."""
    return F.year(column) * 100 + F.month(column)


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    ``partition`` is an integer expression derived from the key and must never change for an
    existing table. A commit contains only the changed rows, except that a changed partition with
    ``compact_every`` commits is compacted into one. Other partitions are neither read nor
    written. Key comparisons are null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        partition: Column,
        compact_every: int = 50,
    ):
        self.key = list(key)
        self._columns = to_struct_type(schema).names
        self._partition = partition
        self._compact_every = compact_every
        storage_schema = _extend_schema(
            to_struct_type(schema),
            **{DELETED_COLUMN: "boolean", _PARTITION_COLUMN: "integer"},
        )
        self._table = PartitionedTable(spark, path, storage_schema, [_PARTITION_COLUMN])

    def apply(self, changes_df: DataFrame, number: int | None = None) -> None:
        """Commit upserts and tombstones (``deleted`` is true). Expects at most one row per key."""
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, F.lit(False))
        rows = changes_df.select(*self._columns, DELETED_COLUMN)
        commits = self._table.version(number).commits
        to_compact = {
            part for part, ids in commits.items() if len(ids) >= self._compact_every
        }
        if to_compact := to_compact and to_compact & self._touched(rows):
            unchanged_df = _filter_by_keys(
                self.read(number, to_compact), rows, self.key, "left_anti"
            )
            is_compacting = F.array_contains(
                F.lit([value for (value,) in to_compact]), self._partition
            )
            should_retain = ~(F.col(DELETED_COLUMN) & is_compacting.eqNullSafe(True))
            rows = rows.filter(should_retain).unionByName(
                unchanged_df.withColumn(DELETED_COLUMN, F.lit(False))
            )
        self._table.commit(
            rows.withColumn(_PARTITION_COLUMN, self._partition),
            to_compact,
            number=number,
        )

    def read(
        self, before: int | None = None, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were before commit ``before``."""
        commits = _select_partitions(self._table.version(before).commits, partitions)
        rows = self._table.scan((ids[0], part) for part, ids in commits.items())
        if deltas := [
            (number, part) for part, ids in commits.items() for number in ids[1:]
        ]:
            changes_df = self._table.scan(deltas)
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc(COMMIT_COLUMN))
            )
            latest_df = (
                changes_df.withColumn("age", recency_rank).filter("age = 1").drop("age")
            )
            rows = _filter_by_keys(rows, changes_df, self.key, "left_anti").unionByName(
                latest_df
            )
        return rows.filter(~F.col(DELETED_COLUMN)).select(*self._columns)

    def lookup(
        self, keys_df: DataFrame, on: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the rows matching ``keys_df``. The ``on`` columns must determine the partition."""
        partitions = (
            self._touched(keys_df) if self._table.version(before).commits else ()
        )
        return _filter_by_keys(self.read(before, partitions), keys_df, on, "left_semi")

    def partitions(self, before: int | None = None) -> list[Partition]:
        """List the partitions that have been written."""
        return list(self._table.version(before).commits)

    def superseded(self) -> list[str]:
        """List the directories no longer needed for reads or for replaying the last commit."""
        return self._table.superseded(before=self._table.version().number)

    def _touched(self, rows: DataFrame) -> set[Partition]:
        return set(map(tuple, rows.select(self._partition).distinct().collect()))


def _filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    join_keys_df = keys_df.select(F.struct(*on).alias("wanted_key"))
    return rows.join(
        join_keys_df,
        [F.col(name).eqNullSafe(F.col("wanted_key")[name]) for name in on],
        how,
    )


def _select_partitions(
    commits: dict[Partition, list[int]], partitions: Collection[Partition] | None
) -> dict[Partition, list[int]]:
    return {
        part: commits[part]
        for part in commits
        if partitions is None or part in partitions
    }


def _extend_schema(schema: StructType, **column_types: str) -> StructType:
    extended_schema = StructType(list(schema.fields))
    for name, data_type in column_types.items():
        extended_schema.add(name, data_type)
    return extended_schema
