"""Atomic publishing of write-once output folders.

Rows are written to a hidden staging folder next to the target, which is renamed on completion. As
with Structured Streaming checkpoints, the file system must support atomic renames.

An output can record its provenance: the job and input files that produced it. A restarted job can
then resume, while a different job or input cannot mistakenly reuse the old output.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from stationlake.concurrency import run_concurrently
from stationlake.session import preferring
from stationlake.sources.folders import Folder, OwnedFolder, join_path
from stationlake.sources.listing import get_file_state

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
_PROVENANCE_FILE = "_origin.json"

# An open Parquet writer buffers its pages and dictionaries on the heap.
_HEAP_MB_PER_OPEN_FILE = 16
_MAX_OPEN_FILES = 64


class IncompleteTargetError(FileExistsError):
    """The target exists but has no success marker, so it cannot be used or overwritten."""


class ProvenanceMismatchError(FileExistsError):
    """The output folder contains results from a different job or different input."""


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a published table; raise if it exists without a success marker."""
    target = Folder(spark, path)
    if not target.exists():
        return False
    if target.holds(SUCCESS_MARKER):
        return True
    raise IncompleteTargetError(
        f"{path} exists but has no {SUCCESS_MARKER} marker; clear it or choose another path"
    )


def create_staging_folder(spark: SparkSession, path: str) -> OwnedFolder:
    """Create a staging folder next to ``path`` that is hidden from readers."""
    return OwnedFolder(
        spark, Folder(spark, path).sibling(f"_staging-{uuid.uuid4().hex}").path
    )


def write_if_absent(
    table: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    complete: Callable[[Folder], None] | None = None,
    staging: OwnedFolder | None = None,
) -> bool:
    """Publish a table unless it is already published. Return whether this call published it.

    ``complete`` is a pre-commit hook that can add files to be published atomically with the rows.
    ``staging`` is a hidden folder on the same file system with files already written for the table.
    """
    spark = table.sparkSession
    if is_published(spark, path):
        log.info("Keeping the finished table at %s", path)
        return False

    target = Folder(spark, path)
    staging = staging or create_staging_folder(spark, path)
    try:
        table.write.format(file_format).partitionBy(*partition_by).mode("append").save(
            staging.path
        )
        if complete:
            complete(staging)
        staging.touch(SUCCESS_MARKER)
        if is_published(spark, path):
            log.info("Another run finished %s first", path)
            return False
        staging.rename_to(target)
        return True
    finally:
        staging.remove()


def get_max_open_files(spark: SparkSession) -> int:
    """Estimate how many open writers fit in a task's memory. Assumes 4 executor cores if unset."""
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        heap_size = spark.conf.get("spark.driver.memory", "1g")
        cores = sc.defaultParallelism
    else:
        heap_size = spark.conf.get("spark.executor.memory", "1g")
        cores = int(spark.conf.get("spark.executor.cores", "4"))
    amount, unit = re.match(r"\s*(\d+)([bkmgt]?)", heap_size.lower()).groups()
    heap_mb = int(amount) * 1024 ** "bkmgt".index(unit or "m") // 1024**2
    return max(1, min(heap_mb // cores // _HEAP_MB_PER_OPEN_FILE, _MAX_OPEN_FILES))


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Make partitioned writes inside the block keep a writer open per partition instead of sorting.

    A task with more output partitions than :func:`get_max_open_files` sorts its remaining rows.
    """
    return preferring(
        spark, "spark.sql.maxConcurrentOutputFileWriters", get_max_open_files(spark)
    )


def compute_provenance(spark: SparkSession, job: str, *input_paths: str) -> bytes:
    """Return a fingerprint of the job name and the current state of its input files."""
    return json.dumps(
        {"job": job, "inputs": [get_file_state(spark, path) for path in input_paths]}
    ).encode()


def claim_folder(spark: SparkSession, path: str, origin: bytes) -> None:
    """Reserve a folder for tables with the given provenance; raise on a provenance mismatch."""
    folder = Folder(spark, path)
    success_markers = Folder(spark, join_path(path, "*", SUCCESS_MARKER))
    if not (
        folder.holds(_PROVENANCE_FILE)
        or folder.holds(SUCCESS_MARKER)
        or success_markers.matches_anything()
    ):
        folder.write(_PROVENANCE_FILE, origin)
    _require_provenance(folder, origin)


def publish(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    origin: bytes | None = None,
) -> DataFrame:
    """Write a table as Parquet unless already published, and return the data stored at ``path``.

    Pass its provenance as ``origin``, unless the parent was reserved with :func:`claim_folder`.
    """
    spark = table.sparkSession
    write_provenance = origin and (
        lambda staging: staging.write(_PROVENANCE_FILE, origin)
    )
    if (
        not write_if_absent(
            table, path, partition_by=partition_by, complete=write_provenance
        )
        and origin
    ):
        _require_provenance(Folder(spark, path), origin)
    return spark.read.schema(table.schema).parquet(path)


def publish_all(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and publish several tables concurrently, each under its name in ``folder``."""
    names = list(builders)
    published = run_concurrently(
        spark, lambda name: publish(builders[name](), join_path(folder, name)), names
    )
    return dict(zip(names, published))


def _require_provenance(folder: Folder, origin: bytes) -> None:
    if not folder.holds(_PROVENANCE_FILE) or folder.read(_PROVENANCE_FILE) != origin:
        raise ProvenanceMismatchError(
            f"{folder.path} holds results of another job or other input; choose another path"
        )
