"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

They outlive any executor, and are removed when the application ends or their scope closes.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.folders import OwnedFolder, join_path

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master != "local" and not context.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused scratch path ending in ``name``."""
    folder = _create_scratch_folder(spark)
    scope = _scope.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.callback(folder.remove)
    return join_path(folder.path, name)


def _create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    return OwnedFolder(
        spark, join_path(get_scratch_root(spark), f"stationlake-{uuid.uuid4().hex}")
    )


def distribute_file(spark: SparkSession, name: str, content: bytes) -> None:
    """Distribute a file to every executor, where it is available at ``SparkFiles.get(name)``.

    Files with the same name are assumed to be identical. The source file outlives any scratch
    scope, because executors that join later also need to fetch it.
    """
    if not any(path.endswith(f"/{name}") for path in spark.sparkContext.listFiles):
        folder = _create_scratch_folder(spark)
        folder.remove_on_exit()
        folder.write(name, content)
        spark.sparkContext.addFile(join_path(folder.uri, name))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action inside the block as soon as it finishes.

    They would otherwise accumulate until the next garbage collection, even though a job that
    materialises each step never reads them again.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ExitStack() as stack:
        if spark.conf.get(config_key) == "false":
            spark.conf.set(config_key, "true")
            stack.callback(spark.conf.set, config_key, "false")
        yield


def materialise(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, optionally in another session.

    This truncates the lineage and gives Spark accurate size statistics. A join then broadcasts
    the result only if it is small, and otherwise reshuffles both sides, which adaptive query
    execution needs in order to split skewed partitions.
    """
    spark = reader or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialise its result and clean up its intermediate data."""

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark, "table")
        with scratch_scope(), releasing_shuffles(spark):
            result_df = job(df, *args, **kwargs)
            result_df.write.parquet(path)
        return spark.read.schema(result_df.schema).parquet(path)

    return wrapper
