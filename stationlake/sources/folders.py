"""Folder operations on any file system that Spark supports (HDFS, cloud storage or local)."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def join_path(path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(path).rstrip("/"), *segments])


class Folder:
    """A path on a Hadoop-compatible file system. It need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._location.getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def sibling(self, name: str) -> Folder:
        """Return the folder called ``name`` under the same parent."""
        parent = self._files.makeQualified(self._location).getParent().toString()
        return Folder(self._spark, join_path(parent, name))

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def matches_anything(self) -> bool:
        """Like :meth:`exists`, but the path may be a glob pattern."""
        return bool(self._files.globStatus(self._location))

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._files.exists(self._location.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Fetch all entries in one JVM call, because a table may have a large number of commits.
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def visible_names(self) -> list[str]:
        """Return :meth:`names` without the hidden entries that Spark's readers ignore."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def create(self) -> None:
        """Create the folder and any missing parents."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"Could not create {self.path}")

    def touch(self, name: str) -> None:
        """Create an empty file in the folder unless it already exists."""
        self._files.createNewFile(self._location.suffix(f"/{name}"))

    def write(self, name: str, content: bytes) -> None:
        """Write a small file to the folder; raise if it already exists."""
        with closing(
            self._files.create(self._location.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(content)

    def read(self, name: str) -> bytes:
        """Read the contents of a small file in the folder."""
        with closing(self._files.open(self._location.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes())

    def rename_to(self, target: Folder) -> None:
        """Rename the folder to ``target`` on the same file system."""
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}")


class OwnedFolder(Folder):
    """A folder created by the current run. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        self.create()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the folder recursively when the application exits."""
        self._files.deleteOnExit(self._location)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise if no file or folder matches ``path``, which may be a glob pattern."""
    if not Folder(spark, path).matches_anything():
        raise FileNotFoundError(f"No input at {path}")
