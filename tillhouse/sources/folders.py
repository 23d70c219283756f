"""Inspect and rename paths with the Hadoop FileSystem API, supporting any URI Spark can read."""

import re
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse.session import new_shared_path

# By default, file streams ignore files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


class Folders:
    """Metadata operations on the session's file systems. Never reads or writes file content."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        filesystem, hadoop_path = self._open(path)
        return filesystem.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as it appears in file listings."""
        filesystem, hadoop_path = self._open(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match ``pattern``."""
        filesystem, hadoop_path = self._open(f"{escape_glob(folder)}/{pattern}")
        return sorted(
            status.getPath().toString()
            for status in filesystem.globStatus(hadoop_path) or ()
        )

    def any_match(self, folder: str, pattern: str) -> bool:
        filesystem, hadoop_path = self._open(f"{escape_glob(folder)}/{pattern}")
        return bool(filesystem.globStatus(hadoop_path))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        filesystem, hadoop_path = self._open(folder)
        return filesystem.getContentSummary(hadoop_path).getLength()

    def create(self, folder: str) -> None:
        filesystem, hadoop_path = self._open(folder)
        filesystem.mkdirs(hadoop_path)

    def mark(self, path: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        filesystem, hadoop_path = self._open(path)
        filesystem.create(hadoop_path, False).close()

    def mark_all(self, paths: Iterable[str]) -> None:
        """Create any missing marker files concurrently."""
        with ThreadPoolExecutor() as pool:
            list(pool.map(lambda path: self.exists(path) or self.mark(path), paths))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        filesystem, target_path = self._open(destination)
        filesystem.mkdirs(target_path.getParent())
        if filesystem.exists(target_path) or not filesystem.rename(
            self._path(source), target_path
        ):
            raise OSError(f"Cannot move {source} to {destination}")

    def move_all(self, destinations: Mapping[str, str]) -> None:
        """Rename multiple paths concurrently, since renames are slow on object stores."""
        with ThreadPoolExecutor() as pool:
            list(pool.map(self.move, destinations, destinations.values()))

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique temporary directory under the shared directory and delete it on exit."""
    temp_dir = new_shared_path(spark, "working")
    filesystem, hadoop_path = Folders(spark)._open(temp_dir)
    filesystem.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        filesystem.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop matches the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_basename(path: str) -> str:
    """Return the last component of a file or directory path."""
    return path.rstrip("/").rpartition("/")[2]
