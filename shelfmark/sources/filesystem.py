"""Directory operations on any file system available through the cluster's Hadoop configuration.

Spark reads and writes the data itself. This module only handles metadata, small bookkeeping files
and the occasional data file whose name Spark rejects.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    files: int
    size: int


class Location:
    """A file or directory. ``str()`` returns the fully qualified path."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, join_path(self, name))

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def overlaps(self, other: Location) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_prefix = join_path(self, "")
        other_prefix = join_path(other, "")
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or the file's own name if this is a file."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def folder_names(self) -> list[str]:
        """Return the sorted names of immediate subdirectories; empty if the path is missing."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def file_names(self) -> list[str]:
        """Return the sorted names of files directly in this directory; empty if it is missing."""
        return sorted(
            entry.getPath().getName() for entry in self._entries() if entry.isFile()
        )

    def files_below(self) -> list[str]:
        """Recursively list relative file paths, including hidden files, in only a few JVM calls."""
        jvm = self._spark._jvm
        hadoop_util = getattr(jvm, "org.apache.spark.deploy.SparkHadoopUtil").get()
        statuses = hadoop_util.listLeafStatuses(self._fs, self._path)
        status_class = getattr(jvm, "org.apache.hadoop.fs.FileStatus")
        status_array = self._spark.sparkContext._gateway.new_array(
            status_class, statuses.size()
        )
        statuses.copyToArray(status_array)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(status_array)
        paths = (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )
        return sorted(path.removeprefix(join_path(self, "")) for path in paths if path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def copy_to(self, target: Location) -> None:
        """Copy this file to ``target`` atomically."""
        temp_file = Location(self._spark, f"{target}.{uuid.uuid4().hex}")
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._fs,
            self._path,
            temp_file._fs,
            temp_file._path,
            False,
            self._fs.getConf(),
        )
        temp_file._publish_as(target)

    def usage(self) -> DiskUsage:
        """Return the recursive file count and size in bytes, including empty and hidden files."""
        summary = self._fs.getContentSummary(self._path)
        return DiskUsage(summary.getFileCount(), summary.getLength())

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory so readers never see a partial write."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        target = self / name
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file._publish_as(target)

    def _publish_as(self, target: Location) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{target} was written by another job")

    def _entries(self) -> list:
        return list(self._fs.listStatus(self._path)) if self.exists() else []


class TemporaryFolder(Location):
    """A new, uniquely named directory that is deleted when the application exits.

    This is the only type of location that the library can delete.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, join_path(parent, f"{prefix}-{uuid.uuid4().hex}"))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def join_path(base: object, *parts: str) -> str:
    """Join path components onto ``base``."""
    return "/".join([str(base).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise if the paths overlap, since overwriting the output would destroy source data."""
    if Location(spark, source).overlaps(Location(spark, output)):
        raise ValueError(f"The output {output} overlaps the source {source}")
