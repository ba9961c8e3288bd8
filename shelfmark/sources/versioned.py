"""A versioned Parquet table with atomic commits.

Each commit writes new folders alongside the active ones, then publishes a small JSON manifest
listing the table's folders. An interrupted job leaves the previous version readable, and
unaffected partitions are not rewritten. Only one writer at a time is supported.

    <path>/_versions/00000002.json
    <path>/written=v2-3f9c.../publication_year=2024/part-....parquet
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.functions.text import quote_identifier
from shelfmark.sources.filesystem import Location, join_path
from shelfmark.sources.parquet import partition_folder, write_parquet, write_partitioned


@dataclass(frozen=True)
class Version:
    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """The table at ``path``, pinned to the latest version as of opening or its own last commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._versions = self.location / "_versions"
        self.version = Version()
        if version_number := self._latest_number():
            self.version = Version(
                **json.loads(
                    (self._versions / _version_file_name(version_number)).read_text()
                )
            )

    def exists(self) -> bool:
        return self.version.number > 0

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No version of {self.location} has been published")
        schema = StructType.fromJson(self.version.schema)
        paths = [join_path(self.location, folder) for folder in self.version.folders]
        reader = self.spark.read.schema(schema).option("basePath", str(self.location))
        return reader.parquet(*paths).select(
            [quote_identifier(name) for name in schema.names]
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        only: Iterable[object] | None = None,
        rebalance: bool = True,
        **metadata: Any,
    ) -> None:
        """Overwrite the table, or just the partitions whose values are in ``only``, with ``rows``.

        Disabling ``rebalance`` skips the shuffle into large files, which suits a table that will
        soon be rewritten. ``metadata``, such as the last batch applied, is committed as ``notes``.
        """
        folders = self._write(rows, partition_by, rebalance)
        if only is not None:
            target_partitions = {
                partition_folder(partition_by, value) for value in only
            }
            if not target_partitions.issuperset(map(_partition_from_folder, folders)):
                raise ValueError(
                    "Some rows lie outside the partitions that they are to replace"
                )
            folders += [
                folder
                for folder in self.version.folders
                if _partition_from_folder(folder) not in target_partitions
            ]
        self._publish(rows.schema, partition_by, folders, metadata)

    def append(
        self, rows: DataFrame, partition_by: str | None = None, **metadata: Any
    ) -> None:
        """Append ``rows`` without repartitioning. New fields are allowed; type changes are not."""
        folders = self.version.folders + self._write(
            rows, partition_by, rebalance=False
        )
        self._publish(rows.schema, partition_by, folders, metadata)

    def partition_bytes(self, value: object) -> int:
        """Return a partition's size on disk in bytes, or 0 if it has no rows."""
        partition = partition_folder(self.version.partition_by, value)
        folders = [
            folder
            for folder in self.version.folders
            if _partition_from_folder(folder) == partition
        ]
        return sum((self.location / folder).usage().size for folder in folders)

    def unused_folders(self) -> list[str]:
        """List folders left by old or uncommitted versions, to expire once they have no readers."""
        active_folders = set(self.version.folders)
        active_commit_dirs = {folder.partition("/")[0] for folder in active_folders}
        unused = []
        for commit_dir in self.location.folder_names():
            if (
                commit_dir.startswith("written=")
                and commit_dir not in active_commit_dirs
            ):
                unused.append(commit_dir)
            elif commit_dir in active_commit_dirs - active_folders:
                partition_dirs = [
                    join_path(commit_dir, name)
                    for name in (self.location / commit_dir).folder_names()
                ]
                unused += [
                    folder for folder in partition_dirs if folder not in active_folders
                ]
        return [join_path(self.location, folder) for folder in unused]

    def _write(
        self, rows: DataFrame, partition_by: str | None, rebalance: bool
    ) -> list[str]:
        commit_dir = f"written=v{self.version.number + 1}-{uuid.uuid4().hex}"
        target = self.location / commit_dir
        if partition_by is None:
            write_parquet(rows, str(target))
            return [commit_dir]
        (write_partitioned if rebalance else write_parquet)(
            rows, str(target), partition_by
        )
        return [join_path(commit_dir, name) for name in target.folder_names()]

    def _publish(
        self,
        schema: StructType,
        partition_by: str | None,
        folders: list[str],
        metadata: dict[str, Any],
    ) -> None:
        version_number = self.version.number + 1
        version = Version(
            version_number, schema.jsonValue(), partition_by, sorted(folders), metadata
        )
        self._versions.create_file(
            _version_file_name(version_number), json.dumps(asdict(version))
        )
        self.version = version

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Contiguous numbers avoid a full listing."""

        def is_missing(version_number: int) -> bool:
            return not (self._versions / _version_file_name(version_number)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )


def _version_file_name(version_number: int) -> str:
    return f"{version_number:08d}.json"


def _partition_from_folder(folder: str) -> str:
    return folder.partition("/")[2]
