"""Release management for database refreshes.

The initial load writes ``<root>/<table>``. Each refresh writes ``<root>/releases/<time>/<table>``
and finishes with a completion marker listing the tables it wrote. A table's current folder is the
one in the latest release that lists it.
"""

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from shelfmark.sources.filesystem import Location, join_path

_RELEASES_DIR = "releases"
_COMPLETED_MARKER = "_completed.txt"
_INVALIDATED_MARKER = "_WITHDRAWN"


def generate_sortable_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def new_release_path(root: str) -> str:
    """Return a new release path that sorts after all earlier releases."""
    return join_path(root, _RELEASES_DIR, generate_sortable_name())


def complete_release(
    spark: SparkSession, release_path: str, folders: Iterable[str]
) -> None:
    Location(spark, release_path).create_file(
        _COMPLETED_MARKER, "".join(f"{name}\n" for name in folders)
    )


def get_released_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each released table folder to its path in the latest completed release that lists it."""
    releases_dir = Location(spark, join_path(root, _RELEASES_DIR))
    paths = {}
    for release in releases_dir.folder_names():
        marker = releases_dir / release / _COMPLETED_MARKER
        if marker.exists():
            names = marker.read_text().split()
            paths |= {name: join_path(releases_dir, release, name) for name in names}
    return paths


def get_current_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each table folder to its current path, from either the initial load or a release."""
    root_dir = Location(spark, root)
    names = [
        name
        for name in root_dir.folder_names()
        if not (root_dir / name / _INVALIDATED_MARKER).exists()
    ]
    return {name: join_path(root_dir, name) for name in names} | get_released_folders(
        spark, root
    )


def invalidate_folder(spark: SparkSession, path: str) -> None:
    """Mark a previous load's output at ``path`` as invalid until it is rewritten."""
    folder = Location(spark, path)
    if folder.exists() and not (folder / _INVALIDATED_MARKER).exists():
        folder.create_file(_INVALIDATED_MARKER, "")


def require_no_release(spark: SparkSession, root: str) -> None:
    """Raise if ``root`` has a release, which readers would prefer over initial-load folders."""
    if get_released_folders(spark, root):
        raise ValueError(
            f"{root} has been refreshed, so only another refresh can change it"
        )


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List table folders superseded by a later release, to expire once they have no readers."""
    current_paths = get_released_folders(spark, root)
    root_dir = Location(spark, root)
    releases_dir = root_dir / _RELEASES_DIR
    superseded = [
        join_path(root_dir, name)
        for name in root_dir.folder_names()
        if name in current_paths
    ]
    for release in releases_dir.folder_names():
        for name in (releases_dir / release).folder_names():
            if (path := join_path(releases_dir, release, name)) < current_paths.get(
                name, ""
            ):
                superseded.append(path)
    return superseded
