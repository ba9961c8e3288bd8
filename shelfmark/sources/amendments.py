"""Log of manual table changes, stored in the database directory so no metastore is required.

Each amendment is a small, atomically written file. Amendments are replayed in order when the
database is opened, unless a later load or release has replaced their table.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import SparkSession

from shelfmark.sources.filesystem import Location, join_path
from shelfmark.sources.releases import get_released_folders, generate_sortable_name

_AMENDMENTS_DIR = "_amendments"


class Amendment(NamedTuple):
    """Location override for ``table`` or its ``year`` partition; ``path=None`` is the default."""

    table: str
    path: str | None
    year: int | None = None


def record_amendment(spark: SparkSession, root: str, amendment: Amendment) -> None:
    if amendment.path is not None:
        amendment = amendment._replace(path=str(Location(spark, amendment.path)))
    log_dir = Location(spark, join_path(root, _AMENDMENTS_DIR))
    log_dir.create_file(
        f"{generate_sortable_name()}.json", json.dumps(amendment._asdict())
    )


def read_active_amendments(spark: SparkSession, root: str) -> list[Amendment]:
    """Return the amendments that have not been superseded, oldest first."""
    release_by_table = {
        name.replace("-", "_"): path.split("/")[-2]
        for name, path in get_released_folders(spark, root).items()
    }
    log_dir, active = Location(spark, join_path(root, _AMENDMENTS_DIR)), []
    for name in log_dir.file_names():
        if name.endswith(".json"):
            amendment = Amendment(**json.loads((log_dir / name).read_text()))
            if amendment.year is None:
                active = [
                    previous for previous in active if previous.table != amendment.table
                ]
            if amendment.path is not None and name > release_by_table.get(
                amendment.table, ""
            ):
                active.append(amendment)
    return active
