"""Helpers for measuring a job's shuffle size."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession


def collect_with_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[Row], int]:
    """Run a job in a local session and return its rows and the size of its new shuffle files."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result = job()
    return result.collect(), sum(map(_file_size, list_shuffle_files() - existing_files))


def _file_size(file: Path) -> int:
    try:
        return file.stat().st_size
    except FileNotFoundError:
        return 0
