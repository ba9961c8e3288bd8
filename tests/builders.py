"""Test data builders for works, tables and snapshot files."""

import gzip
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmark.sources.schemas import WORKS_SCHEMA

_TIME = pa.timestamp("us", "UTC")
_TEXTS = pa.list_(pa.string())


def _schema(column_names: str, **type_overrides: pa.DataType) -> pa.Schema:
    return pa.schema(
        [(name, type_overrides.get(name, pa.string())) for name in column_names.split()]
    )


SCHEMAS = {
    "works": to_arrow_schema(WORKS_SCHEMA),
    "authors": _schema(
        "id display_name display_name_alternatives last_known_institution_id updated_date",
        display_name_alternatives=_TEXTS,
        updated_date=_TIME,
    ),
    "institutions": _schema("id display_name country_code type parent_id"),
    "sources": _schema("id display_name type publisher_id"),
    "publishers": _schema("id display_name country_code parent_id"),
    "topics": _schema(
        "id display_name subfield_id subfield_name field_id field_name domain_id domain_name"
    ),
    "concepts": _schema(
        "id display_name level parent_ids", level=pa.int64(), parent_ids=_TEXTS
    ),
    "funders": _schema("id display_name country_code"),
    "job_runs": _schema(
        "run_id entity state started_on execution_seconds",
        run_id=pa.int64(),
        started_on=_TIME,
        execution_seconds=pa.int64(),
    ),
    "merged_ids": _schema(
        "notice_id entity id merged_into_id merge_date",
        notice_id=pa.int64(),
        merge_date=_TIME,
    ),
    "raw_works": _schema("folder file_name line_no line", line_no=pa.int64()),
    "raw_authors": _schema("folder file_name line_no line", line_no=pa.int64()),
    "raw_lookups": _schema("entity folder file_name line_no line", line_no=pa.int64()),
}


def day(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def make_authorship(author_id, name=None, affiliation=None, institutions=None) -> dict:
    return {
        "author": {"id": author_id, "display_name": name},
        "raw_affiliation_string": affiliation,
        "institution_ids": institutions,
    }


def make_work(
    work_id, year=2020, cites=None, by=None, topic=None, source=None, **fields
) -> dict:
    """Build a works row. ``by`` lists author ids; ``fields`` sets any column by name."""
    return {
        "id": work_id,
        "publication_year": year,
        "referenced_works": cites,
        "authorships": by and [make_authorship(author) for author in by],
        "topics": topic and [{"id": topic}],
        "locations": source and [{"source": {"id": source}}],
        **fields,
    }


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[name]))


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), path)


def write_tables(root: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_table(root / f"{name}.parquet", name, rows)
    return str(root)


def to_json_line(record: dict | str) -> str:
    return (
        record
        if isinstance(record, str)
        else json.dumps(record, default=datetime.isoformat)
    )


def make_lines_df(spark: SparkSession, records: list[dict | str]) -> DataFrame:
    """Build a DataFrame of raw lines, as if the records were read from a single data file."""
    file_metadata = {"folder": "", "file_name": "0.gz"}
    lines = [
        {**file_metadata, "line_no": n, "line": to_json_line(r)}
        for n, r in enumerate(records, 1)
    ]
    return table(spark, "raw_works", lines)


def write_files(root: Path, files: dict[str, list[dict | str]]) -> str:
    """Write records or raw lines to each path, gzipped if the file name contains ``.gz``."""
    for name, records in files.items():
        path = root / name
        content = "".join(f"{to_json_line(record)}\n" for record in records).encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if ".gz" in path.name else content)
    return str(root)


def list_parquet_files(directory: Path | str) -> list[Path]:
    return sorted(Path(directory).rglob("part-*.parquet"))


def latest_works_by_id(rows: list[dict]) -> dict[str, dict]:
    """Return the latest row for each non-null id, computed in plain Python."""
    oldest_first = sorted(rows, key=lambda row: row.get("updated_date") or day(-10_000))
    return {row["id"]: row for row in oldest_first if row.get("id") is not None}
