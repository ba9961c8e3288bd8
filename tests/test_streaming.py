"""Check that streams match batch results regardless of micro-batching, restarts and replays."""

from collections import Counter

import pytest

from shelfmark.sources.parquet import YEAR
from shelfmark.sources.tables import read_path
from shelfmark.streaming.arrivals import read_line_stream, read_works_stream
from shelfmark.streaming.citations import stream_new_citations
from shelfmark.streaming.convert import iter_batch_reports, convert_arrivals
from shelfmark.streaming.counts import count_hourly_updates, count_works_by_field
from shelfmark.streaming.current import CurrentTable, upsert_current_works
from tests.builders import (
    latest_works_by_id,
    day,
    table,
    make_work,
    write_files,
    write_table,
)
from tests.comparing import assert_rows_equal


def delete_last_commit(output):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output / "_checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def replay(spark, odd_rows, tmp_path):
    """Return a runner that streams the edge-case works from three files.

    The runner simulates a crash after the second file and returns the output path.
    """

    def run(start_query):
        input_dir = tmp_path / "inbox"
        output = tmp_path / "output"
        rows = odd_rows["works"]
        write_table(input_dir / "0.parquet", "works", rows[0::3])
        write_table(input_dir / "1.parquet", "works", rows[1::3])
        start_query(
            read_works_stream(spark, str(input_dir), 1), str(output)
        ).awaitTermination()
        delete_last_commit(output)
        write_table(input_dir / "2.parquet", "works", rows[2::3] + rows[:20])
        start_query(
            read_works_stream(spark, str(input_dir), 1), str(output)
        ).awaitTermination()
        return str(output)

    return run


def test_each_input_file_is_converted_exactly_once(spark, tmp_path):
    def ingest_files(files):
        lines = read_line_stream(spark, write_files(tmp_path / "mirror", files), 1)
        return list(
            iter_batch_reports(convert_arrivals(lines, str(tmp_path / "works")))
        )

    # The corrupt lines are synthetic test data.
    initial_files = {
        "a/0.gz": [make_work("W1"), "", '{"id": "W'],
        "a/1.gz.tmp": [make_work("W9")],
    }
    assert ingest_files(initial_files) == [(0, 2, 1)]
    delete_last_commit(tmp_path / "works")
    assert ingest_files(
        {"b/c/0.gz": [make_work("W1"), make_work("W2", "n.d."), make_work("W3")]}
    )[-1] == (1, 3, 1)
    assert ingest_files({}) == []
    assert_rows_equal(
        read_path(spark, str(tmp_path / "works")).select("id", YEAR),
        [("W1", 2020), ("W1", 2020), (None, None), ("W2", None), ("W3", 2020)],
    )


def test_streaming_upsert_keeps_latest_versions(spark, odd_rows, replay):
    actual = CurrentTable(spark, replay(upsert_current_works)).read()
    expected = table(
        spark, "works", list(latest_works_by_id(odd_rows["works"]).values())
    )
    assert actual.count() == expected.count() and expected.exceptAll(actual).isEmpty()


def test_base_layer_is_rewritten_only_after_small_batches_accumulate(spark, tmp_path):
    target = CurrentTable(spark, str(tmp_path))
    base_counts = []
    batches = [range(300), *[[i] for i in range(5)]]
    for version, batch in enumerate(batches):
        rows = [make_work(f"W{i}", version, updated_date=day(version)) for i in batch]
        with target.changes(table(spark, "works", rows)) as changes:
            target.apply(changes)
        base_counts.append(len(list(tmp_path.glob("*/layer=base"))))
    assert base_counts[:3] == [1, 1, 1] and base_counts[-1] > 1
    expected = [(f"W{i}", i + 1 if i < 5 else 0) for i in range(300)]
    assert_rows_equal(target.read().select("id", YEAR), expected)


def test_each_citation_is_emitted_exactly_once(spark, odd_rows, replay):
    rows = odd_rows["works"]
    pairs = {
        (row["id"], cited_id)
        for row in rows
        for cited_id in row.get("referenced_works") or []
    }
    expected = [pair for pair in pairs if None not in pair and pair[0] != pair[1]]
    assert_rows_equal(read_path(spark, replay(stream_new_citations)), expected)


def test_running_stream_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    write_table(input_dir / "0.parquet", "works", [make_work("W1", cites=["W2"])] * 3)
    write_table(
        input_dir / ".arriving",
        "works",
        [make_work("W1", cites=["W2", "W3"], updated_date=day(1))],
    )
    query = stream_new_citations(
        read_works_stream(spark, str(input_dir)), output, every="1 second"
    )
    try:
        query.processAllAvailable()
        (input_dir / ".arriving").rename(input_dir / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(read_path(spark, output), [("W1", "W2"), ("W1", "W3")])


def test_hourly_counts_include_each_version_once(spark, odd_rows, replay):
    versions = {
        (row.get("id"), row.get("updated_date")): row for row in odd_rows["works"]
    }
    update_counts = Counter()
    retracted_counts = Counter()
    for key, row in versions.items():
        if None not in key:
            hour = row["updated_date"].replace(minute=0, second=0, microsecond=0)
            update_counts[hour] += 1
            retracted_counts[hour] += bool(row["is_retracted"])
    actual = read_path(spark, replay(count_hourly_updates)).toArrow().to_pylist()
    assert sorted(tuple(row.values()) for row in actual) == [
        (hour, update_counts[hour], retracted_counts[hour])
        for hour in sorted(update_counts)
    ]


def test_field_counts_exclude_superseded_versions(spark, odd_rows, replay):
    field_by_topic = {topic["id"]: topic["field_id"] for topic in odd_rows["topics"]}
    work_counts = Counter()
    citation_counts = Counter()
    for row in latest_works_by_id(odd_rows["works"]).values():
        primary_topic = (row["topics"] or [None])[0] or {}
        key = field_by_topic.get(primary_topic.get("id")), row[YEAR]
        work_counts[key] += 1
        citation_counts[key] += row["cited_by_count"] or 0

    topics = table(spark, "topics", odd_rows["topics"])
    output = replay(
        lambda stream, output_dir: count_works_by_field(stream, topics, output_dir)
    )
    assert_rows_equal(
        read_path(spark, output),
        [(*key, work_counts[key], citation_counts[key]) for key in work_counts],
    )
