"""Tests for parsing JSON lines into records and merging declared and inferred schemas."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.functions.timestamps import parse_timestamp
from shelfmark.sources.records import DRIFTED, MALFORMED, MISTYPED, parse_records
from shelfmark.sources.schemas import (
    WORKS_VALIDATED_FIELDS,
    WORKS_SCHEMA,
    disambiguate_names,
    merge_schemas,
)
from tests.builders import make_authorship, day, make_lines_df
from tests.comparing import assert_rows_equal

# Synthetic lines, mostly corrupt, mapped to their expected id, year, citation count and fault.
LINES = {
    '{"id": "W1", "publication_year": 2020, "cited_by_count": 3}': (
        "W1",
        2020,
        3,
        None,
    ),
    ' {"cited_by_count":null,"id":"\\u0057\\u00e9"}\t': ("Wé", None, None, None),
    '{"id": "W1", "topics": [{"score": NaN}]}': ("W1", None, None, None),
    "{}": (None, None, None, None),
    '{"publication_year": "n.d.", "id": "W1", "cited_by_count": 3}': (
        "W1",
        None,
        3,
        MISTYPED,
    ),
    '{"publication_year": "2020", "id": "W1"}': ("W1", None, None, MISTYPED),
    '{"publication_year": "", "id": "W1"}': ("W1", None, None, MISTYPED),
    '{"publication_year": [2020], "id": "W1"}': ("W1", None, None, MISTYPED),
    '{"publication_year": {"id": "x"}, "id": "W1"}': ("W1", None, None, MISTYPED),
    '{"cited_by_count": 3.0, "publication_year": 2020}': (None, 2020, None, MISTYPED),
    '{"cited_by_count": true, "id": "W1"}': ("W1", None, None, MISTYPED),
    '{"is_retracted": "no", "id": "W1", "cited_by_count": 3}': ("W1", None, 3, DRIFTED),
    '{"topics": [{"score": "high"}], "id": "W1", "cited_by_count": 3}': (
        "W1",
        None,
        3,
        DRIFTED,
    ),
    '{"topics": "none", "id": "W1", "cited_by_count": 3}': ("W1", None, 3, DRIFTED),
    '{"topics": [7, {"id": "T1"}], "id": "W1", "cited_by_count": 3}': (
        "W1",
        None,
        3,
        DRIFTED,
    ),
    '{"id": "W1", "publication_year": 2020': (None, None, None, MALFORMED),
    '{"id": "W1", "topics": [{"id": "T1"}': (None, None, None, MALFORMED),
    '{"publication_year": "n.d.", "id": "W': (None, None, None, MALFORMED),
    '{"id": "W1"} and more': (None, None, None, MALFORMED),
    '{"id": "W1"}{"id": "W2"}': (None, None, None, MALFORMED),
    '{"id": "W1"}]}': (None, None, None, MALFORMED),
    '{"id": "W1"}],"whole":true} junk': (None, None, None, MALFORMED),
    '{"id": "W1"},{}],"more":[1': (None, None, None, MALFORMED),
    '{"id": "W1", "publication_year": 3000000000}': ("W1", None, None, DRIFTED),
    '{"id": "W1", "publication_year": "3000000000"}': ("W1", None, None, MISTYPED),
    '{"id": "W1", "cited_by_count": NaN, "fee": -Infinity}': (
        "W1",
        None,
        None,
        MISTYPED,
    ),
    '[{"id": "W1"}]': (None, None, None, MALFORMED),
    "{'id': 'W1'}": (None, None, None, MALFORMED),
    "<html>503</html>": (None, None, None, MALFORMED),
    "null": (None, None, None, MALFORMED),
    "17": (None, None, None, MALFORMED),
}


@pytest.fixture(scope="module")
def parsed(spark):
    records = parse_records(
        make_lines_df(spark, list(LINES)), WORKS_SCHEMA, WORKS_VALIDATED_FIELDS
    )
    columns = ("record.id", "record.publication_year", "record.cited_by_count", "fault")
    return {
        line: tuple(values)
        for line, *values in records.select("line", *columns).collect()
    }


@pytest.mark.parametrize("line", LINES)
def test_parsing_keeps_valid_fields_and_flags_faults(parsed, line):
    assert parsed[line] == LINES[line]


def test_parsing_nulls_only_invalid_array_elements(spark):
    line = {
        "authorships": [make_authorship("A1"), "x", [7], make_authorship("A2")],
        "id": "W1",
        "topics": [],
    }
    record = parse_records(make_lines_df(spark, [line]), WORKS_SCHEMA).select(
        "record.*"
    )
    result = record.select("id", "authorships.author.id", "topics", "grants").toDF(
        *"abcd"
    )
    assert_rows_equal(result, [("W1", ["A1", None, None, "A2"], [], None)])


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(spark):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    expected = {
        "2025-01-02": day(1),
        "2025-01-02T12:00:00": day(1.5),
        "2025-01-02T12:00Z": day(1.5),
        "2025-01-02T12:00:00.000Z": day(1.5),
        "2025-01-02T14:00:00+02:00": day(1.5),
        "2025-02-30": None,
        "2025": None,
        "now": None,
    }
    epoch_seconds = [F.unix_seconds(parse_timestamp(F.lit(text))) for text in expected]
    result = non_utc_session.range(1).select(epoch_seconds).first()
    assert list(result) == [dt and dt.timestamp() for dt in expected.values()]


def test_merge_schemas_keeps_declared_types_and_adds_inferred_fields_recursively(spark):
    declared = StructType.fromDDL(
        "year int, places array<struct<url string>>, tags array<string>"
    )
    inferred = StructType.fromDDL(
        "fee double, places array<struct<licence string>>, year string"
    )
    assert merge_schemas(declared, inferred) == StructType.fromDDL(
        "year int, places array<struct<url string, licence string>>, tags array<string>, fee double"
    )


@given(st.lists(st.text("aA_2", max_size=3)))
def test_disambiguate_names_resolves_case_insensitive_collisions_and_keeps_first(names):
    renamed = disambiguate_names(names)
    assert len({name.lower() for name in renamed}) == len(names)
    for index, name in enumerate(names):
        if name.lower() not in map(str.lower, names[:index]):
            assert renamed[index] == name
