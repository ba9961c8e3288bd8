"""Tests for flattening the array columns of works into bridge tables."""

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.plans.bridges import LOCATIONS, flatten, run_flatten_grants
from tests.builders import table
from tests.comparing import assert_rows_equal


def nullable(strategy):
    return st.none() | strategy


def struct_strategy(**fields):
    return st.fixed_dictionaries(
        {name: nullable(strategy) for name, strategy in fields.items()}
    )


def values(record, *field_names):
    return [record and record[name] for name in field_names]


TEXT = st.text(max_size=3)
LOCATION = struct_strategy(
    source=struct_strategy(id=TEXT, display_name=TEXT),
    is_oa=st.booleans(),
    landing_page_url=TEXT,
    pdf_url=TEXT,
)
WORK = struct_strategy(
    id=TEXT,
    publication_year=st.integers(0, 3000),
    locations=st.lists(nullable(LOCATION), max_size=3),
)


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(WORK, max_size=5))
def test_flatten_preserves_every_array_element(spark, works):
    expected = []
    for row in works:
        for location in row["locations"] or []:
            source, *location_values = values(
                location, "source", "is_oa", "landing_page_url", "pdf_url"
            )
            source_values = values(source, "id", "display_name")
            expected.append(
                (row["id"], row["publication_year"], *source_values, *location_values)
            )
    assert_rows_equal(flatten(table(spark, "works", works), LOCATIONS), expected)


def test_rerun_overwrites_table_but_preserves_first_result(spark, odd_root, empty_root):
    first_result_df = run_flatten_grants(spark, odd_root)
    run_flatten_grants(spark, empty_root)
    assert spark.table("shelfmark_works_grants.works_grants").isEmpty()
    assert not first_result_df.isEmpty()
