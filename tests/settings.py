"""Spark session configuration overrides for tests."""

from contextlib import contextmanager

from shelfmark.operators.skew import HOT_KEY_ROWS_SETTING
from shelfmark.session import temporary_setting


@contextmanager
def force_large_table_plans(spark):
    """Force small tables to use the large-table code paths: key salting and shuffle joins."""
    with (
        temporary_setting(spark, HOT_KEY_ROWS_SETTING, "12"),
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield
