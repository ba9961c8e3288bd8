"""Expressions for parsing the supplier's timestamps and ordering record versions by them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_MIN_VERSION_KEY = -(2**63)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC. Invalid values become null."""
    text = F.regexp_replace(text, rf"({_DATE_PATTERN}[T ]\d\d:\d\d)(?![:\d])", "$1:00")
    with_timezone = (
        F.when(text.rlike(f"{_DATE_PATTERN}{_TIME_PATTERN}[Z+-]"), text)
        .when(
            text.rlike(f"{_DATE_PATTERN}{_TIME_PATTERN}$"), F.concat(text, F.lit("Z"))
        )
        .when(text.rlike(f"{_DATE_PATTERN}$"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_timezone.try_cast("timestamp")


def version_sort_key(df: DataFrame) -> Column:
    """Return a non-null numeric sort key for ``updated_date``. Missing or invalid dates are oldest.

    Accepts strings as well as timestamps, because entities other than works store the supplier's
    raw string in that column.
    """
    if "updated_date" not in df.columns:
        return F.lit(_MIN_VERSION_KEY)
    updated_date = F.col("updated_date")
    if isinstance(df.schema["updated_date"].dataType, StringType):
        updated_date = parse_timestamp(updated_date)
    return F.coalesce(
        F.unix_micros(updated_date.cast("timestamp")), F.lit(_MIN_VERSION_KEY)
    )
