"""Read and write CSV files that round-trip losslessly.

Files follow RFC 4180 (quotes are doubled, backslashes are literal), use UTF-8 and each have a
header. Null is written as an empty field and the empty string as two quotes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.sources.parquet import require_safe_overwrite

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write one CSV file per task, overwriting any previous export at ``path``."""
    require_safe_overwrite(rows, path)
    rows.write.options(nullValue="", emptyValue='""', **_DIALECT).csv(
        path, mode="overwrite"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # Spark reads any field equal to nullValue as null, even if quoted. Use a random sentinel that
    # matches no field, so that only unquoted empty fields become null.
    reader = spark.read.options(
        nullValue=uuid.uuid4().hex, multiLine="true", **_DIALECT
    )
    return reader.schema(schema).csv(path)
