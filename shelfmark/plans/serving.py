"""Serve query results to applications as Parquet, string columns, pandas DataFrames or CSV."""

from __future__ import annotations

import threading
from collections.abc import Mapping
from typing import Any

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.errors import QueryError
from shelfmark.functions.text import quote_identifier
from shelfmark.operators.numbering import with_row_numbers
from shelfmark.operators.staging import scratch_path
from shelfmark.plans.bridges import AUTHORSHIPS, flatten
from shelfmark.sources.catalog import create_scratch_database
from shelfmark.sources.csv import read_csv, write_csv
from shelfmark.sources.filesystem import join_path
from shelfmark.sources.parquet import YEAR, read_back, write_parquet
from shelfmark.sources.schemas import disambiguate_names
from shelfmark.sources.tables import read_table, resolve_table_path

MOST_CITED_STATEMENT = """
    SELECT title, cited_by_count, publication_year
    FROM works
    WHERE cited_by_count > :above
    ORDER BY cited_by_count DESC, title NULLS LAST, publication_year NULLS LAST
    LIMIT :rows
"""

# The default database is session state, which is shared across application threads.
_DEFAULT_DATABASE_LOCK = threading.Lock()


def run_statement(
    spark: SparkSession,
    sql: str,
    database: str,
    result_path: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL with ``database`` as the default, write the full result to Parquet and read it back.

    Raises ``QueryError`` with Spark's error message if the statement fails.
    """
    try:
        result = _resolve_statement(spark, sql, database, parameters)
        result = result.toDF(*disambiguate_names(result.columns))
        void_columns = [name for name, dtype in result.dtypes if dtype == "void"]
        result = result.withColumns(
            {name: F.lit(None).cast("string") for name in void_columns}
        )
        write_parquet(result, result_path)
    except (PySparkException, Py4JJavaError) as error:
        raise QueryError(f"The statement failed: {error}") from error
    return read_back(result, result_path)


def cast_to_strings(result: DataFrame) -> DataFrame:
    """Cast every column of a stored result to string and add its row order as ``row_no``.

    Nulls become empty strings.
    """
    columns = [
        F.coalesce(F.col(quote_identifier(name)).cast("string"), F.lit("")).alias(name)
        for name in result.columns
    ]
    return with_row_numbers(result, "_row_no").select(
        F.col("_row_no").alias("row_no"), *columns
    )


def as_pandas(result: DataFrame, max_rows: int = 100_000) -> pd.DataFrame:
    """Collect a result to pandas. Above ``max_rows``, raise ``QueryError`` rather than truncate."""
    pandas_df = result.limit(max_rows + 1).toPandas()
    if len(pandas_df) > max_rows:
        raise QueryError(
            f"The result has more than {max_rows} rows; read it from storage"
        )
    return pandas_df


def export_authorships(works: DataFrame, output: str) -> DataFrame:
    """Export authorships with titles and affiliations to CSV, and read the export back."""
    authorships = flatten(works, AUTHORSHIPS, "title").select(
        "work_id", "title", YEAR, "author_name", "raw_affiliation_string"
    )
    write_csv(authorships, output)
    return read_csv(works.sparkSession, output, authorships.schema)


def run_most_cited_statement(
    spark: SparkSession, root: str, above: int = 1000, rows: int = 20
) -> DataFrame:
    """Query the most cited works as an application would, and return the values as strings."""
    database, scratch_dir = create_scratch_database(spark, "application")
    database.attach("works", resolve_table_path(spark, root, "works"))
    parameters = {"above": above, "rows": rows}
    result_path = join_path(scratch_dir, "result")
    result = run_statement(
        spark, MOST_CITED_STATEMENT, database.name, result_path, parameters
    )
    return cast_to_strings(result).withColumn("row_no", F.col("row_no").cast("int"))


def run_export_authorships(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Export authorships to CSV, and read the export back."""
    output = output or scratch_path(spark, "authorships-csv")
    return export_authorships(read_table(spark, root, "works"), output)


def _resolve_statement(
    spark: SparkSession, sql: str, database: str, parameters: Mapping[str, Any] | None
) -> DataFrame:
    with _DEFAULT_DATABASE_LOCK:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(database)
        try:
            return spark.sql(sql, args=dict(parameters) if parameters else None)
        finally:
            spark.catalog.setCurrentDatabase(previous_database)
