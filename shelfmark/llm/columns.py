"""Text column expressions and helpers for adding result columns to DataFrames of any schema."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the faster ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element that reads it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


DOCUMENT_KEY = ["doc_id", "text_hash"]


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which distinguish documents with null or duplicate ids."""
    return [F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")]


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: F.col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )


def join_document_results(
    documents: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``documents`` to ``results`` on ``DOCUMENT_KEY`` and add derived columns.

    ``results`` must have at most one row per key. ``build_fields`` receives the matching row as a
    struct (null if there is no match) and returns a struct of the fields to add.
    """
    temp_name = temp_column_name()
    result = F.col(temp_name)
    doc_id, text_hash = document_key_columns()
    condition = doc_id.eqNullSafe(result["doc_id"]) & (text_hash == result["text_hash"])
    joined = documents.join(
        results.select(F.struct("*").alias(temp_name)), condition, "left"
    )
    return with_struct_fields(joined, build_fields(result)).drop(temp_name)
