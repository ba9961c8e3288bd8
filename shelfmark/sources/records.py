"""Parse JSON lines into typed records and classify parse errors."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from shelfmark.functions.text import quote_identifier
from shelfmark.functions.timestamps import parse_timestamp
from shelfmark.sources.schemas import with_unique_names

# The line is not a single JSON object. Its record is null.
MALFORMED = "malformed"
# A checked field has a type mismatch. Only that value is lost.
MISTYPED = "mistyped"
# Another declared field has a type mismatch. This merits a warning, but the record is not corrupt.
DRIFTED = "drifted"

# Standard JSON, plus the NaN and Infinity that many writers emit, so they don't invalidate records.
JSON_DIALECT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
# Sentinel appended to each line during parsing. It is random to avoid collisions with input data.
END_MARKER = f"end_{uuid.uuid4().hex}"
# Matches the variant type of an integer wider than 64 bits.
HUGE_INTEGER = r"^DECIMAL\((19|[23]\d),0\)"


def parse_records(
    lines: DataFrame, schema: StructType, checked_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse the ``line`` column, adding ``record`` and ``fault`` (null for valid records).

    Valid lines are parsed once. Lines that fail are parsed again without types to distinguish
    syntax errors from type mismatches, then once more with arrays parsed element by element, so
    that an invalid element becomes null without affecting the others.
    """
    timestamp_fields = [
        field.name for field in schema if isinstance(field.dataType, TimestampType)
    ]
    raw_schema = StructType(
        [
            _string_field(field.name) if field.name in timestamp_fields else field
            for field in schema
        ]
    )
    untyped_schema = StructType(
        [
            _string_field("id"),
            *[StructField(name, VariantType()) for name in checked_fields],
        ]
    )

    has_parse_error = F.col("_typed.complaint").isNotNull()
    record = F.when(
        _is_single_object("_typed"), _extract_record(F.col("_typed"), raw_schema)
    ).when(_is_single_object("_untyped"), _parse_record_by_elements(raw_schema))
    parsed = (
        # Wrapping in explode stops Spark from inlining the parser into each downstream filter.
        lines.withColumn("_typed", F.explode(F.array(_parse_line(raw_schema))))
        .withColumn("_untyped", F.when(has_parse_error, _parse_line(untyped_schema)))
        .withColumn("record", record)
    )

    record = F.col("record")
    fault = F.when(record.isNull(), MALFORMED)
    for name in checked_fields:
        actual_type = F.schema_of_variant(F.get(F.col("_untyped")[END_MARKER], 0)[name])
        fault = fault.when(
            ~actual_type.rlike(f"^VOID|^BIGINT|{HUGE_INTEGER}"), MISTYPED
        )
    for name in timestamp_fields:
        record = record.withField(
            quote_identifier(name), parse_timestamp(F.col("record")[name])
        )
    return parsed.select(
        *lines.columns,
        record.alias("record"),
        fault.when(has_parse_error, DRIFTED).alias("fault"),
    )


def is_corrupt() -> Column:
    return F.col("fault").isNotNull() & F.col("fault").isin(MALFORMED, MISTYPED)


def record_counts() -> list[Column]:
    """Return record count aggregates for ``observe`` to evaluate during a write."""
    return [
        F.count("*").alias("records"),
        F.count_if(is_corrupt()).alias("corrupt"),
        F.count_if(F.col("fault") == DRIFTED).alias("drifted"),
    ]


def _parse_line(schema: StructType) -> Column:
    # Spark's parser ignores everything after the first complete object. Inside an envelope,
    # trailing content either causes a syntax error or shifts the end marker.
    envelope = F.concat(
        F.lit(f'{{"{END_MARKER}":['), "line", F.lit(f',{{"{END_MARKER}":true}}]}}')
    )
    payload_field = StructField(END_MARKER, ArrayType(_with_end_marker(schema)))
    envelope_schema = StructType([payload_field, _string_field("complaint")])
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "complaint",
        **JSON_DIALECT,
    }
    return F.from_json(envelope, envelope_schema, options)


def _with_end_marker(schema: StructType) -> StructType:
    return StructType([*schema, StructField(END_MARKER, BooleanType())])


def _is_single_object(envelope_col: str) -> Column:
    payload_path = f"{envelope_col}.{END_MARKER}"
    return F.expr(
        f"{envelope_col}.complaint IS NULL AND get({payload_path}, 1).{END_MARKER}"
        f" AND get({payload_path}, 0) IS NOT NULL"
    )


def _extract_record(envelope: Column, schema: StructType) -> Column:
    record = F.get(envelope[END_MARKER], 0).cast(
        with_unique_names(_with_end_marker(schema))
    )
    return record.dropFields(END_MARKER)


def _parse_record_by_elements(schema: StructType) -> Column:
    def is_struct_array(dtype: DataType) -> bool:
        return isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, StructType
        )

    def parse_field(value: Column, dtype: DataType) -> Column:
        def parse_element(text: Column) -> Column:
            return F.when(
                text.startswith("{"), F.from_json(text, dtype.elementType, JSON_DIALECT)
            )

        return F.transform(value, parse_element) if is_struct_array(dtype) else value

    def rebuild_record(record: Column) -> Column:
        fields = zip(with_unique_names(schema).names, schema, strict=True)
        return F.struct(
            *[parse_field(record[name], field.dataType) for name, field in fields]
        )

    if not any(is_struct_array(field.dataType) for field in schema):
        return _extract_record(F.col("_typed"), schema)
    string_array = ArrayType(StringType())
    lenient_schema = StructType(
        [
            StructField(f.name, string_array) if is_struct_array(f.dataType) else f
            for f in schema
        ]
    )
    records = _parse_line(lenient_schema)[END_MARKER].cast(
        ArrayType(with_unique_names(_with_end_marker(lenient_schema)))
    )
    return F.get(F.transform(records, rebuild_record), 0).cast(
        with_unique_names(schema)
    )


def _string_field(name: str) -> StructField:
    return StructField(name, StringType())
