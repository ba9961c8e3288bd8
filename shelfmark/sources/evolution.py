"""Schema evolution: widen a table's schema to fit incoming data without losing stored values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfmark.functions.text import quote_identifier
from shelfmark.sources.schemas import (
    MixedType,
    UnknownType,
    types_by_path,
    with_unique_names,
)


def widen_type(
    stored: DataType, incoming: DataType, declared: DataType | None = None
) -> DataType:
    """Return a common type for both inputs. Fields in ``declared`` keep their stored type.

    Structs are merged recursively, numeric types are promoted, and other conflicts become strings.
    """
    if isinstance(incoming, UnknownType):
        return stored
    if isinstance(stored, UnknownType) and declared is None:
        return incoming
    if isinstance(incoming, MixedType) and declared is not None:
        incoming = incoming.lists if isinstance(stored, ArrayType) else incoming.objects
    if isinstance(stored, ArrayType) and isinstance(incoming, ArrayType):
        declared_element = getattr(declared, "elementType", None)
        return ArrayType(
            widen_type(stored.elementType, incoming.elementType, declared_element)
        )
    if isinstance(stored, StructType) and isinstance(incoming, StructType):
        types = _field_types(stored)
        declared_types = _field_types(declared)
        for name, dtype in _field_types(incoming).items():
            types[name] = (
                widen_type(types[name], dtype, declared_types.get(name))
                if name in types
                else dtype
            )
        return StructType([StructField(name, dtype) for name, dtype in types.items()])

    object_types = (StructType, MapType)
    if declared is not None or stored == incoming or isinstance(stored, TimestampType):
        return stored
    if isinstance(stored, object_types) and isinstance(incoming, object_types):
        return stored
    if isinstance(stored, NumericType) and isinstance(incoming, NumericType):
        precedence = (DoubleType, DecimalType, IntegralType)
        return next(
            dtype
            for base in precedence
            for dtype in (incoming, stored)
            if isinstance(dtype, base)
        )
    return StringType()


def only_adds_fields(stored: StructType, widened: StructType) -> bool:
    """Return whether files written with ``stored`` are readable as ``widened`` with no rewrite."""
    widened_types = types_by_path(widened)
    return all(
        (
            isinstance(widened_types[path], type(dtype))
            if isinstance(dtype, (ArrayType, StructType))
            else widened_types[path].simpleString() == dtype.simpleString()
        )
        for path, dtype in types_by_path(stored).items()
    )


def find_unknown_type_paths(schema: StructType) -> list[str]:
    """Return the field paths typed as ``UnknownType``, which JSON serialization does not retain."""
    return [
        path
        for path, dtype in types_by_path(schema).items()
        if isinstance(dtype, UnknownType)
    ]


def restore_unknown_types(
    dtype: DataType, unknown_paths: list[str], path: str = ""
) -> DataType:
    """Restore ``UnknownType`` at the paths returned by ``find_unknown_type_paths``."""
    if isinstance(dtype, ArrayType):
        return ArrayType(
            restore_unknown_types(dtype.elementType, unknown_paths, f"{path}[]")
        )
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(
                    f.name,
                    restore_unknown_types(
                        f.dataType, unknown_paths, f"{path}.{f.name}"
                    ),
                )
                for f in dtype
            ]
        )
    return UnknownType() if path[1:] in unknown_paths else dtype


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast stored rows to a schema produced by ``widen_type``, filling new fields with null."""
    source_types = _field_types(df.schema)
    return df.select(
        *[
            _cast_to_type(
                F.col(quote_identifier(name)), source_types.get(name), dtype
            ).alias(name)
            for name, dtype in _field_types(with_unique_names(schema)).items()
        ]
    )


def _cast_to_type(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type is None or isinstance(source_type, NullType):
        return F.lit(None).cast(target_type)
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda item: _cast_to_type(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        field_types = _field_types(source_type)
        fields = [
            _cast_to_type(value[f.name], field_types.get(f.name), f.dataType).alias(
                f.name
            )
            for f in target_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(source_type, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    # A string column only changes type if all of its stored values are null.
    return (
        F.lit(None).cast(target_type)
        if isinstance(source_type, StringType)
        else value.cast(target_type)
    )


def _field_types(dtype: DataType | None) -> dict[str, DataType]:
    return (
        {field.name: field.dataType for field in dtype}
        if isinstance(dtype, StructType)
        else {}
    )
