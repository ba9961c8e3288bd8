"""Declared entity schemas and helpers for merging them with inferred schemas.

A declared field is always present with its declared type, so queries keep working when it is
missing from a snapshot. All other raw fields are passed through with their inferred types.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_KIND_BY_TYPE = {
    StructType: "struct",
    MapType: "map",
    ArrayType: "array",
    BooleanType: "boolean",
    IntegralType: "bigint",
    DecimalType: "bigint",
    FractionalType: "double",
}


class UnknownType(StringType):
    """String type inferred for a field with only null values."""


class MixedType(StringType):
    """String type inferred for a field with mixed value types that include objects or arrays.

    Retains their inferred schemas in case the field is declared as a struct or an array.
    """

    def __init__(self, struct_type: StructType, array_type: ArrayType):
        super().__init__()
        self.objects, self.lists = struct_type, array_type


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _named_entity_struct(**extra_fields: DataType) -> StructType:
    return _struct(id=_STRING, display_name=_STRING, **extra_fields)


WORKS_SCHEMA = _struct(
    id=_STRING,
    doi=_STRING,
    title=_STRING,
    publication_year=IntegerType(),
    type=_STRING,
    language=_STRING,
    cited_by_count=LongType(),
    is_retracted=BooleanType(),
    updated_date=TimestampType(),
    authorships=ArrayType(
        _struct(
            author=_named_entity_struct(),
            author_position=_STRING,
            raw_affiliation_string=_STRING,
            institution_ids=ArrayType(_STRING),
        )
    ),
    locations=ArrayType(
        _struct(
            source=_named_entity_struct(),
            is_oa=BooleanType(),
            landing_page_url=_STRING,
            pdf_url=_STRING,
        )
    ),
    topics=ArrayType(_named_entity_struct(score=DoubleType())),
    concepts=ArrayType(_named_entity_struct(level=LongType(), score=DoubleType())),
    referenced_works=ArrayType(_STRING),
    grants=ArrayType(
        _struct(funder=_STRING, funder_display_name=_STRING, award_id=_STRING)
    ),
)

# A work record is corrupt if any of these fields is neither an integer nor null.
WORKS_VALIDATED_FIELDS = ("publication_year", "cited_by_count")

_DECLARED_SCHEMAS = {
    "works": WORKS_SCHEMA,
    "authors": _named_entity_struct(
        display_name_alternatives=ArrayType(_STRING),
        last_known_institution_id=_STRING,
        ids=_struct(profile=_STRING),
        updated_date=_STRING,
    ),
    "institutions": _named_entity_struct(
        country_code=_STRING, type=_STRING, parent_id=_STRING
    ),
    "sources": _named_entity_struct(type=_STRING, publisher_id=_STRING),
    "publishers": _named_entity_struct(country_code=_STRING, parent_id=_STRING),
    "topics": _named_entity_struct(
        subfield_id=_STRING,
        subfield_name=_STRING,
        field_id=_STRING,
        field_name=_STRING,
        domain_id=_STRING,
        domain_name=_STRING,
    ),
    "concepts": _named_entity_struct(parent_ids=ArrayType(_STRING)),
}


def get_declared_schema(entity: str) -> StructType:
    """Return the fields guaranteed to be in the entity's table, regardless of snapshot contents."""
    return _DECLARED_SCHEMAS.get(entity, _named_entity_struct())


def project_works_schema(*names: str) -> StructType:
    """Prune the works schema so only ``id``, ``updated_date`` and the named fields are parsed."""
    return StructType([WORKS_SCHEMA[name] for name in ("id", "updated_date", *names)])


def get_validated_fields(entity: str) -> tuple[str, ...]:
    """Return the fields where a type mismatch marks the record as corrupt."""
    return WORKS_VALIDATED_FIELDS if entity == "works" else ()


def merge_schemas(declared: DataType, inferred: DataType | None) -> DataType:
    """Recursively extend ``declared`` with the fields that appear only in ``inferred``."""
    if isinstance(inferred, MixedType):
        inferred = (
            inferred.lists if isinstance(declared, ArrayType) else inferred.objects
        )
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(merge_schemas(declared.elementType, inferred.elementType))
    if isinstance(declared, StructType) and isinstance(inferred, StructType):
        inferred_types = {field.name: field.dataType for field in inferred}
        merged_fields = [
            StructField(
                field.name,
                merge_schemas(field.dataType, inferred_types.get(field.name)),
            )
            for field in declared
        ]
        return StructType(
            merged_fields
            + [field for field in inferred if field.name not in declared.names]
        )
    return declared


def types_by_path(schema: StructType) -> dict[str, DataType]:
    """Map each field path in a schema, such as ``topics[].id``, to its data type."""

    def walk(path: str, data_type: DataType) -> Iterator[tuple[str, DataType]]:
        yield path, data_type
        if isinstance(data_type, ArrayType):
            yield from walk(f"{path}[]", data_type.elementType)
        elif isinstance(data_type, StructType):
            for field in data_type:
                yield from walk(f"{path}.{field.name}", field.dataType)

    return dict(entry for field in schema for entry in walk(field.name, field.dataType))


def kinds_by_path(schema: StructType) -> dict[str, str]:
    """Map each path from ``types_by_path`` to the kind of JSON value its data type stores."""
    return {
        path: next(
            (
                kind
                for base_type, kind in _KIND_BY_TYPE.items()
                if isinstance(data_type, base_type)
            ),
            "string",
        )
        for path, data_type in types_by_path(schema).items()
    }


def disambiguate_names(names: list[str]) -> list[str]:
    """Add suffixes to resolve case-insensitive collisions: ``id, Id`` becomes ``id, Id_2``."""
    original_names = {name.lower() for name in names}
    used_names: set[str] = set()
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names or (
            suffix > 1 and candidate.lower() in original_names
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        result.append(candidate)
    return result


def with_unique_names(data_type: DataType) -> DataType:
    """Apply ``disambiguate_names`` recursively. JSON keys are case-sensitive; SQL columns are not."""
    if isinstance(data_type, ArrayType):
        return ArrayType(with_unique_names(data_type.elementType))
    if isinstance(data_type, StructType):
        renamed_fields = zip(
            disambiguate_names(data_type.names), data_type.fields, strict=True
        )
        return StructType(
            [
                StructField(name, with_unique_names(field.dataType))
                for name, field in renamed_fields
            ]
        )
    return data_type
