"""Profile the value types at each JSON field path and infer a schema that covers them all.

Records are parsed as variants and flattened level by level in the JVM. Only counts per path and
type are shuffled, so the cost scales with the number of records regardless of how many distinct
keys they have.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from shelfmark.errors import TooManyFieldsError
from shelfmark.operators.staging import stage, stage_with_count
from shelfmark.session import temporary_setting
from shelfmark.sources.records import END_MARKER, HUGE_INTEGER
from shelfmark.sources.schemas import MixedType, UnknownType
from shelfmark.sources.tables import union_all

# Practical limit on a table's column count. Inference raises rather than collecting more paths.
MAX_PATHS = 20_000

_LEVELS_PER_PASS = 6
# Matches an unquoted NaN or Infinity, which variants reject, and captures the preceding text.
_NON_FINITE = r'\G((?:[^"NI]++|"(?:[^"\\]++|\\.)*+")*+)(?:NaN|Infinity)'
_SCALAR_TYPES = {
    frozenset({"boolean"}): BooleanType(),
    frozenset({"bigint"}): LongType(),
    frozenset({"bigint", "huge"}): DecimalType(38),
    frozenset({"bigint", "huge", "double"}): DoubleType(),
}

# The keys in a field path; None represents any array element.
PathSegments = tuple[str | None, ...]


def format_field_path(segments: Column | str = "steps") -> Column:
    """Format path segments as a string such as ``topics[].id``."""
    parts = F.transform(
        segments, lambda key: F.coalesce(F.concat(F.lit("."), key), F.lit("[]"))
    )
    return F.substr(F.array_join(parts, ""), F.lit(2))


def count_values(records: DataFrame) -> DataFrame:
    """Count the JSON values in ``line`` by ``entity``, path (``steps``) and type (``kind``).

    ``kind`` is struct, array, string, boolean, bigint, huge (an integer wider than bigint) or
    double, and is null for an explicit null. Lines that are not JSON objects are ignored.
    """
    count_dfs = []
    with _allow_duplicate_keys(records):
        for counts in _iter_level_counts(
            _explode_top_level_fields(_parse_as_variant(records)), ()
        ):
            counts, pending_count = stage_with_count(counts, F.col("is_folded"))
            count_dfs.append(counts.filter(~F.col("is_folded")).drop("is_folded"))
            if not pending_count:
                break
    return union_all(count_dfs)


def infer_schema(lines: DataFrame, map_paths: Collection[str] = ()) -> StructType:
    """Infer a schema covering all records in one full scan; see ``infer_schemas``."""
    return infer_schemas(lines.withColumn("entity", F.lit("")), map_paths)[""]


def infer_schemas(
    records: DataFrame, map_paths: Collection[str] = ()
) -> dict[str, StructType]:
    """Infer a schema per ``entity`` from every ``line``; unknown entities get an empty schema.

    A mix of integers and floats widens to double, and any other mix to string. ``map_paths`` lists
    the objects with dynamic keys, such as an inverted index. These objects, and any that are always
    empty, become maps with JSON string values.
    """
    types_by_entity: dict[str, dict[PathSegments, set[str]]] = defaultdict(
        lambda: defaultdict(set)
    )
    with _allow_duplicate_keys(records):
        fields = _deduplicate_by_shape(
            _explode_top_level_fields(_parse_as_variant(records)), map_paths
        )
        for counts in _iter_level_counts(fields, map_paths):
            rows = counts.coalesce(1).take(MAX_PATHS + 1)
            if len(rows) > MAX_PATHS:
                raise TooManyFieldsError(
                    f"The object '{_find_widest_object(counts)}' has too many different keys for"
                    " columns. Name it among the open objects to store it as a map."
                )
            for row in rows:
                types_by_entity[row.entity][tuple(row.steps)] |= {row.kind} - {None}
            if not any(row.is_folded for row in rows):
                break
    return defaultdict(
        StructType,
        {entity: _schema(path_types) for entity, path_types in types_by_entity.items()},
    )


def _allow_duplicate_keys(records: DataFrame) -> AbstractContextManager[None]:
    return temporary_setting(
        records.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    )


def _parse_as_variant(records: DataFrame) -> DataFrame:
    """Return ``entity`` and a variant ``envelope`` wrapping each valid JSON line as ``record``."""
    # The parser ignores trailing content, so an end marker verifies that it read the whole line.
    wrapped_json = F.concat(
        F.lit('{"record":'), "line", F.lit(f',"{END_MARKER}":true}}')
    )
    sanitized_json = F.regexp_replace(wrapped_json, _NON_FINITE, r"$1\0.5")
    parsed = F.coalesce(
        F.try_parse_json(wrapped_json), F.try_parse_json(sanitized_json)
    )
    envelopes = records.select("entity", F.explode(F.array(parsed)).alias("envelope"))
    return envelopes.filter(f"try_variant_get(envelope, '$.{END_MARKER}', 'boolean')")


def _deduplicate_by_shape(fields: DataFrame, map_paths: Collection[str]) -> DataFrame:
    """Keep one value per entity, field and schema, since the rest have the same paths and types.

    Deduplicating per field avoids the combinatorial growth of distinct whole-record schemas.
    """
    shape = F.col("shape")
    is_map = F.col("key").isin(list(map_paths)) & shape.startswith("OBJECT")
    # The schema of a mixed-type array omits its element types, so hash the content as well.
    content = F.when(shape.contains("VARIANT"), F.to_json("value"))
    return (
        fields.withColumn("shape", F.explode(F.array(F.schema_of_variant("value"))))
        .withColumn("shape", F.when(is_map, "OBJECT").otherwise(shape))
        .withColumn("shape", F.xxhash64("entity", "key", shape, content))
        .dropDuplicates(["shape"])
    )


def _explode_top_level_fields(envelopes: DataFrame) -> DataFrame:
    """Return one row per top-level field with its ``entity``, ``steps`` and variant ``value``."""
    explode_expr = (
        "explode(try_variant_get(envelope, '$.record', 'map<string, variant>'))"
    )
    return envelopes.selectExpr("entity", explode_expr).selectExpr(
        "*", "array(key) AS steps"
    )


def _iter_level_counts(
    pending: DataFrame, map_paths: Collection[str]
) -> Iterator[DataFrame]:
    """Yield counts per batch of nesting levels, deferring ``is_folded`` rows to the next pass."""
    type_name = (
        F.when(F.col("type").rlike(HUGE_INTEGER), "huge")
        .when(F.col("type").startswith("DECIMAL"), "double")
        .when(F.col("type") != "VOID", F.lower("type"))
    )
    while True:
        nodes = pending.selectExpr("entity", "steps", "string(NULL) AS type", "value")
        for _ in range(_LEVELS_PER_PASS):
            nodes = _expand_child_nodes(nodes, map_paths)
        counts = nodes.groupBy("entity", "steps", "type").count()
        is_unexpanded = F.col("type").isNull()
        yield counts.withColumns({"kind": type_name, "is_folded": is_unexpanded}).drop(
            "type"
        )
        pending = stage(nodes.filter(is_unexpanded))


def _expand_child_nodes(nodes: DataFrame, map_paths: Collection[str]) -> DataFrame:
    """Resolve the ``type`` of each unexpanded node and add a row for each child value."""
    members = F.expr("try_variant_get(value, '$', 'map<string, variant>')")
    if map_paths:
        is_map = format_field_path().isin(list(map_paths)) & members.isNotNull()
        members = F.when(is_map, F.create_map()).otherwise(members)
    # Prepend a null placeholder to the children so that position 0 represents the parent node.
    children = (
        "coalesce(map_values(members), try_variant_get(value, '$', 'array<variant>'))"
    )
    return (
        nodes.withColumn("members", members)
        .selectExpr(
            "*", f"posexplode_outer(concat(array(NULL), {children})) AS (place, child)"
        )
        .selectExpr(
            "entity",
            "if(place > 0, concat(steps, array(map_keys(members)[place - 1])), steps) AS steps",
            """CASE WHEN place > 0 THEN NULL
                WHEN place = 0 THEN if(members IS NULL, 'ARRAY', 'STRUCT')
                ELSE coalesce(type, schema_of_variant(value), 'VOID') END AS type""",
            "child AS value",
        )
    )


def _find_widest_object(counts: DataFrame) -> str:
    parent_path = format_field_path(F.slice("steps", 1, F.array_size("steps") - 1))
    return counts.groupBy(parent_path).count().orderBy(F.desc("count")).first()[0]


def _schema(path_types: dict[PathSegments, set[str]]) -> StructType:
    child_keys: dict[PathSegments, list[str]] = defaultdict(list)
    for *parent, key in path_types:
        if key is not None:
            child_keys[tuple(parent)].append(key)

    def build_struct(path: PathSegments) -> StructType:
        return StructType(
            [
                StructField(key, infer_type((*path, key)))
                for key in sorted(child_keys[path])
            ]
        )

    def infer_type(path: PathSegments) -> DataType:
        observed = path_types.get(path, set())
        if not observed:
            return UnknownType()
        if observed == {"struct"}:
            return (
                build_struct(path)
                if child_keys[path]
                else MapType(StringType(), StringType())
            )
        if observed == {"array"}:
            return ArrayType(infer_type((*path, None)))
        if observed & {"struct", "array"}:
            return MixedType(build_struct(path), ArrayType(infer_type((*path, None))))
        compatible_types = (
            dtype for accepted, dtype in _SCALAR_TYPES.items() if observed <= accepted
        )
        return next(compatible_types, StringType())

    return build_struct(())
