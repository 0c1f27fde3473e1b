"""Schema inference for JSON objects, with type widening to handle schema drift.

The raw JSON is stored in one string column whose metadata holds the JSON schema: a Spark type that
preserves the original keys and uses ``void`` where no value has been seen yet. The inferred columns
are derived from that schema alone, so they do not depend on ingestion order or batching. When a
column's type changes, existing rows are re-parsed from their raw JSON.
"""

import json
import re
from collections.abc import Collection, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cellwatch.functions import json_values as J

INFERRED_FROM = "inferred_from"

_SHAPE, _KEY = "json_shape", "json_key"
_QUOTED_OR_OBJECT_PATTERN = re.compile(r"(`(?:[^`]|``)*`)|OBJECT<")
_NUMERIC_TYPES = {LongType(), DoubleType()}


def parse_variant_schema(variant_schema: str) -> StructType:
    """Parse the output of ``schema_of_variant_agg`` into a normalized struct type."""
    ddl = _QUOTED_OR_OBJECT_PATTERN.sub(
        lambda match: match[1] or "STRUCT<", variant_schema
    )
    return widen_types(StructType(), _normalize_inferred_type(DataType.fromDDL(ddl)))


def _normalize_inferred_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = sorted(data_type, key=lambda field: field.name)
        return StructType(
            [StructField(f.name, _normalize_inferred_type(f.dataType)) for f in fields]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_normalize_inferred_type(data_type.elementType))
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return StringType() if isinstance(data_type, VariantType) else data_type


def widen_types(left: DataType, right: DataType) -> DataType:
    """Return the narrowest common type, falling back to string for incompatible types."""
    if isinstance(left, StructType) and isinstance(right, StructType):
        field_types = {}
        for field in (*left, *right):
            field_types[field.name] = widen_types(
                field_types.get(field.name, NullType()), field.dataType
            )
        return StructType(
            [StructField(key, field_types[key]) for key in sorted(field_types)]
        )
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(widen_types(left.elementType, right.elementType))
    non_null_types = {left, right} - {NullType()}
    if len(non_null_types) < 2:
        return next(iter(non_null_types), NullType())
    return DoubleType() if non_null_types == _NUMERIC_TYPES else StringType()


def get_inferred_schema(schema: StructType) -> StructType:
    """Return the JSON schema stored in the column metadata, or an empty struct if there is none."""
    serialized_schemas = [
        column.metadata[_SHAPE] for column in schema if _SHAPE in column.metadata
    ]
    return (
        StructType.fromJson(json.loads(serialized_schemas[0]))
        if serialized_schemas
        else StructType()
    )


def is_inferred(column: StructField) -> bool:
    return _KEY in column.metadata


def with_inferred_fields(
    base_schema: StructType, json_schema: StructType
) -> StructType:
    """Append one field per JSON key to ``base_schema``, which must include ``inferred_from``."""
    if not json_schema:
        return base_schema
    raw_json_field = StructField(
        INFERRED_FROM, StringType(), metadata={_SHAPE: json_schema.json()}
    )
    names = _make_unique_column_names(
        json_schema.names, taken=[*base_schema.names, "_metadata"]
    )
    inferred_fields = [
        StructField(name, _to_storage_type(field.dataType), metadata={_KEY: field.name})
        for name, field in zip(names, json_schema)
    ]
    return StructType(
        [raw_json_field if c.name == INFERRED_FROM else c for c in base_schema]
        + inferred_fields
    )


def _make_unique_column_names(
    keys: Sequence[str], taken: Iterable[str] = ()
) -> list[str]:
    """Append underscores to the keys until each is non-empty and case-insensitively unique."""
    used_names = {"", *map(str.lower, taken)}
    names_by_key = {}
    for key in sorted(keys, key=lambda key: (key != key.lower(), -len(key), key)):
        names_by_key[key] = key
        while names_by_key[key].lower() in used_names:
            names_by_key[key] += "_"
        used_names.add(names_by_key[key].lower())
    return [names_by_key[key] for key in keys]


def _to_storage_type(data_type: DataType, renamed: bool = True) -> DataType:
    """Replace ``void`` and empty structs with string, since Parquet cannot store either."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storage_type(data_type.elementType, renamed))
    if data_type in (NullType(), StructType()):
        return StringType()
    if not isinstance(data_type, StructType):
        return data_type
    names = _make_unique_column_names(data_type.names) if renamed else data_type.names
    types = [_to_storage_type(field.dataType, renamed) for field in data_type]
    return StructType(list(map(StructField, names, types)))


def retyped(old_schema: StructType, new_schema: StructType) -> list[str]:
    """Return the inferred columns whose name, JSON key or type has changed since ``old_schema``."""
    old_columns = [column for column in old_schema if is_inferred(column)]
    old_keys = {c.metadata[_KEY] for c in old_columns}
    old_names = {c.name.lower() for c in old_columns}
    old_definitions = {(c.name, c.metadata[_KEY], c.dataType) for c in old_columns}
    return [
        column.name
        for column in filter(is_inferred, new_schema)
        if (column.metadata[_KEY] in old_keys or column.name.lower() in old_names)
        and (column.name, column.metadata[_KEY], column.dataType) not in old_definitions
    ]


def derive_inferred_columns(
    df: DataFrame, schema: StructType, column_names: Collection[str]
) -> DataFrame:
    """Add or replace the named inferred columns of ``schema`` by parsing ``inferred_from``."""
    if not (columns := [column for column in schema if column.name in column_names]):
        return df
    fields_by_key = {field.name: field for field in get_inferred_schema(schema)}
    source_type = _to_storage_type(
        StructType([fields_by_key[c.metadata[_KEY]] for c in columns]), renamed=False
    )
    # The first cast resolves fields by JSON key, and the second renames them by position.
    parsed = F.parse_json(INFERRED_FROM).cast(source_type).cast(StructType(columns))
    [temp_col] = _make_unique_column_names(
        ["_typed"], taken=[*df.columns, *schema.names]
    )
    column_exprs = {c.name: F.col(temp_col).getField(c.name) for c in columns}
    return df.withColumn(temp_col, parsed).withColumns(column_exprs).drop(temp_col)


def select_with_schema(table_df: DataFrame, target_schema: StructType) -> DataFrame:
    """Project the table onto ``target_schema``, for readers that need a stable schema.

    If an inferred column is missing or has a different type, it is extracted from the raw JSON.
    Values that do not match the target type become null.
    """
    usable_names = {c.name for c in table_df.schema if not is_inferred(c)}
    usable_names |= {
        c.name
        for c in target_schema
        if (c.name, c.dataType.simpleString()) in table_df.dtypes
    }
    record = F.parse_json(INFERRED_FROM).cast("map<string, variant>")
    drifted_columns = [
        column for column in target_schema if column.name not in usable_names
    ]
    column_exprs = {
        c.name: J.try_cast(J.get_field(record, c.name), c.dataType)
        for c in drifted_columns
    }
    return table_df.withColumns(column_exprs).select(target_schema.names)


def describe_fields(table_df: DataFrame, file_col: str) -> DataFrame:
    """Return one row of statistics per inferred field, including nested fields.

    ``field`` is a JSON Pointer with ``*`` for array elements. The other columns are ``data_type``,
    ``value_count`` (non-null values), ``files`` (the distinct count of ``file_col`` over those
    values) and ``number_total`` (the sum, for numeric fields).
    """
    field_types = {
        field.name: field.dataType for field in get_inferred_schema(table_df.schema)
    }
    stats_exprs = [
        stats_expr
        for column in filter(is_inferred, table_df.schema)
        for stats_expr in _iter_field_stats(
            _json_pointer_segment(column.metadata[_KEY]),
            field_types[column.metadata[_KEY]],
            F.array(F.col("row").getField(column.name)),
        )
    ]
    stats_ddl = (
        "field: string, data_type: string, seen: boolean, filled: int, total: double"
    )
    field_stats = F.inline(F.array(*stats_exprs).cast(f"array<struct<{stats_ddl}>>"))
    return (
        table_df.select(F.struct("*").alias("row"))
        .select(F.col("row")[file_col].alias("file"), field_stats)
        .filter("seen")
        .groupBy("field", "data_type")
        .agg(
            F.sum("filled").alias("value_count"),
            F.count_distinct(F.when(F.col("filled") > 0, F.col("file"))).alias("files"),
            F.sum("total").alias("number_total"),
        )
    )


def _json_pointer_segment(key: str) -> str:
    return "/" + key.replace("~", "~0").replace("/", "~1")


def _iter_field_stats(
    pointer: str, data_type: DataType, values: Column
) -> Iterator[Column]:
    """Yield per-row statistics for a field and each of its nested fields.

    ``values`` is an array of the field's values in the row.
    """
    non_null_values = F.array_compact(values)
    total = F.lit(None).cast("double")
    if data_type in _NUMERIC_TYPES:
        total = F.aggregate(non_null_values, F.lit(0.0), lambda acc, x: acc + x)
    type_name = {"void": "string", "long": "bigint"}.get(
        data_type.typeName(), data_type.typeName()
    )
    yield F.struct(
        F.lit(pointer),
        F.lit(type_name),
        F.size(values) > 0,
        F.size(non_null_values),
        total,
    )
    if isinstance(data_type, ArrayType):
        yield from _iter_field_stats(
            f"{pointer}/*", data_type.elementType, F.flatten(non_null_values)
        )
    elif isinstance(data_type, StructType):
        for name, field in zip(_make_unique_column_names(data_type.names), data_type):
            yield from _iter_field_stats(
                pointer + _json_pointer_segment(field.name),
                field.dataType,
                non_null_values[name],
            )
