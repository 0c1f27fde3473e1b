"""Schema evolution and column tagging."""

from collections.abc import Mapping, Sequence
from itertools import filterfalse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cellwatch.operators.json_shapes import (
    INFERRED_FROM,
    derive_inferred_columns,
    is_inferred,
    retyped,
    get_inferred_schema,
    widen_types,
    with_inferred_fields,
)

# (narrow, wide) type pairs for which Spark can read existing Parquet files as the wider type.
_TYPE_PROMOTIONS = {("int", "bigint"), ("int", "double"), ("float", "double")}


class SchemaConflictError(ValueError):
    """Raised when an incoming column type is incompatible with the existing type."""


def quoted(name: str) -> str:
    """Quote a source column name as an identifier, handling any dots or backticks in it."""
    return "`" + name.replace("`", "``") + "`"


def merge_schemas(known: StructType, incoming: StructType) -> StructType:
    """Merge schemas case-insensitively, widening existing columns as needed and appending new ones.

    Columns inferred from JSON come last. They never conflict, since they can widen to string.
    """
    fields = {field.name.lower(): field for field in filterfalse(is_inferred, known)}
    for new in filterfalse(is_inferred, incoming):
        old = fields.get(new.name.lower(), new)
        old_type = old.dataType.simpleString()
        new_type = new.dataType.simpleString()
        is_widening = (old_type, new_type) in _TYPE_PROMOTIONS
        if not (
            is_widening
            or old_type == new_type
            or (new_type, old_type) in _TYPE_PROMOTIONS
        ):
            raise SchemaConflictError(
                f"column {old.name} is {old_type} but arrives as {new_type}"
            )
        fields[new.name.lower()] = StructField(
            old.name,
            new.dataType if is_widening else old.dataType,
            True,
            old.metadata | new.metadata,
        )
    base_schema = StructType(list(fields.values())).toNullable()
    return with_inferred_fields(
        base_schema,
        widen_types(get_inferred_schema(known), get_inferred_schema(incoming)),
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` to exactly ``schema``, filling missing columns with nulls."""
    if INFERRED_FROM in df.columns:
        reusable_cols = {c.name for c in df.schema if is_inferred(c)} - {
            *retyped(df.schema, schema)
        }
        df = derive_inferred_columns(
            df, schema, {c.name for c in schema if is_inferred(c)} - reusable_cols
        )
    existing_cols = {name.lower() for name in df.columns}
    missing_fields = [
        field for field in schema if field.name.lower() not in existing_cols
    ]
    if missing_fields:
        df = df.withColumns(
            {c.name: F.lit(None).cast(c.dataType) for c in missing_fields}
        )
    return df.to(schema)


def tag_columns(df: DataFrame, tags: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Add tags to column metadata, which is persisted with the schema in every file written."""
    schema = df.schema
    for name, column_tags in tags.items():
        df = df.withMetadata(name, schema[name].metadata | dict(column_tags))
    return df


def get_column_tags(schema: StructType) -> dict[str, dict[str, str]]:
    """Return tags by column name, omitting untagged columns."""
    return {field.name: field.metadata for field in schema if field.metadata}


def null_safe_key(columns: Sequence[str]) -> Column:
    """Combine columns into a struct grouping or join key in which nulls compare equal."""
    return F.struct(*map(quoted, columns))
