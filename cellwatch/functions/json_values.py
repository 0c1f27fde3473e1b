"""Extract typed values from JSON objects with untrusted keys and value types.

Objects are represented as ``map<string, variant>``. Unlike a fixed struct, this distinguishes a
missing key from a null and ``5`` from ``"5"``, and a type mismatch affects only that field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

# JSON value kinds, identified by the first four letters of Spark's variant type names.
NULL = ("VOID",)
TEXT = ("STRI",)
BOOLEAN = ("BOOL",)
INTEGER = ("BIGI",)
NUMBER = ("BIGI", "DECI", "DOUB")
ARRAY = ("ARRA",)
OBJECT = ("OBJE",)

_JSON_KINDS_BY_SPARK_TYPE = (
    (IntegralType, INTEGER),
    (NumericType, NUMBER),
    (BooleanType, BOOLEAN),
    (ArrayType, ARRAY),
    ((StructType, MapType), OBJECT),
)


def get_field(record: Column, key: str) -> Column:
    """Look up a value by exact key. SQL null means a missing key; a JSON null is a value."""
    return F.try_element_at(record, F.lit(key))


def get_json_kind(value: Column) -> Column:
    """Return the value's JSON kind (see the module constants), or null if it is missing."""
    return F.substring(F.schema_of_variant(value), 1, 4)


def is_non_null(value: Column) -> Column:
    """Return true unless the value is missing or a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def try_cast(value: Column, data_type: DataType) -> Column:
    """Cast to ``data_type`` if the JSON kind matches, else null. Timestamps parse from strings."""
    expected_kinds = next(
        (
            kinds
            for base, kinds in _JSON_KINDS_BY_SPARK_TYPE
            if isinstance(data_type, base)
        ),
        TEXT,
    )
    return F.when(get_json_kind(value).isin(*expected_kinds), value.try_cast(data_type))


def as_text(value: Column) -> Column:
    """Return a decoded JSON string, or null for any other kind."""
    return try_cast(value, StringType())


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other kind."""
    return try_cast(value, DoubleType())
