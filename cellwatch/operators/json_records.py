"""Parsing JSON strings into records, and inferring a table's columns from those records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import json_values as J

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A column gets the first of these types that fits all its values, falling back to string.
_JSON_KINDS_BY_TYPE_NAME = {
    "bigint": J.INTEGER,
    "double": J.NUMBER,
    "boolean": J.BOOLEAN,
    "array": J.ARRAY,
    "struct": J.OBJECT,
}


def with_records(
    df: DataFrame, json_text: Column, allow_array: bool = True
) -> DataFrame:
    """Parse a single JSON object, or an array of objects if ``allow_array``, into ``records``.

    Any other input yields null, including truncated JSON and trailing non-whitespace content.
    If an object has duplicate keys, the last value is kept.
    """
    is_object = json_text.rlike(r"^[ \t\r\n]*\{")
    array_json = F.when(is_object, F.concat(F.lit("["), json_text, F.lit("]")))
    if allow_array:
        array_json = array_json.otherwise(json_text)
    # The parser ignores anything after the first value, so append a sentinel that it can only reach
    # by consuming the whole input. The sentinel is the input's hash, so the input cannot forge it.
    sentinel = F.xxhash64(json_text)
    wrapped_json = F.concat(
        F.lit("["),
        array_json,
        F.lit(',[{"seal":'),
        sentinel.cast("string"),
        F.lit("}]]"),
    )
    parsed = F.from_json(
        wrapped_json, "array<array<map<string, variant>>>", _STRICT_JSON_OPTIONS
    )

    records = F.get("_parsed", 0)
    sentinel_record = F.get(F.get("_parsed", 1), 0)
    is_fully_parsed = J.get_field(sentinel_record, "seal").try_cast("long") == sentinel
    is_single_value = (F.size(records) == 1) | ~is_object
    is_valid = (
        is_fully_parsed
        & is_single_value
        & F.forall(records, lambda record: record.isNotNull())
    )
    return (
        df.withColumn("_parsed", _evaluate_once(parsed))
        .withColumn(
            "records",
            _evaluate_once(F.when(is_valid, F.transform(records, _deduplicate_keys))),
        )
        .drop("_parsed")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not re-evaluate it."""
    return F.explode(F.array(expr))


def _deduplicate_keys(record: Column) -> Column:
    keys = F.map_keys(record)
    distinct_keys = F.array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        position_from_end = F.array_position(F.reverse(keys), key).cast("int")
        return F.element_at(F.map_values(record), -position_from_end)

    deduplicated = F.map_from_arrays(
        distinct_keys, F.transform(distinct_keys, get_last_value)
    )
    return F.when(F.size(distinct_keys) == F.size(keys), record).otherwise(deduplicated)


def profile_columns(records_df: DataFrame, record: str, seen_at_col: str) -> DataFrame:
    """Profile each top-level key: its type, occurrence and null counts, and when it was first seen.

    ``kinds`` lists the JSON kinds that ``data_type`` was inferred from, so profiles can be merged.
    """
    entries_df = records_df.select(
        F.explode(record).alias("column_name", "value"), seen_at_col
    )
    kind_stats_df = entries_df.groupBy(
        "column_name", J.get_json_kind(F.col("value")).alias("kind")
    ).agg(F.count("*").alias("objects"), F.min(seen_at_col).alias("first_seen"))
    is_null = F.col("kind").isin(*J.NULL)
    return merge_profiles(
        kind_stats_df.withColumns(
            {
                "kinds": F.when(~is_null, F.array("kind")),
                "null_values": F.when(is_null, F.col("objects")).otherwise(0),
            }
        )
    )


def merge_profiles(profiles_df: DataFrame) -> DataFrame:
    """Merge the column profiles of multiple loads into one row per column."""
    merged_df = profiles_df.groupBy("column_name").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias(
            "kinds"
        ),
        F.sum("objects").alias("objects"),
        F.sum("null_values").alias("null_values"),
        F.min("first_seen").alias("first_seen"),
    )
    candidate_types = [
        F.when(F.size(F.array_except("kinds", F.lit(list(kinds)))) == 0, type_name)
        for type_name, kinds in _JSON_KINDS_BY_TYPE_NAME.items()
    ]
    data_type = F.coalesce(
        F.when(F.size("kinds") > 0, F.coalesce(*candidate_types)), F.lit("string")
    )
    return merged_df.select(
        "column_name",
        data_type.alias("data_type"),
        "objects",
        "null_values",
        "first_seen",
        "kinds",
    )
