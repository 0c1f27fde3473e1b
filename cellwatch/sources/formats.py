"""Readers that parse a batch of newly landed files into a DataFrame.

A reader receives the batch's files as rows from Spark's ``binaryFile`` source, along with the known
schema. It infers the schema from those files only, so load cost does not grow with the number of
files already ingested, and new columns are detected in the batch that introduces them. Every output
row includes its ``source_file``.
"""

import csv
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar, Protocol
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from cellwatch.functions import json_values as J
from cellwatch.operators.json_records import with_records
from cellwatch.operators.json_shapes import (
    INFERRED_FROM,
    parse_variant_schema,
    get_inferred_schema,
    widen_types,
    with_inferred_fields,
)
from cellwatch.operators.schemas import conform_to_schema, merge_schemas
from cellwatch.runtime.scratch import materialize
from cellwatch.sources.file_sink import open_folder
from cellwatch.sources.table import BATCH_ID

LINEAGE_COLUMNS = (BATCH_ID, "ingest_date", "source_file")
UNPARSED = "unparsed"


class Reader(Protocol):
    # The ``binaryFile`` columns that the reader needs. Without ``content``, no file is opened.
    file_columns: ClassVar[tuple[str, ...]]
    # Whether to treat hidden files such as ``_SUCCESS`` or ``.draft`` as data, not writer metadata.
    takes_any_name: ClassVar[bool]

    def read(self, files: DataFrame, known_schema: StructType) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetReader:
    """Read Parquet files, merging their schemas and using the widest type for each column."""

    file_columns: ClassVar = ("path",)
    takes_any_name: ClassVar = False

    def read(self, files: DataFrame, known_schema: StructType) -> DataFrame:
        spark = files.sparkSession
        paths = escape_glob_paths(row.path for row in files.collect())
        try:
            df = spark.read.option("mergeSchema", True).parquet(*paths)
        except Exception as exc:
            if "CANNOT_MERGE_SCHEMAS" not in str(exc):
                raise
            # Spark can read an int as a bigint, but mergeSchema does not widen types.
            schemas = [
                spark.read.parquet(path).schema
                for path in _select_path_per_schema(files)
            ]
            df = spark.read.schema(reduce(merge_schemas, schemas)).parquet(*paths)
        return df.withColumn("source_file", _decoded_file_path())


def _select_path_per_schema(files: DataFrame) -> list[str]:
    @F.arrow_udf("string")
    def read_schemas(paths: pa.Array) -> pa.Array:
        locations = map(open_folder, paths.to_pylist())
        schemas = (pq.read_schema(path, filesystem=fs) for fs, path in locations)
        return pa.array(
            [str([(c.name, c.type) for c in schema]) for schema in schemas], "string"
        )

    samples = (
        files.groupBy(read_schemas("path")).agg(F.min("path").alias("path")).collect()
    )
    return escape_glob_paths(sorted(row.path for row in samples))


@dataclass(frozen=True)
class CsvReader:
    """Read UTF-8 CSV files (RFC 4180), each with its own header line.

    Columns are strings unless declared in ``types``, since type inference would turn phone numbers
    into integers. An empty field is null, and ``""`` is the empty string. Malformed records are
    preserved verbatim in ``unparsed``.
    """

    types: str = ""
    file_columns: ClassVar = ("path", "content")
    takes_any_name: ClassVar = False

    def read(self, files: DataFrame, known_schema: StructType) -> DataFrame:
        header = F.substring_index(F.col("content").cast("string"), "\n", 1)
        paths_by_header = files.groupBy(header).agg(F.collect_list("path")).collect()
        reader = files.sparkSession.read.options(
            header=True,
            multiLine=True,
            escape='"',
            # Spark reads "" as null unless nullValue is set, so use a sentinel no field will match.
            nullValue=uuid4().hex,
            columnNameOfCorruptRecord=UNPARSED,
        )
        dfs = [
            reader.csv(
                escape_glob_paths(paths), self._schema_of(header_line)
            ).withColumn("source_file", _decoded_file_path())
            for header_line, paths in sorted(paths_by_header)
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def _schema_of(self, header: str) -> StructType:
        declared_types = _parse_ddl_types(self.types)
        names = [
            *next(csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")])),
            UNPARSED,
        ]
        return StructType(
            [StructField(n, declared_types.get(n, StringType())) for n in names]
        )


@dataclass(frozen=True)
class JsonReader:
    """Read files containing one JSON object or one array of objects. Other files yield no rows.

    ``types`` declares the types of selected columns. On a type mismatch, the column is null and the
    value is saved in ``unparsed``. Every other key, regardless of its name, becomes a column with
    an inferred, possibly nested type, and its raw value is preserved in ``inferred_from``.
    """

    types: str = ""
    file_columns: ClassVar = ("path", "content")
    takes_any_name: ClassVar = False

    def read(self, files: DataFrame, known_schema: StructType) -> DataFrame:
        declared_types = _parse_ddl_types(self.types)
        records_df = with_records(files, F.col("content").cast("string")).select(
            F.explode("records").alias("_record"), F.col("path").alias("source_file")
        )
        record = F.col("_record")
        extra_fields = F.col(INFERRED_FROM)
        typed_cols = [
            J.try_cast(J.get_field(record, n), t).alias(n)
            for n, t in declared_types.items()
        ]
        parsed_keys = F.array(
            *[F.when(F.isnotnull(n), n) for n in declared_types]
        ).cast("array<string>")
        # Usually every key parses into a declared column, so filtering the map can be skipped.
        has_remaining = F.size(record) > sum(
            F.isnotnull(name).cast("int") for name in declared_types
        )

        def filter_remaining_fields(
            predicate: Callable[[Column, Column], Column],
        ) -> Column:
            fields = F.when(has_remaining, F.map_filter(record, predicate))
            return F.when(F.size(fields) > 0, F.to_variant_object(fields))

        def is_type_mismatch(key: Column, value: Column) -> Column:
            is_parsed = F.array_contains(parsed_keys, key).eqNullSafe(True)
            return key.isin(*declared_types) & J.is_non_null(value) & ~is_parsed

        parsed_df = records_df.select("*", *typed_cols).select(
            *declared_types,
            F.to_json(filter_remaining_fields(is_type_mismatch)).alias(UNPARSED),
            "source_file",
            filter_remaining_fields(lambda key, _: ~key.isin(*declared_types)).alias(
                INFERRED_FROM
            ),
        )
        # Infer the schema during materialization so the files are parsed only once.
        observation = Observation()
        observed_df = parsed_df.observe(
            observation, F.schema_of_variant_agg(extra_fields).alias("shape")
        )
        df = materialize(observed_df.withColumn(INFERRED_FROM, F.to_json(extra_fields)))
        inferred_schema = widen_types(
            get_inferred_schema(known_schema),
            parse_variant_schema(observation.get["shape"]),
        )
        # Reserve the lineage columns populated later so that JSON keys cannot collide with them.
        base_schema = (
            StructType(list(df.schema)).add("ingest_date", "date").add(BATCH_ID, "long")
        )
        return conform_to_schema(df, with_inferred_fields(base_schema, inferred_schema))


@dataclass(frozen=True)
class DocumentReader:
    """Read each non-empty file as one row using ``parse``, which must output ``source_file``."""

    parse: Callable[[DataFrame], DataFrame]
    file_columns: ClassVar = ("path", "modificationTime", "length", "content")
    takes_any_name: ClassVar = True

    def read(self, files: DataFrame, known_schema: StructType) -> DataFrame:
        documents = self.parse(
            files.withColumnRenamed("modificationTime", "modification_time")
        )
        # Rebalance to compact many small input files into a few large output files.
        return documents.hint("rebalance")


def _parse_ddl_types(ddl: str) -> dict[str, DataType]:
    return (
        {field.name: field.dataType for field in StructType.fromDDL(ddl)} if ddl else {}
    )


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths as literals."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]


def _decoded_file_path() -> Column:
    """Return the row's decoded file path. Spark percent-encodes it but leaves ``+`` unescaped."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
