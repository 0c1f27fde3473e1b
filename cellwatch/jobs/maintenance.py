"""Parquet table maintenance: upserts, value remapping, deduplicated appends and compaction."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.operators import merge
from cellwatch.operators.schemas import conform_to_schema, merge_schemas, null_safe_key
from cellwatch.runtime.scratch import materialize
from cellwatch.runtime.session import run_concurrently
from cellwatch.sources.table import (
    FilesByPartition,
    WriteTransform,
    Table,
    apply_write_transform,
)


def upsert(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
    keys_fix_partition: bool = False,
    finish: WriteTransform | None = None,
) -> DataFrame | None:
    """Upsert ``source``, which must have one row per key, creating the table if needed.

    With ``version``, source rows that are no newer than the target row are ignored. Inserts go to
    new files, and only files containing updated rows are rewritten. Locating them scans the key
    columns of the whole table, unless ``keys_fix_partition`` declares that the key determines the
    partition. The ``finish`` transform is applied to source rows on write, and they are shuffled
    for the write only if they are not already grouped by partition.

    Returns each changed key with its ``action`` and ``previous`` partition (None for a new table).
    """
    table.recover()
    if not table.exists():
        table.replace(source, finish=finish, grouped=table.layout.is_grouped(source))
        return None

    layout, source = table.layout, materialize(source)
    target_df = table.read(layout.count_rows(source) if keys_fix_partition else None)
    schema = merge_schemas(
        target_df.schema, apply_write_transform(source, finish).schema
    )
    with_file_df = _with_file_name(conform_to_schema(target_df, schema))
    bloom_size = merge.compute_bloom_filter_size(source.count())
    matches_df = materialize(
        merge.match_keys(
            with_file_df, source, keys, layout.partition(), version, bloom_size
        )
    )
    no_stale_rows = matches_df.filter("NOT replaced").isEmpty()
    changes_df = (
        source
        if no_stale_rows
        else merge.get_effective_changes(source, matches_df, keys)
    )
    conformed_df = conform_to_schema(apply_write_transform(changes_df, finish), schema)

    replaced_df = matches_df.filter("replaced").select("previous", "_file")
    incoming_counts, (files, removed_count), is_grouped = run_concurrently(
        table.spark,
        partial(layout.count_rows, conformed_df),
        partial(_collect_files_and_row_count, replaced_df),
        partial(layout.is_grouped, changes_df),
    )
    if incoming_counts:
        unchanged_df = merge.get_unchanged_rows(
            conform_to_schema(table.read_files(files), schema), matches_df, keys
        )
        row_delta = sum(incoming_counts.values()) - removed_count
        table.exchange(
            dict.fromkeys(incoming_counts, ()) | files,
            changes_df,
            row_delta,
            unchanged_df,
            finish,
            is_grouped,
        )
    return merge.get_merge_actions(conformed_df, matches_df, keys)


def replace_rows_by_key(
    table: Table, keys: DataFrame, source_df: DataFrame, **bookmarks: Any
) -> None:
    """Replace all rows matching ``keys`` with ``source_df``, creating the table if needed.

    If the keys include the partition column, only the matching partitions are read.
    """
    table.recover()
    if not table.exists():
        table.replace(source_df, **bookmarks)
        return
    layout = table.layout
    target_df = table.read(
        layout.count_rows(keys) if layout.partition_by in keys.columns else None
    )
    files, removed_count = _collect_files_and_row_count(
        _locate_rows_by_key(table, _with_file_name(target_df), keys)
    )
    incoming_counts = layout.count_rows(source_df)
    merged_df = (
        table.read_files(files)
        .join(keys, keys.columns, "left_anti")
        .unionByName(source_df)
    )
    if affected_files := dict.fromkeys(incoming_counts, ()) | files:
        table.exchange(
            affected_files,
            merged_df,
            sum(incoming_counts.values()) - removed_count,
            **bookmarks,
        )


def delete_and_remap(
    table: Table,
    columns: Sequence[str],
    mapping_df: DataFrame,
    delete_keys_df: DataFrame | None = None,
) -> tuple[int, int]:
    """Delete rows matching ``delete_keys_df`` and remap values in ``columns`` in a single write.

    ``mapping_df`` maps each unique ``old`` value to its ``new`` value; any other columns are
    additional join keys. Only affected files are rewritten. Returns the deleted and updated
    row counts.
    """
    table.recover()
    if not table.exists():
        return 0, 0
    with_file_df = _with_file_name(table.read())
    extra_keys = mapping_df.drop("old", "new").columns
    mappings_by_column = {
        name: mapping_df.withColumnRenamed("old", name) for name in columns
    }
    key_dfs = [df.drop("new") for df in mappings_by_column.values()] + [
        delete_keys_df
    ] * (delete_keys_df is not None)
    files, _ = _collect_files_and_row_count(
        reduce(
            DataFrame.union,
            [_locate_rows_by_key(table, with_file_df, df) for df in key_dfs],
        )
    )
    if not files:
        return 0, 0

    # Join only the rows that pass the Bloom filter. All others are copied unchanged.
    unchanged_df = table.read_files(files).withColumn("_changed", F.lit(False))
    deleted_count = 0
    result_df = unchanged_df.limit(0)
    if delete_keys_df is not None:
        candidates_df, unchanged_df = merge.split_by_bloom_filter(
            unchanged_df, delete_keys_df, delete_keys_df.columns
        )
        deleted_count = candidates_df.join(
            delete_keys_df, delete_keys_df.columns, "left_semi"
        ).count()
        result_df = candidates_df.join(
            delete_keys_df, delete_keys_df.columns, "left_anti"
        )
    for name, lookup_df in mappings_by_column.items():
        candidates_df, unchanged_df = merge.split_by_bloom_filter(
            unchanged_df, lookup_df, join_keys := [*extra_keys, name]
        )
        updates = {
            name: F.coalesce("_new", name),
            "_changed": F.expr("_changed OR _new IS NOT NULL"),
        }
        result_df = result_df.unionByName(candidates_df).join(
            lookup_df.withColumnRenamed("new", "_new"), join_keys, "left"
        )
        result_df = result_df.withColumns(updates).drop("_new")
    result_df = materialize(result_df)
    updated_count = result_df.filter("_changed").count()
    table.exchange(
        files, result_df.drop("_changed"), -deleted_count, unchanged_df.drop("_changed")
    )
    return deleted_count, updated_count


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("_file", F.substring_index(F.input_file_name(), "/", -1))


def _locate_rows_by_key(
    table: Table, with_file_df: DataFrame, keys: DataFrame
) -> DataFrame:
    return merge.filter_by_keys(with_file_df, keys).select(
        table.layout.partition(), "_file"
    )


def _collect_files_and_row_count(places: DataFrame) -> tuple[FilesByPartition, int]:
    """Collect (partition, file name) rows into distinct files by partition and a row count."""
    grouped_by_file = places.toDF("partition", "file").groupBy(
        F.col("partition").cast("string"), "file"
    )
    files, row_count = defaultdict(list), 0
    for partition, name, count in grouped_by_file.count().collect():
        files[partition].append(name)
        row_count += count
    return dict(files), row_count


def append_unseen(
    table: Table,
    source_df: DataFrame,
    ignore_columns: Collection[str] = (),
    watermark_column: str | None = None,
) -> int:
    """Append the rows of a deduplicated ``source_df`` not yet in the table and return their count.

    The comparison is null-safe and uses all columns except ``ignore_columns``. ``watermark_column``
    is a compared column that increases with each load, which allows older files to be skipped.
    If there are no new rows, nothing is written and a missing table is not created.
    """
    table.recover()
    source_df = materialize(source_df)
    if table.exists():
        schema = merge_schemas(table.schema(), source_df.schema)
        target_df = conform_to_schema(table.read(), schema)
        source_df = conform_to_schema(source_df, schema)
        if watermark_column:
            low_watermark = source_df.select(
                F.min(watermark_column).cast("string")
            ).first()[0]
            is_recent = F.col(watermark_column) >= F.lit(low_watermark).cast(
                schema[watermark_column].dataType
            )
            target_df = target_df.filter(is_recent | F.isnull(watermark_column))
        join_key = null_safe_key(
            [name for name in schema.names if name not in ignore_columns]
        ).alias("_row")
        new_rows_df = source_df.select("*", join_key).join(
            target_df.select(join_key), "_row", "left_anti"
        )
        source_df = materialize(new_rows_df.drop("_row"))
    appended_count = source_df.count()
    if appended_count:
        table.append(source_df)
    return appended_count


def compact(table: Table, partitions: Collection[str] | None = None) -> None:
    """Compact the table, or the given partitions, into fewer files according to its layout.

    The data is unchanged.
    """
    table.recover()
    table.replace(table.read(partitions), partitions)
