"""Table storage: plain partitioned Parquet that any tool can read, plus a JSON metadata file.

The metadata holds the writing job's bookmarks and the schema, which lets reads skip schema
inference from footers and allows columns to be added. A table supports one writer at a time.

New data is written to a staging directory and swapped in by renaming. Replaced data is never
deleted here: it moves to ``replaced/``, where the deployment's retention policy applies.
"""

import json
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellwatch.operators.json_shapes import retyped
from cellwatch.operators.layout import Layout
from cellwatch.operators.schemas import conform_to_schema, merge_schemas
from cellwatch.runtime import filesystem

BATCH_ID = "batch_id"
BY_BATCH = Layout(partition_by=BATCH_ID)

# A partition value (a date or a number) as a string. None is the null partition.
Partition = str | None
# Data file names by partition. An unpartitioned table uses the single key None.
FilesByPartition = Mapping[Partition, Collection[str]]
# A row-level transform applied after repartitioning and sorting, so the wide columns it adds are
# never shuffled or sorted. It must not modify key, version or layout columns.
WriteTransform = Callable[[DataFrame], DataFrame]
# Pseudonyms are hex strings, which Zstandard compresses by half and Snappy cannot compress.
CODEC = "zstd"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
_MAX_CONCURRENT_RENAMES = 16


def in_partitions(column: str, partitions: Collection[Partition]) -> Column:
    """Return a predicate that matches rows in the given partitions and is never null."""
    matches_value = (
        F.col(column)
        .cast("string")
        .isin([value for value in partitions if value is not None])
    )
    return F.when(F.isnull(column), None in partitions).otherwise(matches_value)


def _track_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable that gives its row count after the write."""
    observation = Observation()
    return (
        rows.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def apply_write_transform(rows: DataFrame, finish: WriteTransform | None) -> DataFrame:
    """Apply the ``finish`` transform, if one is given."""
    return finish(rows) if finish else rows


@dataclass
class TableMetadata:
    """Table state persisted alongside the data files."""

    schema: dict[str, Any] | None = None
    bookmarks: dict[str, Any] = field(default_factory=dict)
    # Each change gets a revision number. These track the current revision, the last whole-table
    # change, and the last change to each partition since then.
    revision: int = 0
    rebuilt: int = 0
    changed: list[tuple[Partition, int]] = field(default_factory=list)
    # A staged write that may not be fully swapped in yet.
    pending: dict[str, Any] | None = None
    # Row count, or None if it cannot be derived from the writes so far.
    size: int | None = 0
    # Inferred columns that have a different type in older files. Cleared by a full rewrite.
    retyped: list[str] = field(default_factory=list)

    def columns(self) -> StructType:
        return StructType.fromJson(self.schema) if self.schema else StructType()

    def record_change(self, partitions: Collection[Partition] | None) -> None:
        self.revision += 1
        if partitions is None:
            self.rebuilt, self.changed = self.revision, []
        else:
            latest_revisions = dict(self.changed) | dict.fromkeys(
                partitions, self.revision
            )
            self.changed = list(latest_revisions.items())

    def changed_since(self, revision: int) -> list[Partition] | None:
        """Return the partitions changed after ``revision``, or None for the whole table."""
        if not self.rebuilt <= revision <= self.revision:
            return None
        return [
            partition
            for partition, last_revision in self.changed
            if last_revision > revision
        ]


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``, with its data files under ``path/data``."""

    spark: SparkSession
    path: str
    layout: Layout = Layout()

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def checkpoint_path(self) -> str:
        """Checkpoint of the stream writing this table. Stored batch ids are only valid with it."""
        return f"{self.path}/checkpoint"

    @property
    def _note_path(self) -> str:
        return f"{self.path}/table.json"

    def note(self) -> TableMetadata:
        text = filesystem.read_text(self.spark, self._note_path)
        return (
            TableMetadata(**{"size": None} | json.loads(text))
            if text
            else TableMetadata()
        )

    def schema(self) -> StructType:
        """Return the stored schema, which is empty if the table has never been written."""
        return self.note().columns()

    def exists(self) -> bool:
        return self.note().schema is not None

    def bookmark(self, name: str, default: Any = None) -> Any:
        return self.note().bookmarks.get(name, default)

    def set_bookmarks(self, **bookmarks: Any) -> None:
        metadata = self._open_for_writing()
        metadata.bookmarks.update(bookmarks)
        self._save(metadata)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing files in the others.

        Columns added later are null in older rows. While a swap is pending, only reads that
        include an affected partition raise an error.
        """
        metadata = self.note()
        requested_dirs = self._folder_names(partitions)
        pending_dirs = (
            self._folder_names(metadata.pending["partitions"])
            if metadata.pending
            else []
        )
        if pending_dirs and (
            "" in (*requested_dirs, *pending_dirs)
            or set(requested_dirs) & set(pending_dirs)
        ):
            raise RuntimeError(
                f"{self.path} is half replaced; its writer has yet to finish"
            )
        paths = [self.data_path + subdir for subdir in requested_dirs]
        return self._scan(
            metadata, [path for path in paths if filesystem.exists(self.spark, path)]
        )

    def read_files(self, files: FilesByPartition) -> DataFrame:
        """Read only the given data files. Intended for use by the table's writer."""
        files_by_dir = self._by_folder(files).items()
        paths = [
            f"{self.data_path}{subdir}/{name}"
            for subdir, names in files_by_dir
            for name in names
        ]
        return self._scan(self.note(), paths)

    def _scan(self, metadata: TableMetadata, paths: list[str]) -> DataFrame:
        if not (schema := metadata.columns()):
            raise FileNotFoundError(f"no table has been written to {self.path}")
        if not paths:
            return conform_to_schema(self.spark.range(0).select(), schema)
        read_schema = StructType(
            [column for column in schema if column.name not in metadata.retyped]
        )
        reader = self.spark.read.schema(read_schema).option("basePath", self.data_path)
        return conform_to_schema(reader.parquet(*paths), schema)

    def read_batches(self, first_id: int, last_id: int) -> DataFrame:
        """Read the batches stored by ``write_batch`` from ``first_id`` to ``last_id`` inclusive."""
        return self.read([str(batch_id) for batch_id in range(first_id, last_id + 1)])

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``template_df``'s schema if missing."""
        return self.read() if self.exists() else template_df.limit(0)

    def count(self) -> int:
        """Return the row count, or 0 if the table has never been written."""
        row_count = self.note().size
        return self.read().count() if row_count is None else row_count

    def append(self, rows: DataFrame) -> None:
        """Append rows, adding any new columns to the table schema."""
        metadata = self._open_for_writing()
        if not metadata.schema:
            self.replace(rows)
            return
        schema = merge_schemas(metadata.columns(), rows.schema)
        # Commit the metadata first, so it is valid whether or not the data write succeeds.
        metadata.size = None
        metadata.record_change(None)
        self._commit(metadata, schema, {})
        self._write(rows, self.data_path, schema)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition, so a replay overwrites it idempotently."""
        metadata = self._open_for_writing()
        schema = merge_schemas(
            metadata.columns(), StructType(list(rows.schema)).add(BATCH_ID, "long")
        )
        subdir = f"/{BATCH_ID}={batch_id}"
        prior_count = (
            None
            if filesystem.exists(self.spark, self.data_path + subdir)
            else metadata.size
        )

        def write_staged(staging_path: str) -> int | None:
            observed_df, get_row_count = _track_row_count(
                conform_to_schema(rows, schema).drop(BATCH_ID)
            )
            observed_df.write.option("compression", CODEC).parquet(
                staging_path + subdir
            )
            return None if prior_count is None else prior_count + get_row_count()

        self._stage_and_swap(
            metadata, write_staged, schema, [str(batch_id)], {BATCH_ID: batch_id}
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
        finish: WriteTransform | None = None,
        grouped: bool = False,
        **bookmarks: Any,
    ) -> None:
        """Overwrite the given partitions with ``rows``, which may be read from this table.

        A listed partition that receives no rows is dropped. If ``partitions`` is None, all data and
        the schema are replaced. Data and bookmarks are committed atomically. Set ``grouped`` to
        skip the shuffle when the rows are already grouped by partition.
        """
        metadata = self._open_for_writing()
        schema = apply_write_transform(rows, finish).schema
        if partitions is not None:
            partitions, schema = list(partitions), merge_schemas(
                metadata.columns(), schema
            )

        def write_staged(staging_path: str) -> int | None:
            row_count = self._write(rows, staging_path, schema, finish, grouped)
            return row_count if partitions is None else None

        self._stage_and_swap(metadata, write_staged, schema, partitions, bookmarks)

    def exchange(
        self,
        files: FilesByPartition,
        rows: DataFrame,
        row_count_delta: int,
        kept: DataFrame | None = None,
        finish: WriteTransform | None = None,
        grouped: bool = False,
        **bookmarks: Any,
    ) -> None:
        """Atomically replace the given data files with ``rows``, leaving other files untouched.

        ``row_count_delta`` is the net change in row count. ``kept`` holds the rows to retain from
        the replaced files. They are already grouped by partition, so they are copied without a
        shuffle unless the table is clustered; the same applies to ``rows`` if ``grouped`` is set.
        Every partition that receives rows must be a key in ``files``, even if it lists no files.
        """
        metadata = self._open_for_writing()
        schema = merge_schemas(
            metadata.columns(), apply_write_transform(rows, finish).schema
        )
        kept = (
            conform_to_schema(kept, schema)
            if kept is not None and any(files.values())
            else None
        )
        if kept is not None and self.layout.cluster_by:
            rows, kept, finish = (
                kept.union(
                    conform_to_schema(apply_write_transform(rows, finish), schema)
                ),
                None,
                None,
            )
        # Directories that retain some files are swapped file by file; the rest are swapped whole.
        files_to_remove = {
            subdir: sorted(names)
            for subdir, names in self._by_folder(files).items()
            if set(self._data_files(self.data_path + subdir)) - set(names)
        }

        def write_staged(staging_path: str) -> int | None:
            self._write(rows, staging_path, schema, finish, grouped)
            if kept is not None:
                self._add_files(kept, staging_path)
            return None if metadata.size is None else metadata.size + row_count_delta

        partitions = list(files) if self.layout.partition_by else None
        self._stage_and_swap(
            metadata, write_staged, schema, partitions, bookmarks, files_to_remove
        )

    def recover(self) -> None:
        """Complete an interrupted swap. Writers call this before reading the table."""
        metadata = self.note()
        if metadata.pending:
            self._swap(metadata)

    def has_applied(self, batch_id: int) -> bool:
        """Recover, then check if the batch is committed. Non-idempotent sinks must skip it if so."""
        self.recover()
        return self.bookmark(BATCH_ID, -1) >= batch_id

    def _stage_and_swap(
        self,
        metadata: TableMetadata,
        write_staged: Callable[[str], int | None],
        schema: StructType,
        partitions: list[Partition] | None,
        bookmarks: dict[str, Any],
        files_to_remove: dict[str, list[str]] | None = None,
    ) -> None:
        """Stage a write and swap it into the table.

        ``write_staged`` fills the staging directory and returns the table's new row count, or None
        if it is unknown.
        """
        write_id = f"{metadata.revision + 1:08}-{uuid4().hex[:8]}"
        staging_path = f"{self.path}/staged/{write_id}"
        target_dirs = set(self._folder_names(partitions))
        fs, hadoop_path = filesystem.get_filesystem_and_path(self.spark, staging_path)
        try:
            row_count = write_staged(staging_path)
            written_dirs = target_dirs
            if partitions is not None:
                written_dirs = {
                    f"/{subdir}"
                    for subdir in filesystem.list_directories(self.spark, staging_path)
                }
            if unexpected_dirs := written_dirs - target_dirs:
                raise ValueError(
                    f"rows lie outside the partitions to replace, in {unexpected_dirs}"
                )
        except Exception:
            fs.delete(hadoop_path, True)
            raise
        # Saving this entry is the commit point: ``recover`` can always complete the swap from it.
        metadata.pending = {
            "name": write_id,
            "schema": schema.jsonValue(),
            "partitions": partitions,
            "emptied": sorted(target_dirs - written_dirs),
            "thinned": files_to_remove or {},
            "size": row_count,
            "bookmarks": bookmarks,
        }
        self._save(metadata)
        self._swap(metadata)
        fs.delete(hadoop_path, True)

    def _swap(self, metadata: TableMetadata) -> None:
        pending, metadata.pending = metadata.pending, None
        subdirs = self._folder_names(pending["partitions"])
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(lambda subdir: self._swap_folder(pending, subdir), subdirs))
        # Batches are tracked by bookmark; recording each one would grow the metadata without bound.
        metadata.record_change(
            None if self.layout == BY_BATCH else pending["partitions"]
        )
        metadata.size = pending["size"]
        if pending["partitions"] is None and not pending["thinned"]:
            metadata.schema, metadata.retyped = None, []
        self._commit(
            metadata, StructType.fromJson(pending["schema"]), pending["bookmarks"]
        )

    def _swap_folder(self, pending: dict[str, Any], subdir: str) -> None:
        """Apply the outstanding renames for one directory, skipping those already done."""
        live_path = self.data_path + subdir
        staging_path = f"{self.path}/staged/{pending['name']}{subdir}"
        archive_path = f"{self.path}/replaced/{pending['name']}{subdir}"
        if subdir in pending["thinned"]:
            for name in set(pending["thinned"][subdir]) & set(
                self._data_files(live_path)
            ):
                filesystem.move(
                    self.spark, f"{live_path}/{name}", f"{archive_path}/{name}"
                )
            for name in self._data_files(staging_path):
                filesystem.move(
                    self.spark, f"{staging_path}/{name}", f"{live_path}/{name}"
                )
            return
        has_staged_data = filesystem.exists(self.spark, staging_path)
        if (has_staged_data or subdir in pending["emptied"]) and filesystem.exists(
            self.spark, live_path
        ):
            filesystem.move(self.spark, live_path, archive_path)
        if has_staged_data:
            filesystem.move(self.spark, staging_path, live_path)

    def _open_for_writing(self) -> TableMetadata:
        self.recover()
        metadata = self.note()
        if not metadata.schema and filesystem.exists(self.spark, self.data_path):
            raise FileExistsError(
                f"{self.data_path} holds files that belong to no table"
            )
        return metadata

    def _folder_names(self, partitions: Collection[Partition] | None) -> list[str]:
        """Return each partition's suffix to ``data_path``, or an empty one for the whole table."""
        if partitions is None:
            return [""]
        return [
            f"/{self.layout.partition_by}={value or _NULL_PARTITION}"
            for value in partitions
        ]

    def _by_folder(self, files: FilesByPartition) -> dict[str, Collection[str]]:
        subdirs = self._folder_names(files if self.layout.partition_by else None)
        return dict(zip(subdirs, files.values()))

    def _data_files(self, path: str) -> list[str]:
        return [
            name
            for name in filesystem.list_files(self.spark, path)
            if name[0] not in "._"
        ]

    def _write(
        self,
        rows: DataFrame,
        path: str,
        schema: StructType,
        finish: WriteTransform | None = None,
        grouped: bool = False,
    ) -> int:
        """Append rows to ``path`` using the table's layout, and return the number written."""
        if not finish and rows.schema != schema:
            rows = conform_to_schema(rows, schema)
        if self.layout.cluster_by:
            partition_counts = self.layout.count_rows(rows)
            output_df = self.layout.arrange(rows, partition_counts)
            get_row_count = lambda: sum(partition_counts.values())
        else:
            output_df, get_row_count = _track_row_count(
                rows if grouped else self.layout.arrange(rows)
            )
            if self.layout.folders:
                # Sort now, or the writer would sort the wider rows produced by ``finish``.
                output_df = output_df.sortWithinPartitions(*self.layout.folders)
        self._add_files(
            conform_to_schema(finish(output_df), schema) if finish else output_df, path
        )
        return get_row_count()

    def _add_files(self, rows: DataFrame, path: str) -> None:
        # With the default attempt id, the commit would also pick up files left by a killed write.
        options = {
            "maxRecordsPerFile": self.layout.rows_per_file,
            _ATTEMPT_ID_KEY: uuid4().int % 2**31,
        }
        writer = rows.write.partitionBy(*self.layout.folders).options(
            compression=CODEC, **options
        )
        writer.mode("append").parquet(path)

    def _commit(
        self, metadata: TableMetadata, schema: StructType, bookmarks: dict[str, Any]
    ) -> None:
        metadata.retyped = sorted(
            {*metadata.retyped, *retyped(metadata.columns(), schema)}
        )
        metadata.schema = schema.toNullable().jsonValue()
        metadata.bookmarks.update(bookmarks)
        self._save(metadata)

    def _save(self, metadata: TableMetadata) -> None:
        filesystem.write_text(self.spark, self._note_path, json.dumps(asdict(metadata)))
