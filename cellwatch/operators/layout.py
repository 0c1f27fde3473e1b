"""Partitioning and clustering of table files for efficient data skipping."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from cellwatch.functions.privacy import pack_pseudonym, unpack_pseudonym
from cellwatch.operators.schemas import quoted
from cellwatch.runtime.session import get_parallelism

Z_ORDER_BITS = 10
# Shuffle before writing if, on average, files per task would exceed this limit or the file fill
# ratio would fall below this minimum.
_FILES_PER_TASK = 32
_MIN_FILL_RATIO = 0.005
# Also shuffle if any task would have to sort more rows than fit in this many full files.
_FULL_FILES_PER_TASK = 4


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, clustering and file size settings.

    Each ``partition_by`` value gets its own directory. Within a partition, files are clustered by
    range if there is one ``cluster_by`` column, or by Z-order if there are several.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    rows_per_file: int = 2_000_000

    @property
    def folders(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def count_rows(self, df: DataFrame) -> dict[str | None, int]:
        """Return the row count per partition, keyed by the partition value as a string."""
        counts_df = df.groupBy(self.partition().alias("value")).count()
        return dict(counts_df.select(F.col("value").cast("string"), "count").collect())

    def is_grouped(self, df: DataFrame) -> bool:
        """Return whether rows are co-located by partition well enough to write without a shuffle.

        Feeds arrive roughly in time order, so a task usually holds only a few dates. This check
        requires a scan. The result affects only the number of files, never the table's contents.
        """
        if self.cluster_by or not self.partition_by:
            return False
        file_groups = df.groupBy(
            F.spark_partition_id().alias("task"), self.partition().alias("value")
        )
        task_stats_df = (
            file_groups.count().groupBy("task").agg(F.count("*"), F.sum("count"))
        )
        within_limits_df = task_stats_df.toDF("task", "files", "rows").select(
            (F.avg("files") <= _FILES_PER_TASK)
            & (F.sum("rows") >= F.sum("files") * _MIN_FILL_RATIO * self.rows_per_file)
            & (F.max("rows") <= _FULL_FILES_PER_TASK * self.rows_per_file)
        )
        return bool(within_limits_df.first()[0])

    def arrange(
        self, df: DataFrame, row_counts: Mapping[str | None, int] | None = None
    ) -> DataFrame:
        """Repartition and sort the rows for writing.

        A partition too large for one file is split across tasks, as is any hot key within it.
        Clustering scans ``df`` several times, so it should be backed by a stored table.
        ``row_counts`` is the result of ``count_rows``, if the caller has already computed it.
        """
        if not self.cluster_by:
            return df.hint("rebalance", *self.folders) if self.folders else df

        row_counts = self.count_rows(df) if row_counts is None else row_counts
        quoted_cols = list(map(quoted, df.columns))
        sort_cols = [*self.folders, *self.cluster_by]
        # Pack pseudonyms for the shuffle: they compress poorly and dominate a call record's size.
        pseudonym_cols = [
            column.name
            for column in df.schema
            if column.metadata.get("pii") == "pseudonymised"
            and column.name not in sort_cols
            if column.dataType == StringType()
        ]
        schema, df = df.schema, df.withColumns(
            {n: pack_pseudonym(F.col(quoted(n))) for n in pseudonym_cols}
        )
        if max(row_counts.values(), default=0) <= self.rows_per_file:
            # With one file per partition there are no files to skip, so a plain sort is enough.
            repartitioned_df = self._one_file_each(df, row_counts)
        else:
            if len(self.cluster_by) > 1:
                df = with_z_value(df, self.cluster_by)
                sort_cols.insert(len(self.folders), "_z")
            # Range bounds are estimated, so target less than a full file. The hash acts as a salt,
            # letting a hot key span several adjacent files.
            num_files = ceil(sum(row_counts.values()) / (0.8 * self.rows_per_file))
            repartitioned_df = df.repartitionByRange(
                num_files, *sort_cols, F.xxhash64(*quoted_cols)
            )
        unpack_exprs = {
            name: unpack_pseudonym(F.col(quoted(name))).alias(
                name, metadata=schema[name].metadata
            )
            for name in pseudonym_cols
        }
        return repartitioned_df.sortWithinPartitions(*sort_cols).select(
            *map(unpack_exprs.get, schema.names, quoted_cols)
        )

    def partition(self) -> Column:
        """Return the partition column, or a null literal for an unpartitioned table."""
        return (
            F.col(self.partition_by)
            if self.partition_by
            else F.lit(None).cast("string")
        )

    def _one_file_each(
        self, df: DataFrame, row_counts: Mapping[str | None, int]
    ) -> DataFrame:
        """Assign whole partitions to tasks round-robin, largest first.

        Uses enough tasks that none has to sort many files' worth of rows.
        """
        if len(row_counts) <= 1:
            return df.repartition(1)
        partitions_by_size = F.lit(sorted(row_counts, key=row_counts.get, reverse=True))
        partition_values = partitions_by_size.cast(
            ArrayType(df.schema[self.partition_by].dataType)
        )
        size_rank = F.array_position(partition_values, self.partition()).cast("int")
        num_tasks = max(
            get_parallelism(df.sparkSession),
            ceil(4 * sum(row_counts.values()) / self.rows_per_file),
        )
        return df.repartitionById(min(len(row_counts), num_tasks), size_rank)


def with_z_value(
    df: DataFrame, columns: Sequence[str], bits: int = Z_ORDER_BITS
) -> DataFrame:
    """Add ``_z``, the row's Z-order value over columns of any sortable type.

    Each value is replaced by its rank within the column, scaled to ``bits`` bits, and the bits of
    the ranks are interleaved. This gives low- and high-cardinality columns equal weight in the
    sort order.
    """
    if bits * len(columns) > 63:
        raise ValueError(
            f"{len(columns)} columns of {bits} bits do not fit into one long"
        )
    ranks = {f"_rank_{name}": _scaled_rank(df, name, bits) for name in columns}
    interleaved_bits = [
        F.getbit(rank, F.lit(bit)) for bit in reversed(range(bits)) for rank in ranks
    ]
    z_value = reduce(
        lambda acc, bit: acc * 2 + bit, interleaved_bits, F.lit(0).cast("long")
    )
    return df.withColumns(ranks).withColumn("_z", z_value).drop(*ranks)


def _scaled_rank(df: DataFrame, column: str, bits: int) -> Column:
    """Return each value's rank within the column, scaled to ``bits`` bits.

    The rank is found by binary search over a sample of at most ``2**bits`` distinct values.
    """
    sample_df = (
        df.select(column).dropna().distinct().orderBy(F.xxhash64(column)).limit(2**bits)
    )
    sample_size, bounds_json = sample_df.agg(
        F.count("*"), F.to_json(F.sort_array(F.collect_list(column)))
    ).first()
    bounds = F.from_json(F.lit(bounds_json), ArrayType(df.schema[column].dataType))

    def advance_rank(rank: Column, step: Column) -> Column:
        return F.when(
            F.col(column) >= F.get(bounds, rank + step), rank + step
        ).otherwise(rank)

    rank = F.aggregate(
        F.lit([2**bit for bit in reversed(range(bits))]), F.lit(0), advance_rank
    )
    return F.floor(rank * (2**bits / max(sample_size, 1)))
