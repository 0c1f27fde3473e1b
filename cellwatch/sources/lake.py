"""Data lake layout: one directory per layer, with one subdirectory per table."""

from dataclasses import dataclass
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellwatch.operators.layout import Layout
from cellwatch.operators.schemas import quoted
from cellwatch.runtime import filesystem, scratch
from cellwatch.runtime.session import apply_defaults, run_concurrently
from cellwatch.sources.table import BY_BATCH, Table

LAYERS = {
    "bronze": "Rows as they were delivered, append-only, with lineage",
    "quarantine": "Rows that failed a quality gate, with the reason",
    "silver": "One clean row per key, without phone numbers",
    "gold": "Daily aggregates for dashboards and detectors",
}

BY_DATE = Layout(partition_by="event_date")

# Tables maintained by the daily refresh.
TABLES = {
    "bronze.cdr": BY_BATCH,
    "bronze.customers": BY_BATCH,
    "bronze.kpi": BY_BATCH,
    "bronze.snmp": BY_BATCH,
    "bronze.noc_notes": BY_BATCH,
    "bronze.transcripts": BY_BATCH,
    "quarantine.cdr": Layout(),
    "quarantine.kpi": Layout(),
    "silver.cdr": BY_DATE,
    "silver.kpi": BY_DATE,
    "gold.daily_network_health": Layout("event_date", cluster_by=("cell_tower_id",)),
    "gold.kpi_daily_performance": Layout(
        "event_date", cluster_by=("cell_id", "technology")
    ),
    "gold.customer_experience_daily": Layout(),
}


@dataclass(frozen=True)
class Lake:
    """The tables under ``root``. Each layer maps to the SQL schema ``<catalog_prefix><layer>``."""

    spark: SparkSession
    root: str
    catalog_prefix: str = ""

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch directory, with a unique catalog prefix."""
        return cls(
            spark,
            scratch.new_scratch_path(spark, "lake"),
            f"scratch_{uuid4().hex[:12]}_",
        )

    def table(self, name: str, layout: Layout | None = None) -> Table:
        """Return a handle to the table ``layer.name``, which need not exist yet."""
        path = f"{self.root.rstrip('/')}/{name.replace('.', '/')}"
        return Table(self.spark, path, layout or TABLES.get(name, Layout()))

    def row_counts(self) -> DataFrame:
        """Return ``layer``, ``table_name`` and ``row_count`` per standard table (0 if missing)."""

        def count_rows(name: str) -> DataFrame:
            table, (layer, table_name) = self.table(name), name.split(".")
            return (table.read() if table.exists() else self.spark.range(0)).select(
                F.lit(layer).alias("layer"),
                F.lit(table_name).alias("table_name"),
                F.count("*").alias("row_count"),
            )

        counts = run_concurrently(
            self.spark, *[partial(count_rows, name) for name in TABLES]
        )
        return reduce(DataFrame.unionByName, counts)

    def create_namespaces(self) -> list[str]:
        """Create each layer's schema in the SQL catalog if missing, and return the schema names."""
        root = filesystem.qualify_path(self.spark, self.root)
        for layer, description in LAYERS.items():
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(self.catalog_prefix + layer)} "
                "COMMENT :purpose LOCATION :folder",
                args={"purpose": description, "folder": f"{root}/{layer}"},
            )
        return [self.catalog_prefix + layer for layer in LAYERS]

    def register(self, name: str) -> None:
        """Register an existing table as an external table and sync its columns and partitions."""
        table = self.table(name)
        qualified_name = self.catalog_prefix + name
        schema = table.schema()
        partition_columns = table.layout.folders
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema.toDDL()}) USING parquet "
            + (f"PARTITIONED BY ({partition_columns[0]}) " if partition_columns else "")
            + "LOCATION :folder",
            args={"folder": filesystem.qualify_path(self.spark, table.data_path)},
        )
        catalog_columns = {
            column.lower() for column in self.spark.table(qualified_name).columns
        }
        new_columns = StructType(
            [column for column in schema if column.name.lower() not in catalog_columns]
        )
        if new_columns:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} ADD COLUMNS ({new_columns.toDDL()})"
            )
        if partition_columns:
            self.spark.catalog.recoverPartitions(qualified_name)
        self.spark.catalog.refreshTable(qualified_name)
