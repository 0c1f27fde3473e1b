import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cellwatch.runtime.session import build_session
from cellwatch.sources.lake import Lake
from tests.support import data_dir, write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC and with daylight saving to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(
        spark, str(tmp_path / "lake"), catalog_prefix=f"{tmp_path.name.lower()}_"
    )


@pytest.fixture
def written(monkeypatch) -> list[tuple[DataFrame, str]]:
    """Record every DataFrame written as Parquet during the test, with its output path."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        writes.append((writer._df, path))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


@pytest.fixture(scope="session")
def rough_tables(tmp_path_factory) -> str:
    """Copy the exported tables, adding nulls, duplicates and skew (a third of rows in one cell)."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(data_dir("sf0.01"), output_dir)
    return str(output_dir)
