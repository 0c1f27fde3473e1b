"""Shared test helpers for building small inputs and comparing results with DuckDB."""

import math
import os
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Non-nullable columns of each exported table, in addition to its first column.
TABLES = {
    "call_records": {"landed_at"},
    "kpi_readings": {"landed_at"},
    "snmp_traps": {"landed_at"},
    "subscribers": {"landed_at"},
    "kpi_json_files": {"content", "length", "modification_time"},
    "noc_note_files": {"content", "length", "modification_time"},
    "transcript_files": {"content", "length", "modification_time"},
    "network_inventory": set(),
    "landing_listing": {"is_directory", "modification_time"},
    "anomaly_requests": {"received_at"},
    "lookup_calls": {"request_id", "tool"},
    "triage_findings": {"request_id", "submitted_at"},
    "model_replies": {"request_id", "turn"},
    "documents": set(),
    "pages": set(),
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def data_dir(name: str) -> str:
    """Return the path of a directory of exported tables under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(day_number: int) -> date:
    """Return the given day of June 2025. Out-of-range days roll over into other months."""
    return date(2025, 6, 1) + timedelta(days=day_number - 1)


def at(day_number: int = 1, **offset: float) -> datetime:
    """Return midnight on ``day(day_number)`` plus an offset such as ``hours=3``."""
    return datetime(2025, 6, 1) + timedelta(days=day_number - 1, **offset)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_calls(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw call record per dict, with its values overriding synthetic defaults."""
    schema_ddl = """
        record_seq long, cdr_id string, caller_msisdn string, callee_msisdn string,
        call_type string, start_timestamp timestamp_ntz, duration_sec int, cell_tower_id string,
        disconnect_reason string, roaming_flag boolean, data_volume_mb double,
        landed_at timestamp_ntz"""
    defaults = {
        "caller_msisdn": "+9991",
        "callee_msisdn": "+9992",
        "call_type": "VOICE",
        "start_timestamp": at(1, hours=10),
        "duration_sec": 60,
        "cell_tower_id": "A",
        "disconnect_reason": "NORMAL",
        "roaming_flag": False,
        "landed_at": at(1, hours=12),
    }
    rows_with_ids = [
        {"record_seq": n, "cdr_id": f"c{n}"} | row for n, row in enumerate(overrides)
    ]
    return make_df(spark, schema_ddl, [defaults | row for row in rows_with_ids])


def make_raw_readings(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw KPI reading per dict of overrides. Metrics default to null."""
    schema_ddl = """
        record_seq long, cell_id string, timestamp timestamp_ntz, technology string,
        handover_success_rate double, call_setup_success_rate double, dl_prb_utilization double,
        dl_throughput_mbps double, ul_throughput_mbps double, interference_level_dbm double,
        rrc_connected_users long, landed_at timestamp_ntz"""
    defaults = {
        "cell_id": "A",
        "timestamp": at(1),
        "technology": "4G",
        "landed_at": at(1, hours=3),
    }
    return make_df(
        spark,
        schema_ddl,
        [defaults | {"record_seq": n} | row for n, row in enumerate(overrides)],
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, f"{value:.8g}" if isinstance(value, float) else value)
        for value in row
    ]


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only the given columns."""
    return in_order((df.select(*columns) if columns else df).collect())


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for table_path in Path(tables_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
    return connection


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, nulling 2% of optional values and adding duplicates and skew on one cell ID."""
    connection = connect_duckdb(source_dir)
    for table_name, required_columns in TABLES.items():
        key, *other_columns = connection.table(table_name).columns
        column_exprs = {column: f'"{column}"' for column in other_columns}
        for column in column_exprs.keys() & {"cell_tower_id", "cell_id", "device_id"}:
            column_exprs[column] = f"if(hash({key}) % 3 = 0, 'CELL_000001', {column})"
        for column in column_exprs.keys() - required_columns:
            column_exprs[column] = (
                f"if(hash({key} || '{column}') % 50 = 0, NULL, {column_exprs[column]})"
            )
        select_list = ", ".join(
            [key, *(f'{expr} AS "{column}"' for column, expr in column_exprs.items())]
        )
        duplicate_predicate = (
            f"hash({key}) % 25 = 1" if "landed_at" in required_columns else "false"
        )
        query = f"SELECT {select_list} FROM (FROM {table_name} UNION ALL FROM {table_name} WHERE {duplicate_predicate})"
        connection.sql(query).write_parquet(str(target_dir / f"{table_name}.parquet"))


def write_empty_copy(source_dir: str, target_dir: Path) -> None:
    """Write an empty copy of each table, preserving its schema."""
    connection = connect_duckdb(source_dir)
    for table_path in Path(source_dir).glob("*.parquet"):
        connection.table(table_path.stem).limit(0).write_parquet(
            str(target_dir / table_path.name)
        )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-13)
    return actual == expected


def assert_matches_sql(
    df: DataFrame, sql: str, tables_dir: str, ordered: bool = False
) -> None:
    """Assert that ``df`` matches the DuckDB query's schema and rows, and row order if ``ordered``."""
    reference = connect_duckdb(tables_dir).sql(sql)
    expected_types = [_SPARK_TYPES[str(column_type)] for column_type in reference.types]
    assert df.dtypes == list(zip(reference.columns, expected_types))
    normalize_rows = list if ordered else in_order
    actual = normalize_rows(df.collect())
    expected = normalize_rows(reference.fetchall())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{tuple(actual_row)} differs from {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, the plan that actually ran comes first."""
    return df._jdf.queryExecution().executedPlan().toString()
