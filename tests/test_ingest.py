"""Ingestion tests using files on disk. Their contents are synthetic, and some are deliberately malformed."""

import json
import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from cellwatch.plans import audits
from cellwatch.plans.silver import KPI_FEED
from cellwatch.sources.table import BY_BATCH, Table
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def feed(tmp_path) -> Path:
    return tmp_path / "landing" / "noc_notes"


@pytest.fixture
def table(lake) -> Table:
    return lake.table("bronze.test", BY_BATCH)


def write_landing_file(path: Path, content: bytes | str | dict) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, dict):
        pq.write_table(pa.table(content), path)
    else:
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def test_inventory_reports_directory_only_feed_as_present_but_empty(spark):
    entries = [("zone/cdr", True), ("cdr/a", False)]
    listing_df = make_df(spark, "path string, is_directory boolean", entries)
    inventory_df = audits.build_landing_inventory(listing_df, "zone/", ["cdr"])
    assert collect_sorted_rows(inventory_df) == [("TOTAL", 0, False), ("cdr", 0, True)]
