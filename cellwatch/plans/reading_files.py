"""Validation of radio readings in raw JSON files, given as rows of ``path`` and ``content``."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import json_values as J
from cellwatch.operators.json_records import profile_columns, with_records
from cellwatch.plans.silver import KPI_FEED

MEASURES = (
    "handover_success_rate",
    "call_setup_success_rate",
    "dl_prb_utilization",
    "dl_throughput_mbps",
    "ul_throughput_mbps",
    "interference_level_dbm",
    "rrc_connected_users",
)
VALIDATION_STATUSES = ("null_mandatory", "bad_timestamp", "bad_number", "passed")
MALFORMED_FILE = "unsound_file"

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?\z"


def _parsed(files: DataFrame) -> DataFrame:
    return with_records(files, F.col("content").cast("string"))


def infer_columns(files: DataFrame) -> DataFrame:
    """Return the inferred type and history of every JSON key in the well-formed files."""
    records = _parsed(files).select(
        F.explode("records").alias("record"), "modification_time"
    )
    return profile_columns(records, "record", "modification_time")


def _validate_record(record: Column) -> Column:
    """Return the name of the first check that a reading fails, or ``passed``."""
    is_complete = reduce(
        and_, [J.is_non_null(J.get_field(record, key)) for key in KPI_FEED.required]
    )
    timestamp = J.as_text(J.get_field(record, KPI_FEED.time))
    is_valid_timestamp = timestamp.try_cast(
        "timestamp_ntz"
    ).isNotNull() & timestamp.rlike(_ISO_TIMESTAMP_PATTERN)
    non_numeric_flags = [
        ~J.get_json_kind(J.get_field(record, key)).isin(*J.NUMBER, *J.NULL)
        for key in MEASURES
    ]
    return (
        F.when(~is_complete, "null_mandatory")
        .when(~is_valid_timestamp, "bad_timestamp")
        .when(reduce(or_, non_numeric_flags), "bad_number")
        .otherwise("passed")
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's well-formed flag (``sound``), reading counts by status and ``rejects``."""
    validated_files = _parsed(files).withColumn(
        "verdicts", F.transform("records", _validate_record)
    )
    is_well_formed = F.col("records").isNotNull()

    def size_or_zero(statuses: Column) -> Column:
        return F.zeroifnull(F.array_size(statuses)).cast("long")

    def build_reject(position: Column, content: Column, reason: Column) -> Column:
        return F.struct(
            position.alias("position"),
            content.alias("content"),
            reason.alias("quarantine_reason"),
        )

    def reject_if_invalid(status: Column, index: Column) -> Column:
        record_json = F.to_json(F.get("records", index))
        return F.when(status != "passed", build_reject(index + 1, record_json, status))

    reading_count = size_or_zero(F.col("verdicts"))
    rejected_readings = F.array_compact(F.transform("verdicts", reject_if_invalid))
    rejected_file = build_reject(
        F.lit(0), F.col("content").cast("string"), F.lit(MALFORMED_FILE)
    )
    return validated_files.select(
        "path",
        is_well_formed.alias("sound"),
        reading_count.alias("readings"),
        *[
            (reading_count - size_or_zero(F.array_remove("verdicts", name))).alias(name)
            for name in VALIDATION_STATUSES
        ],
        F.when(is_well_formed, rejected_readings)
        .otherwise(F.array(rejected_file))
        .alias("rejects"),
    )


def rejects(validated_files: DataFrame) -> DataFrame:
    """Return one row per rejected reading (1-based ``position``) or malformed file (position 0)."""
    return validated_files.select("path", F.inline("rejects"))
