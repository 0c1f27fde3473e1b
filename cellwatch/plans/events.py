"""Build and parse anomaly events, the six-field JSON payloads sent from the detectors to triage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions import json_values as J
from cellwatch.functions.json_source import get_last_member, written_members
from cellwatch.functions.text import or_none
from cellwatch.operators.json_records import with_records
from cellwatch.operators.quality import ValidationSplit, split
from cellwatch.plans.anomalies import CSSR, NULL_RATE

# Event fields mapped to their display labels in a brief, followed by the required fields.
FIELD_LABELS = {
    "cell_id": "Cell ID",
    "metric": "Metric",
    "value": "Value",
    "z_score": "Z-score",
    "date": "Date",
    "severity": "Severity",
}
REQUIRED_FIELDS = ("cell_id", "metric", "value", "date")
NUMBER_FIELDS = ("value", "z_score")
DEFAULT_SEVERITY = "P1"
BRIEF_HEADING = "Anomaly detected — investigate and write an incident report:"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``body`` and add ``status``, ``missing_fields`` and the six event fields.

    The status is ``invalid_json``, ``missing_fields`` or ``accepted``. Event fields are populated
    only for accepted requests. A key with a null value counts as present, and a value of the wrong
    type is parsed as null.
    """
    parsed = with_records(requests, F.col("body"), allow_array=False)
    event = F.get("records", 0)
    missing_names = [
        F.when(~F.map_contains_key(event, name), name) for name in REQUIRED_FIELDS
    ]
    status = (
        F.when(event.isNull(), "invalid_json")
        .when(F.isnotnull("missing_fields"), "missing_fields")
        .otherwise("accepted")
    )
    missing_fields = F.nullif(F.concat_ws(",", *missing_names), F.lit(""))
    validated = parsed.withColumn("missing_fields", missing_fields).withColumn(
        "status", status
    )
    fields = {
        name: (J.as_number if name in NUMBER_FIELDS else J.as_text)(
            J.get_field(event, name)
        )
        for name in FIELD_LABELS
    }
    fields["severity"] = _or_default_severity(
        J.get_field(event, "severity"), fields["severity"]
    )
    is_accepted = F.col("status") == "accepted"
    result = validated.withColumns(
        {name: F.when(is_accepted, value) for name, value in fields.items()}
    )
    return result.drop("records")


def _or_default_severity(member: Column, severity: Column) -> Column:
    return F.when(member.isNotNull(), severity).otherwise(DEFAULT_SEVERITY)


def split_requests(parsed: DataFrame) -> ValidationSplit:
    """Split parsed requests into accepted events and rejected requests with a rejection reason."""
    accepted, rejected = split(parsed, F.col("status") == "accepted")
    return ValidationSplit(
        accepted.drop("status", "missing_fields"), rejected.drop(*FIELD_LABELS)
    )


def extract_accepted_events(requests: DataFrame) -> DataFrame:
    """Parse requests and return the accepted ones with their six event fields."""
    return split_requests(parse_requests(requests)).passed


def with_brief(events: DataFrame) -> DataFrame:
    """Add ``brief``, a summary for the investigator that quotes the values in ``body``."""
    members = {name: get_last_member(F.col("_written"), name) for name in FIELD_LABELS}
    values = {name: member.value for name, member in members.items()}
    values["severity"] = _or_default_severity(members["severity"], values["severity"])
    template = "".join(f"  {label:<9}: %s\n" for label in FIELD_LABELS.values())
    brief = F.format_string(
        f"{BRIEF_HEADING}\n\n{template}", *map(or_none, values.values())
    )
    with_members = events.withColumn("_written", written_members(F.col("body")))
    return with_members.withColumn("brief", brief).drop("_written")


def build_null_rate_events(anomalies: DataFrame) -> DataFrame:
    """Convert null-rate anomalies to events. They are cell-wide, so ``technology`` is null."""
    cell_anomalies = anomalies.withColumns(
        {"cell_id": F.col("cell_tower_id"), "technology": F.lit(None).cast("string")}
    )
    return _to_events(cell_anomalies, NULL_RATE, "observed_null_rate")


def build_cssr_events(anomalies: DataFrame) -> DataFrame:
    """Convert call setup success rate anomalies to events."""
    return _to_events(anomalies, CSSR, "observed_cssr")


def with_request_id(events: DataFrame) -> DataFrame:
    """Add a deterministic ``request_id``, so the same anomaly always gets the same ID."""
    return events.withColumn(
        "request_id", F.xxhash64("cell_id", "metric", "technology", "date")
    )


def to_requests(events: DataFrame) -> DataFrame:
    """Convert detected events to the schema of posted requests (``request_id``, ``body``)."""
    return with_request_id(events).select("request_id", F.col("payload").alias("body"))


def _to_events(anomalies: DataFrame, metric: str, value_col: str) -> DataFrame:
    events = anomalies.select(
        "cell_id",
        F.lit(metric).alias("metric"),
        "technology",
        F.col(value_col).alias("value"),
        "z_score",
        F.col("event_date").cast("string").alias("date"),
        "severity",
    )
    payload = F.to_json(F.struct(*FIELD_LABELS), {"ignoreNullFields": "false"})
    return events.withColumn("payload", payload)
