"""Tests for JSON record parsing. Inputs are synthetic, and many are deliberately malformed."""

import json
import random

from pyspark.sql import functions as F

from cellwatch.jobs import reading_files as jobs
from cellwatch.operators.json_records import with_records
from cellwatch.plans import reading_files
from tests.support import at, make_df, collect_sorted_rows

FILE_SCHEMA = "path string, modification_time timestamp_ntz, content string"


def parse_json_objects(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    items = document if isinstance(document, list) else [document]
    return items if all(isinstance(item, dict) for item in items) else None


def test_parsing_matches_strict_parser_on_fuzzed_json(spark):
    rng = random.Random(3)
    seeds = [
        '[{"a": 1, "b": [true, null]}, {"a": "x\\"", "a": -2.5}]',
        '{"k": {"n": 1, "n": 20}}',
    ]
    texts = [
        "",
        "[]",
        "null",
        "[null]",
        '{"a":NaN}',
        "{'a':1}",
        "{},{}",
        '[],[{"seal":0}]] x',
    ]
    for _ in range(3000):
        text, offset = rng.choice(seeds), rng.randrange(60)
        inserted = rng.choice(["", *'[]{},:" 0\\\t\nx'])
        texts.append(text[:offset] + inserted + text[offset + rng.randrange(3) :])

    parsed_df = with_records(
        make_df(spark, "text string", [(text,) for text in texts]), F.col("text")
    )
    for text, records in parsed_df.select("text", F.to_json("records")).collect():
        assert (records and json.loads(records)) == parse_json_objects(text), text


def test_incremental_schema_evolution_matches_full_inference(spark, lake):
    first_json = '[{"n": 1, "x": 1, "mixed": 1, "none": null, "list": []}, {"n": null, "N": true}]'
    second_json = '{"n": 2, "x": 2.0, "mixed": "n/a", "big": 9223372036854775808, "nest": {"a": 1}}'
    files_df = make_df(
        spark,
        FILE_SCHEMA,
        [("a", at(1), first_json), ("b", at(2), second_json), ("c", at(0), '[{"n": ')],
    )

    jobs.evolve_schema(lake, files_df.filter("path = 'a'"), 0)
    jobs.evolve_schema(lake, files_df.filter("path > 'a'"), 1)
    replayed_df = jobs.evolve_schema(lake, files_df.filter("path > 'a'"), 1)

    assert collect_sorted_rows(replayed_df) == collect_sorted_rows(
        reading_files.infer_columns(files_df).drop("kinds")
    )
    assert collect_sorted_rows(replayed_df) == [
        ("N", "boolean", 1, 0, at(1)),
        ("big", "double", 1, 0, at(2)),
        ("list", "array", 1, 0, at(1)),
        ("mixed", "string", 2, 0, at(1)),
        ("n", "bigint", 3, 1, at(1)),
        ("nest", "struct", 1, 0, at(2)),
        ("none", "string", 1, 1, at(1)),
        ("x", "double", 2, 0, at(1)),
    ]


def test_strict_validation_counts_each_reading_under_first_failed_check(spark, lake):
    valid_reading = {
        "cell_id": "A",
        "timestamp": "2025-06-01T10:00:00Z",
        "technology": "4G",
    }
    readings = [
        valid_reading
        | {"dl_throughput_mbps": -5, "ul_throughput_mbps": None, "unknown": "x"},
        valid_reading | {"cell_id": None, "timestamp": "soon"},
        valid_reading
        | {"timestamp": "2025-02-30T10:00:00", "dl_throughput_mbps": "n/a"},
        valid_reading | {"timestamp": "2025-06-01T10:00:00\n"},
        valid_reading | {"timestamp": 20250601},
        valid_reading | {"rrc_connected_users": "7"},
    ]
    contents = {"mixed": json.dumps(readings), "empty": "[]", "cut": "[{"}
    files_df = make_df(
        spark,
        FILE_SCHEMA,
        [(path, at(1), content) for path, content in contents.items()],
    )

    jobs.validate_and_quarantine(lake, files_df)
    assert collect_sorted_rows(jobs.validate_and_quarantine(lake, files_df)) == [
        ("cut", False, 0, 0, 0, 0, 0),
        ("empty", True, 0, 0, 0, 0, 0),
        ("mixed", True, 6, 1, 3, 1, 1),
    ]
    quarantined_df = lake.table("quarantine.kpi_files").read()
    assert collect_sorted_rows(
        quarantined_df, "path", "position", "quarantine_reason"
    ) == [
        ("cut", 0, "unsound_file"),
        ("mixed", 2, "null_mandatory"),
        ("mixed", 3, "bad_timestamp"),
        ("mixed", 4, "bad_timestamp"),
        ("mixed", 5, "bad_timestamp"),
        ("mixed", 6, "bad_number"),
    ]
