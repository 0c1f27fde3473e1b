import hashlib
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from cellwatch.functions import temporal, text
from cellwatch.functions.json_source import written_members
from cellwatch.functions.numeric import hits, round_half_away
from cellwatch.functions.privacy import daily_pseudonym
from cellwatch.functions.scoring import severity, z_score
from tests.support import make_df


def evaluate(spark, data_type, values, build_expr):
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in input_df.select(build_expr(F.col("x"))).collect()]


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounding_matches_decimal_arithmetic(spark, places):
    rng = random.Random(places)
    decimals = [
        Decimal(rng.randrange(-(10**7), 10**7)).scaleb(-places - 1) for _ in range(2000)
    ]
    expected = [
        float(d.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)) for d in decimals
    ]
    rounded = evaluate(
        spark, "double", map(float, decimals), lambda x: round_half_away(x, places)
    )
    assert rounded == expected


def test_rounding_preserves_special_values_and_normalizes_negative_zero(spark):
    values = [None, math.inf, 1e300, 0.125 - 1e-10, 0.125 - 1e-8, -0.001, math.nan]
    *rounded, zero, nan = evaluate(
        spark, "double", values, lambda x: round_half_away(x, 2)
    )
    assert rounded == [None, math.inf, 1e300, 0.13, 0.12]
    assert math.copysign(1, zero) == 1 and math.isnan(nan)


def test_hit_count_is_null_only_when_all_inputs_are_null(spark):
    assert evaluate(spark, "boolean", [None, None], hits) == [None]
    assert evaluate(spark, "boolean", [None, False], hits) == [0]


@pytest.mark.parametrize(
    ("direction", "expected"),
    [
        ("both", ["P1", "P2", "P3", None, "P2", None]),
        ("up", ["P1", "P2", "P3", None, None, None]),
        ("down", [None, None, None, None, "P2", None]),
    ],
)
def test_severity_bands(spark, direction, expected):
    scores = [5 - 1e-10, 4.999, 2.0, 1.999, -3.0, None]
    assert (
        evaluate(spark, "double", scores, lambda z: severity(z, direction)) == expected
    )


def test_z_score_is_null_for_near_zero_or_undefined_stddev(spark):
    stddevs = [0.5, 0.0, 1e-13, None, math.nan]
    scores = evaluate(
        spark, "double", stddevs, lambda x: z_score(F.lit(2.0), F.lit(1.0), x)
    )
    assert scores == [2.0, None, None, None, None]


@pytest.mark.parametrize("secret", ["", "made-up pepper"])
def test_pseudonym_is_sha256_of_msisdn_date_and_secret(spark, secret):
    event_date = F.lit(date(2025, 6, 1))
    hashes = evaluate(
        spark,
        "string",
        ["+9991", None],
        lambda x: daily_pseudonym(x, event_date, secret),
    )
    assert hashes == [
        hashlib.sha256(f"+99912025-06-01{secret}".encode()).hexdigest(),
        None,
    ]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_timestamps = [datetime(2025, 3, 9, 2, 30, 15, 999_999)]
    truncated = evaluate(spark, "timestamp_ntz", gap_timestamps, temporal.start_of_hour)
    assert truncated == [datetime(2025, 3, 9, 2)]
    formatted = evaluate(spark, "timestamp_ntz", gap_timestamps, temporal.iso_seconds)
    assert formatted == ["2025-03-09T02:30:15Z"]

    def round_trip(timestamp):
        return temporal.to_utc(temporal.to_zoned(timestamp), TimestampType())

    assert (
        evaluate(spark, "timestamp_ntz", gap_timestamps, round_trip) == gap_timestamps
    )


def test_converts_strings_and_zoned_timestamps_to_utc(spark):
    noon = datetime(2025, 6, 1, 12)
    texts = [
        "2025-06-01T12:00:00",
        "2025-06-01T12:00:00Z",
        "2025-06-01T14:00:00+02:00",
        "noon",
    ]
    from_text = evaluate(
        spark, "string", texts, lambda x: temporal.to_utc(x, StringType())
    )
    assert from_text == [noon, noon, noon, None]
    zoned = [noon.replace(tzinfo=UTC)]
    from_zoned = evaluate(
        spark, "timestamp", zoned, lambda x: temporal.to_utc(x, TimestampType())
    )
    assert from_zoned == [noon]


def test_time_buckets_have_fixed_width_across_years(spark):
    width = timedelta(minutes=5)
    tick = timedelta(microseconds=1)
    boundaries = [datetime(year, 1, 1) for year in (1900, 1970, 2025, 9999)]
    timestamps = [
        boundary + offset
        for boundary in boundaries
        for offset in (-tick, 0 * tick, width - tick, width)
    ]
    buckets = evaluate(
        spark, "timestamp_ntz", timestamps, lambda x: temporal.time_bucket(x, width)
    )
    assert buckets == [(timestamp - datetime.min) // width for timestamp in timestamps]


def test_utf8_decoding_matches_python_on_invalid_bytes(spark):
    # Synthetic, deliberately corrupted byte sequences.
    rng = random.Random(1)
    alphabet = b"a\n\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
    blobs = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3000)]
    decoded = evaluate(spark, "binary", blobs, text.decode_utf8)
    assert decoded == [blob.decode(errors="replace") for blob in blobs]


def test_extract_folder_date(spark):
    paths = [
        "x/notes/2025-06-01/a",
        "notes/2025-02-30/a",
        "notes/inbox/a",
        "kpi/2025-06-01/a",
    ]
    dates = evaluate(
        spark, "string", paths, lambda x: text.extract_folder_date(x, "notes")
    )
    assert dates == [date(2025, 6, 1), None, None, None]


def test_tokenizer_extracts_ascii_letter_sequences(spark):
    texts = ["Über-LAST 4g_x", "\N{KELVIN SIGN}", ""]
    assert evaluate(spark, "string", texts, text.words) == [
        ["ber", "last", "g", "x"],
        [],
        [],
    ]


def test_json_members_preserve_source_formatting(spark):
    raw_json = ' { "a" : 0.000010 ,"b":[1,  {"c": "}"}], "a\\u00e9": "x\\ny","n":null,"t":1,"t":1E3 } '
    assert list(
        map(dict, evaluate(spark, "string", [raw_json, "{}"], written_members))
    ) == [
        {"a": "0.000010", "b": '[1,  {"c": "}"}]', "aé": "x\ny", "n": None, "t": "1E3"},
        {},
    ]
