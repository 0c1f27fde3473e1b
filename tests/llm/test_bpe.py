import os
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellwatch.llm import bpe, queries
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import (
    data_dir,
    connect_duckdb,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_standard_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    return build_tiktoken_encoder(
        bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/{queries.RANK_FILE}")
    )


@settings(deadline=None, max_examples=400)
@given(st.text("aeinst'AS01  \n\r\t\x1c\x85\xa0.=-éñßдя語한😀́\0", max_size=60))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, text):
    ids = vocabulary.encode(pa.array([text]))
    assert ids.to_pylist() == [expected_ids(text)]
    assert vocabulary.decode(ids).to_pylist() == [text.encode()]


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # These merges apply only when a character is in the same pre-token as the previous one.
    pairs = [bytes([first, second]) for first in b"a1\t" for second in range(256)]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, start=256)}
    vocabulary = bpe.Vocabulary(ranks)
    reference_encode = build_tiktoken_encoder(ranks)
    for start in [*range(0, 0xD800, 0x800), *range(0xE000, 0x110000, 0x800)]:
        text = "".join(
            f"a{c}1{c}\t{c}\n" for c in map(chr, range(start, start + 0x800))
        )
        assert vocabulary.encode(
            pa.array([text])
        ).values.to_numpy().tolist() == reference_encode(text)


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_random_merge_ranks(seed):
    rng = Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)})
    ranks = BYTE_RANKS | dict(zip(rng.sample(tokens, len(tokens)), range(256, 999)))
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(200)]
    ids = bpe.Vocabulary(ranks).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(build_tiktoken_encoder(ranks), texts))


def test_encoding_matches_tiktoken_for_very_long_pretokens(vocabulary, expected_ids):
    texts = [
        "a" * 200_001,
        "=" * 50_001,
        "".join(Random(1).choices("aeinst", k=50_000)),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    rows = [(None, "<|endoftext|>"), (1, None), (2, ""), (3, "x"), (3, "x")]
    rows.append((4, prose(Random(2), 20_000)))
    input_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows)
    ).withColumn("token_ids", F.lit(0))

    decoded_df = bpe.decode(bpe.encode(input_df, vocabulary), vocabulary)

    assert decoded_df.columns == [*input_df.columns, "decoded"]
    assert collect_sorted_rows(decoded_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert bpe.decode(bpe.encode(input_df.limit(0), vocabulary), vocabulary).isEmpty()
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert bpe.encode(invalid_utf8_df, vocabulary).first().token_ids == expected_ids(
        "a�"
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [None, [None], [97, -1], [256], [999], [], [97, 255, 300]]
    input_df = make_df(
        spark, "n int, token_ids array<int>", enumerate(id_lists)
    ).coalesce(1)
    decoded = (
        bpe.decode(input_df, bpe.Vocabulary(BYTE_RANKS | {b"xy": 300}))
        .orderBy("n")
        .collect()
    )
    assert [row.decoded for row in decoded] == [None] * 5 + [b"", b"a\xffxy"]


def test_query_digests_match_tiktoken(spark, expected_ids):
    input_dir, expected = data_dir("sf0.001"), []
    for doc_id, text in (
        connect_duckdb(input_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        ids = expected_ids(text)
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    result_df = queries.token_round_trip(spark, input_dir)
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 2
