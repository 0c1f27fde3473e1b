import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwatch.llm import pieces

FRAGMENTS = [*"''''   stmdrevlS1²\n\t\x1c\x85\xa0　.é語😀\0", "'re", "'ll", "́"]


@pytest.fixture(scope="module")
def split():
    return pieces.make_pretokenizer()


@settings(deadline=None, max_examples=600)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_batch_pretokenization_matches_regex(split, texts):
    expected = [
        [p.encode() for p in regex.findall(pieces.SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert split(texts).to_pylist() == expected


def test_pretokens_do_not_cross_text_boundaries(split):
    texts = ["a", "b'", "s ", "", "c'r", "e  ", "1"]
    assert split(texts).to_pylist() == [
        [b"a"],
        [b"b", b"'"],
        [b"s", b" "],
        [],
        [b"c", b"'", b"r"],
        [b"e", b"  "],
        [b"1"],
    ]


def test_custom_pattern_returns_full_matches():
    split = pieces.make_pretokenizer(r"(\p{N}){1,3}|\p{L}+")
    assert split(["12345 é", ""]).to_pylist() == [[b"123", b"45", "é".encode()], []]
