import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwatch.llm.words import KeyIndex, WordSplitter

SPLITTER = WordSplitter()


@settings(deadline=None)
@given(st.lists(st.text("aAbéÉ1 _.\n\0😀語", max_size=30), max_size=5))
def test_splitter_tokenizes_and_hashes_words_consistently(texts):
    tokens, hashes = [], []
    for batch in SPLITTER.runs(texts):
        text_indices = batch.owners(np.arange(len(batch.starts)))
        spans = zip(
            text_indices,
            batch.starts - batch.offsets[text_indices],
            batch.ends - batch.offsets[text_indices],
        )
        tokens += [
            texts[text_index][start:end].lower() for text_index, start, end in spans
        ]
        hashes += batch.hashes().tolist()
    assert tokens == [
        word for text in texts for word in re.findall("[abé1]+|語", text.lower())
    ]
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_word_hash_is_independent_of_position():
    hashes = [
        batch.hashes()
        for batch in SPLITTER.runs(["word", "a " * 400_000 + "WORD", "word"])
    ]
    assert len(hashes) == 2 and hashes[0][0] == hashes[0][-1] == hashes[1][0]


@given(*[st.lists(st.sampled_from([0, 1, 7, 2**31, 2**32 - 1]), max_size=8)] * 2)
def test_key_index_finds_all_matching_pairs(keys, values):
    keys.sort()
    matches = KeyIndex(np.array(keys, np.uint32)).find(np.array(values, np.uint32))
    expected = [
        (i, j)
        for i, value in enumerate(values)
        for j, key in enumerate(keys)
        if key == value
    ]
    assert list(zip(*matches)) == expected
