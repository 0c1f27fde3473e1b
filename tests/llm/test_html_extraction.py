"""Test HTML extraction on synthetic pages, some of which are deliberately malformed."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwatch.llm import html_extraction
from cellwatch.llm.html_blocks import MAX_GAP, Block, extract_blocks
from tests.llm.corpus import prose, sentence, with_conflicting_columns
from tests.support import make_df, in_order, collect_sorted_rows

LABELLED_HTML_SCHEMA = "html string, main_text string"


def page(seed, num_paragraphs=5):
    """Generate a page in one of two layouts and return its HTML and main text."""
    rng = Random(seed)
    main_blocks = [rng.choice([prose(rng, 4), "Yes."]) for _ in range(num_paragraphs)]
    main_blocks.insert(0, sentence(rng))
    advert = f'<div class="ad">{prose(rng, 2)}</div>'
    body = f"<h1>{main_blocks[0]}</h1><p>{main_blocks[1]}</p>{advert}" + "".join(
        f"<p>{p}" for p in main_blocks[2:]
    )
    menu = '<ul><li><a href="/">Home</a><li><a href="/a">News</a></ul>'
    comments = f'<div id="comments"><div><p>{prose(rng, 9)}</p></div></div>'
    layouts = [
        f"<nav>{menu}</nav><article>{body}</article>{comments}<footer>{main_blocks[0]}</footer>",
        f'<div>{menu}</div><div class="story">{body}</div><aside>{prose(rng)}</aside>{comments}',
    ]
    return f"<title>{main_blocks[0]}</title>{rng.choice(layouts)}", "\n\n".join(
        main_blocks
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n\tb&nbsp;&amp;amp; &#233;<br>c</p>", ["a b &amp; é c"]),
        ("a<b>b</b> <i>c</i><div>d</div>e<hr>f", ["ab c", "d", "e", "f"]),
        (
            "<p><b>one<br><p>two</b> more</p></p></div>three",
            ["one", "two more", "three"],
        ),
        ("<b><p>bold</b> and plain</p>", ["bold and plain"]),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        ("a<template><p>no</p></template><svg><text>no</text></svg>b", ["ab"]),
        ('<a title="1 > 0">1 < 2</a><![odd[ ]]> fine', ["1 < 2 fine"]),
        (
            "\N{BYTE ORDER MARK}<p>&nbsp;</p><table><tr><td>a<td>b<tr><td>c",
            ["a", "b", "c"],
        ),
        (f"<p>a&#{'9' * 5000};b &#{'0' * 5000}65;", ["a�b A"]),
        (
            "one<br>\n<BR/>two<br>lines<SCRIPT>no</Script ><svg/>!<!-- no",
            ["one", "two lines!"],
        ),
    ],
    ids=range(10),
)
def test_blocks_contain_visible_text(html, texts):
    assert [block.text for block in extract_blocks(html)] == texts


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from('< > </ <! <![ -- <? & # ; p a li td div svg x = " /'.split())
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(
        block.text and 0 <= block.gap <= MAX_GAP
        for block in extract_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "unit", ["<a ", "<!--", '<a b="', "</", "<script>", "<br> ", "<b> "]
)
def test_parses_unclosed_markup_without_rescanning(unit):
    assert [block.text for block in extract_blocks("text" + unit * 100_000)] == ["text"]


def test_features_include_ancestors_in_deeply_nested_html():
    html = '<nav class="mainMenu">' + "<div><span>x</i>" * 20_000 + "</nav><p>Text."
    *nav_blocks, last_block = extract_blocks(html)
    assert len(nav_blocks) == 20_000 and {"in:nav", "within:menu"} <= set(
        nav_blocks[-1].features
    )
    assert "in:nav" not in last_block.features and last_block.gap == MAX_GAP


@pytest.mark.parametrize("length", range(1, 7))
def test_viterbi_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(size=length)
    transitions = rng.normal(size=(MAX_GAP + 1, 2, 2))
    gaps = rng.integers(MAX_GAP + 1, size=length)
    labellings = np.array(list(product((0, 1), repeat=length)))
    path_scores = labellings @ scores
    path_scores += transitions[gaps[1:], labellings[:, :-1], labellings[:, 1:]].sum(
        axis=1
    )

    crf = html_extraction.BlockCrf(
        dict(zip("abcdef", scores.tolist())), transitions.tolist()
    )
    blocks = [Block("", [name], gap) for name, gap in zip("abcdef", gaps)]
    assert crf.decode(blocks) == labellings[path_scores.argmax()].tolist()

    two_page_batch = (
        np.tile(scores, 2),
        transitions[np.tile(gaps, 2)],
        np.tile(np.arange(length), 2),
    )
    node_marginals, pair_marginals = html_extraction.compute_marginals(*two_page_batch)
    expected = np.exp(path_scores) @ labellings / np.exp(path_scores).sum()
    assert node_marginals == pytest.approx(np.tile(expected, 2))
    assert pair_marginals[:, :, 1].sum(axis=1) == pytest.approx(
        np.tile(expected[1:], 2)
    )


def test_trained_crf_extracts_text_from_unseen_and_edge_case_pages(spark):
    training_rows = [page(seed) for seed in range(40)] + [
        page(0),
        (None, ""),
        ("<p>unlabelled", None),
    ]
    model = html_extraction.fit(
        with_conflicting_columns(make_df(spark, LABELLED_HTML_SCHEMA, training_rows))
    )
    rows = [(seed, *page(seed)) for seed in range(100, 130)] + [(1, *page(1, 5000))] * 2
    rows += [
        (None, None, ""),
        (2, "", ""),
        (3, "<nav><ul><li><a>Home</a></ul></nav>", ""),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, html string, text string", rows)
    )

    extracted_df = html_extraction.extract_main_text(pages_df, model)

    assert extracted_df.columns == pages_df.drop("html").columns
    assert collect_sorted_rows(extracted_df, "page_id", "text") == in_order(
        (n, text) for n, _, text in rows
    )
    assert html_extraction.extract_main_text(pages_df.limit(0), model).isEmpty()
    assert (
        html_extraction.fit(make_df(spark, LABELLED_HTML_SCHEMA, [])).main_text(
            page(0)[0]
        )
        == ""
    )
