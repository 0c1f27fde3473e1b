"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from cellwatch.llm import url_filter
from cellwatch.llm.url_filter import Rule
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_executed_plan, make_df, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "com"),
]


def test_equivalent_urls_have_same_canonical_form(spark):
    expected = {
        "https://a.test/x/y?a=1&b=2": "a.test/x/y?a=1&b=2",
        "HTTP://me@WWW.A.test.:80//x/./%79/?utm_source=z&b=2&a=1#top": "a.test/x/y?a=1&b=2",
        "http://a.test:8080/X+y/100%?refer=1": "a.test:8080/X+y/100%?refer=1",
        "http://a.test/?ref=feed": "a.test",
        "a.test/x": None,
        "file:///x": None,
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected])
    assert (
        dict(urls_df.select("url", url_filter.canonicalize_url(F.col("url"))).collect())
        == expected
    )


def test_classification_uses_longest_matching_rule_then_blocklist(spark):
    cases = {
        "http://a.Example.COM/en/x?y": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/#a": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://listed.com?to=http://b/c": ("listed.com", "", None, "block"),
        "http://listed.com/": ("listed.com", "/", "com/", "allow"),
        "http://É.test/bad": ("É.test", "/bad", None, "block"),
        "http://É.test/bad/not": ("É.test", "/bad/not", None, "allow"),
        "http://a.test/"
        + "x/" * 100_000: ("a.test", "/" + "x/" * 100_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocked_urls = [
        "https://É.test/bad/",
        "ftp://www.É.test/bad",
        "https://listed.com",
        "junk",
        None,
    ]
    blocked_urls.append("https://listed.com/?to=http://b/c")
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, [*enumerate(cases), (None, None)] * 2)
    )
    blocklist_df = with_conflicting_columns(
        make_df(spark, "url string", [(url,) for url in blocked_urls])
    )

    classified_df = url_filter.classify_urls(pages_df, blocklist_df, RULES)

    expected = [
        (None, "", "", None, "allow"),
        *((n, *row) for n, row in enumerate(cases.values())),
    ]
    assert collect_sorted_rows(classified_df.drop("canonical", "listed")) == [
        row for row in expected for _ in "12"
    ]
    assert url_filter.classify_urls(pages_df.limit(0), blocklist_df, RULES).isEmpty()
    assert (
        url_filter.classify_urls(pages_df, blocklist_df.limit(0))
        .filter("verdict <> 'allow'")
        .isEmpty()
    )


@pytest.mark.parametrize("max_blocks", [1, url_filter.MAX_BLOCKS])
def test_join_removes_bloom_filter_false_positives(spark, max_blocks):
    pages_df = spark.range(6000).selectExpr(
        "id AS page_id", "concat('http://a.test/', id) AS url"
    )
    classified_df = url_filter.classify_urls(
        pages_df, pages_df.filter("page_id % 3 = 0"), max_blocks=max_blocks
    )
    assert collect_sorted_rows(classified_df, "page_id", "listed") == [
        (n, n % 3 == 0) for n in range(6000)
    ]
    assert "HashJoin" in get_executed_plan(
        classified_df
    ) and "Python" not in get_executed_plan(classified_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(100_000).selectExpr(
        "id < 8000 AS known", "'a.test/' || id AS canonical"
    )
    probed_df = url_filter.probe_bloom_filter(
        urls_df, urls_df.filter("known"), blocks=8000 * 16 // 512
    )
    hit_rates = dict(
        probed_df.groupBy("known").agg(F.avg(F.col("possible").cast("int"))).collect()
    )
    assert hit_rates[True] == 1 and 0 < hit_rates[False] < 0.003
