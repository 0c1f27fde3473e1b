"""URL filtering by host and path rules and by a blocklist of any size.

The blocklist is summarised in a bounded-size blocked Bloom filter that is broadcast to every task.
Only possible matches are shuffled for an exact join with the blocklist, so a false positive costs
a little time but never blocks a page. Everything here runs in the JVM.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.columns import sanitize_text
from cellwatch.runtime.scratch import materialize
from cellwatch.runtime.session import apply_defaults

BITS_PER_URL = 16
# Caps the filter at 32 MB. Beyond 16 million URLs, more false positives reach the exact join.
MAX_BLOCKS = 1 << 19

# A block is one cache line of eight 64-bit words. Each URL sets one bit per word.
_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]*|fbclid|gclid|msclkid|ref)(=|$)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    return F.translate(
        F.regexp_extract(url, _URL_PARTS_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, tracking parameters, and
    repeated or trailing slashes. The path is percent-decoded and query parameters are sorted.
    """
    host = F.regexp_replace(
        extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", ""
    )
    escaped = F.replace(extract_path(url), F.lit("+"), F.lit("%2B"))
    path = F.coalesce(F.try_url_decode(escaped), extract_path(url))
    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    parameters = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        extract_host(url) != "",
        F.concat_ws("?", F.concat_ws("/", host, segments), query),
    )


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("canonical"), F.lit(blocks))


def _bits() -> dict[str, Column]:
    """Return a canonical URL's single-bit mask for each word of its Bloom filter block."""
    url_hash = F.xxhash64(F.lit("bits"), "canonical")
    positions = [
        F.shiftright(url_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    ]
    one = F.lit(1).cast("long")
    return {
        word: F.call_function("shiftleft", one, position)
        for word, position in zip(_WORD_COLUMNS, positions)
    }


def probe_bloom_filter(
    urls: DataFrame, blocked_urls: DataFrame, blocks: int
) -> DataFrame:
    """Add ``possible`` to ``urls``, which is always true if ``canonical`` is in ``blocked_urls``.

    The Bloom filter is built by aggregation and broadcast as a table of at most ``blocks`` rows.
    """
    bloom = blocked_urls.groupBy(_block(blocks).alias("block")).agg(
        *[F.bit_or(bit).alias(word) for word, bit in _bits().items()]
    )
    probed = urls.join(F.broadcast(bloom), _block(blocks) == F.col("block"), "left")
    all_bits_set = reduce(
        and_, [F.col(word).bitwiseAND(bit) != 0 for word, bit in _bits().items()]
    )
    might_contain = F.col("canonical").isNotNull() & F.coalesce(
        all_bits_set, F.lit(False)
    )
    return probed.select(*urls.columns, might_contain.alias("possible"))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("says"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name: string, says: string>"))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = BITS_PER_URL,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical`` and ``listed``.

    The longest matching rule takes precedence, with ties going to the earlier rule. If none
    matches, a page is blocked when its canonical URL equals that of a ``url`` in ``blocklist``.
    A URL that is null or lacks ``://`` gets an empty host and path and is allowed; such entries
    in the blocklist are ignored.
    """
    apply_defaults(pages.sparkSession)
    url = sanitize_text("url")
    canonical = canonicalize_url(url).alias("canonical")
    blocked_urls = materialize(blocklist.select(canonical).distinct()).dropna()
    blocks = min(
        max(
            math.ceil(blocked_urls.count() * bits_per_url / (64 * len(_WORD_COLUMNS))),
            1,
        ),
        max_blocks,
    )

    url_parts = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical,
    )
    probed = materialize(
        probe_bloom_filter(pages.select("page_id", *url_parts), blocked_urls, blocks)
    )
    blocklist_lookup = blocked_urls.withColumn("listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    checked = probed.filter("possible").join(blocklist_lookup, "canonical", "left")
    all_pages = checked.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    )

    rule = _match_longest_rule(rules)
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    return all_pages.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["says"], blocklist_verdict).alias("verdict"),
        "canonical",
        F.col("listed").isNotNull().alias("listed"),
    )
