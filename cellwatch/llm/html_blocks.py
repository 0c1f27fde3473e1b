"""Parse an HTML page into a sequence of leaf text blocks with named features.

A leaf block is the text between two block-level tags. The parser tolerates unclosed and unmatched
tags, and runs in time linear in the page size regardless of nesting depth.
"""

import re
from bisect import bisect
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML element categories: block-level, void (no end tag), and ignored (no visible text).
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset("select svg template".split())
# Raw text elements have no visible text or child tags. Each is skipped up to its end tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style textarea title".split()
}
# Matches a comment, tag or declaration. Unterminated markup extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !(?=--).*?(?:-->|\Z)
        | (?P<ends>/?) (?P<tag>[A-Za-z][^\s/>]*+)
          (?P<attributes> (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) >?
        | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden", re.IGNORECASE)
# Open blocks that each start tag implicitly closes. Any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tag names and class, id and role keywords, grouped by the page region they usually indicate.
_REGION_KEYWORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "header": "banner brand head header logo masthead top topbar",
    "details": "author byline date meta tags",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "side": "aside complementary popular rail recommended related side sidebar teaser widget",
    "form": "button form label login newsletter search share signup social subscribe",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "comments": "comment comments discussion feedback replies reply respond responses thread",
}
_REGION_BY_KEYWORD = {
    word: region for region, words in _REGION_KEYWORDS.items() for word in words.split()
}
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and thousands would make ``unescape`` raise.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
# Keywords common in the short boilerplate blocks around an article.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(advertisement|comments?|cookies?|copyright|log in|newsletter|privacy|related|reply|"
    r"rights reserved|said|says|share|sign up|sponsored|subscribe|wrote)\b"
)
_LINE_BREAK = "\N{LINE SEPARATOR}"

# The gap between adjacent blocks is their DOM tree distance minus the distance between siblings.
# The maximum value is reserved for blocks in different page regions.
MAX_GAP = 4


class Block(NamedTuple):
    text: str
    features: list[str]
    gap: int


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    # The nearest block-level ancestor and the block-level nesting depth.
    outer: "_Element | None"
    depth: int
    # Context features of this element and its ancestors, and the innermost region they indicate.
    context: frozenset[str]
    region: str
    first_leaf: int
    end_leaf: float = float("inf")

    @property
    def block(self) -> "_Element":
        return self if self.tag in _BLOCK_TAGS or self.outer is None else self.outer

    def holds(self, leaf_index: int) -> bool:
        return self.first_leaf <= leaf_index < self.end_leaf


class _Leaf(NamedTuple):
    text: str
    link_share: float
    element: _Element
    context: frozenset[str]
    gap: int

    @property
    def container(self) -> _Element:
        """The element containing this leaf and its siblings."""
        is_only_leaf = self.element.end_leaf - self.element.first_leaf == 1
        return (
            self.element.outer if is_only_leaf and self.element.outer else self.element
        )


class _LeafCollector:
    """Single-page parser that tracks open elements and collects leaf blocks."""

    def __init__(self) -> None:
        self.leaves: list[_Leaf] = []
        self._stack = [_Element("", None, 0, frozenset(), "none", 0)]
        self._open: defaultdict[str, int] = defaultdict(int)
        self._runs: list[tuple[str, _Element]] = []
        self._shallowest = 0

    def read(self, html: str) -> list[_Leaf]:
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position, (end_slash, tag, attributes) = markup.end(), markup.groups()
            if end_slash:
                self._end(tag.lower())
            elif tag and (
                end_pattern := _RAW_TEXT_END_PATTERNS.get(tag := tag.lower())
            ):
                position = end_pattern.search(html, position).start()
            elif tag:
                self._start(tag, attributes)
        self._text(html[position:])
        while len(self._stack) > 1:
            self._pop()
        self._end_leaf()
        return self.leaves

    def _text(self, text: str) -> None:
        if "unseen" not in self._stack[-1].context:
            self._runs.append((unescape(text), self._stack[-1]))

    def _line_break(self) -> None:
        """Treat one ``br`` as whitespace and two as a paragraph break, for pages without ``p``."""
        last_text = next(
            (text for text, _ in reversed(self._runs) if text.strip(" \t\r\n")), None
        )
        if last_text == _LINE_BREAK:
            self._end_leaf()
        self._text(_LINE_BREAK)

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS and "unseen" not in self._stack[-1].context:
            self._end_leaf()
            while (
                open_tag := self._stack[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        parent = self._stack[-1]
        features, region = _get_tag_context(tag, attributes)
        context = (
            parent.context if features <= parent.context else parent.context | features
        )
        depth = parent.depth + (tag in _BLOCK_TAGS)
        region = region or parent.region
        self._stack.append(
            _Element(tag, parent.block, depth, context, region, len(self.leaves))
        )
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._open[tag]:
            if tag in _BLOCK_TAGS and "unseen" not in self._stack[-1].context:
                self._end_leaf()
            return
        # Closing an inline element does not close the blocks opened inside it.
        is_inline = tag not in _BLOCK_TAGS and tag not in _IGNORED_TAGS and tag != "a"
        while (
            not (is_inline and self._stack[-1].tag in _BLOCK_TAGS)
            and self._pop().tag != tag
        ):
            pass

    def _pop(self) -> _Element:
        element = self._stack[-1]
        if element.tag in _BLOCK_TAGS and "unseen" not in element.context:
            self._end_leaf()
        self._stack.pop()
        self._open[element.tag] -= 1
        self._shallowest = min(self._shallowest, self._stack[-1].depth)
        element.end_leaf = len(self.leaves)
        return element

    def _end_leaf(self) -> None:
        runs, self._runs = self._runs, []
        if not runs or not (
            text := " ".join("".join([data for data, _ in runs]).split())
        ):
            return
        nonblank_runs = [
            (size, element) for data, element in runs if (size := len(data.strip()))
        ]
        link_chars = sum(
            size for size, element in nonblank_runs if "in:a" in element.context
        )
        context = frozenset.intersection(
            *(element.context for _, element in nonblank_runs)
        )
        element = nonblank_runs[0][1].block
        prev_element = self.leaves[-1].element if self.leaves else element
        distance = max(prev_element.depth + element.depth - 2 * self._shallowest - 2, 0)
        gap = (
            min(distance, MAX_GAP - 1)
            if prev_element.region == element.region
            else MAX_GAP
        )
        self._shallowest = element.depth
        self.leaves.append(
            _Leaf(
                text,
                link_chars / sum(n for n, _ in nonblank_runs),
                element,
                context,
                gap,
            )
        )


def _get_tag_context(tag: str, attributes: str) -> tuple[set[str], str | None]:
    """Return the context features a tag adds to its subtree, and its most specific region."""
    if tag in _IGNORED_TAGS:
        return {"unseen"}, None
    if tag in ("html", "head", "body"):
        return set(), None
    is_link = tag == "a" and "href" in attributes.lower()
    features = {f"in:{tag}"} if tag in _BLOCK_TAGS or is_link else set()
    region = _REGION_BY_KEYWORD.get(tag)
    if attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        values = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
            features.add("hidden")
        identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
        matched_regions = {
            region,
            *(
                _REGION_BY_KEYWORD.get(word.lower())
                for word in _IDENTIFIER_WORD_PATTERN.findall(identifiers)
            ),
        }
        region = next(
            (
                region
                for region in reversed(_REGION_KEYWORDS)
                if region in matched_regions
            ),
            None,
        )
    return features | {f"within:{region}"} if region else features, region


def extract_blocks(html: str) -> list[Block]:
    """Return the leaf blocks in document order, with entities decoded and whitespace collapsed."""
    html = _OVERLONG_CHARREF_PATTERN.sub(
        r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")
    )
    leaves = _LeafCollector().read(html)
    return [
        Block(
            leaf.text,
            [*sorted(leaf.context), *_text_features(leaf), *position_features],
            leaf.gap,
        )
        for leaf, position_features in zip(leaves, _position_features(leaves))
    ]


def _text_features(leaf: _Leaf) -> list[str]:
    return [
        f"tag:{leaf.element.tag}",
        f"region:{leaf.element.region}",
        f"length:{bisect((12, 30, 80, 200, 500), len(leaf.text))}",
        f"links:{bisect((0.01, 0.4, 0.8), leaf.link_share)}",
        f"sentence:{leaf.text[-1] in '.!?…。'}",
        f"furniture:{len(leaf.text) < 200 and bool(_BOILERPLATE_PATTERN.search(leaf.text.lower()))}",
    ]


def _position_features(leaves: list[_Leaf]) -> list[list[str]]:
    """Return each leaf's position features relative to the headline and main content container."""
    prose_scores: Counter[_Element] = Counter()
    for leaf in leaves:
        is_likely_content = leaf.element.region in ("content", "none")
        is_likely_content &= "within:comments" not in leaf.context
        prose_scores[leaf.container] += (
            len(leaf.text) * (1 - leaf.link_share) * (1 if is_likely_content else 0.01)
        )
    if not prose_scores:
        return []
    main_container, max_score = prose_scores.most_common(1)[0]
    h1_indices = [i for i, leaf in enumerate(leaves) if leaf.element.tag == "h1"]
    headline_index = min(
        h1_indices, key=lambda i: abs(i - main_container.first_leaf), default=None
    )

    def get_leaf_features(i: int, leaf: _Leaf) -> list[str]:
        main_relation = _relative_position(i, leaf, main_container)
        headline_relation = (
            "none"
            if headline_index is None
            else _relative_position(i, leaf, leaves[headline_index].container)
        )
        headline_relation = "itself" if i == headline_index else headline_relation
        # Ignore regions shared with the main container, such as a form wrapping the whole page.
        regions = {
            feature
            for feature in leaf.context - main_container.context
            if feature.startswith("within:")
        }
        return [
            f"set apart:{bool(regions - {'within:content'})}",
            f"core:{main_relation}",
            f"headline:{headline_relation}",
            f"core and headline:{main_relation} {headline_relation}",
            f"prose:{bisect((0.02, 0.1, 0.4), prose_scores[leaf.container] / (max_score or 1))}",
        ]

    return [get_leaf_features(i, leaf) for i, leaf in enumerate(leaves)]


def _relative_position(leaf_index: int, leaf: _Leaf, element: _Element) -> str:
    if element.holds(leaf_index):
        return "child" if leaf.container is element else "inside"
    return "before" if leaf_index < element.first_leaf else "after"
