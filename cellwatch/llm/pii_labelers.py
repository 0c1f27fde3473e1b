"""PII candidate patterns and labeling functions for weak supervision.

Four PII kinds have strict formats, so a valid match is always accepted. For the other kinds, a
match is only a candidate, on which three labelers vote positive, vote negative or abstain: one
uses a regex or checksum, one a gazetteer, and one the preceding words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple
from zlib import crc32

import regex

FEATURE_BUCKETS = 1 << 12
LABELERS = ("pattern", "gazetteer", "context")

_CONTEXT_CHARACTERS = 32
_WORD_PATTERN = regex.compile(r"\p{L}+")
_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]")
_WORD_SHAPE_PATTERN = regex.compile(r"(?P<X>\p{Lu}+)|(?P<x>\p{L}+)|(?P<d>[0-9]+)")

Labeler = Callable[[str], int]


def _extract_digits(span: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", span)


def _is_ip(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(span: str) -> bool:
    digits = _extract_digits(span)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _vote_on_iban_checksum(span: str) -> int:
    iban = span.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 1 if int(number) % 97 == 1 else -1


def make_pattern_labeler(
    positive_pattern: str, negative_pattern: str = "(?!)"
) -> Labeler:
    """Build a labeler that votes -1 on a negative match, else 1 on a positive match, else 0."""
    search_positive = regex.compile(positive_pattern).search
    search_negative = regex.compile(negative_pattern).search
    return lambda span: (
        -1 if search_negative(span) else int(bool(search_positive(span)))
    )


def make_keyword_labeler(
    positive_keywords: str,
    negative_keywords: str = "",
    token: str = _WORD_PATTERN.pattern,
) -> Labeler:
    """Build a keyword labeler over lowercased tokens. It abstains unless exactly one list matches."""
    positive_set = set(positive_keywords.split())
    negative_set = set(negative_keywords.split())
    tokenize = regex.compile(token).findall

    def vote(text: str) -> int:
        token_set = set(tokenize(text.lower()))
        return bool(token_set & positive_set) - bool(token_set & negative_set)

    return vote


@dataclass(frozen=True)
class PiiKind:
    """A PII category. Its ``pattern`` only runs on texts that match the ``needs`` prefilter.

    Strict kinds define a validator, ``valid``. Other kinds define three ``labelers`` and a
    ``prior``, the probability that a candidate is PII before any votes are counted.
    """

    name: str
    needs: regex.Pattern
    pattern: regex.Pattern
    valid: Callable[[str], bool] | None = None
    labelers: tuple[Labeler, Labeler, Labeler] | None = None
    prior: float = 0.25


_DIGIT_PATTERN = regex.compile("[0-9]")

# (*SKIP) resumes after a run that failed to match, giving the same matches without quadratic retries.
STRICT_KINDS = (
    PiiKind(
        "email",
        regex.compile("@"),
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        valid=bool,
    ),
    PiiKind(
        "ip",
        _DIGIT_PATTERN,
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
        valid=_is_ip,
    ),
    PiiKind(
        "card",
        _DIGIT_PATTERN,
        regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
        valid=_is_card,
    ),
    PiiKind(
        "phone",
        _DIGIT_PATTERN,
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        valid=lambda span: 9 <= len(_extract_digits(span)) <= 15,
    ),
)

# Gazetteers: common given names and surnames, and capitalised words that are not personal names.
_FIRST_NAMES = (
    "james john robert michael david william richard thomas daniel paul peter mary patricia linda "
    "jennifer elizabeth susan sarah karen emma jane alice laura anna maria hans klaus stefan "
    "ursula sabine jean pierre michel marie sophie camille josé juan carlos luis carmen lucía wei "
    "ahmed mohammed fatima priya smith johnson williams jones miller davis wilson taylor doe "
    "müller schmidt schneider fischer weber martin bernard dubois dupont garcía garcia rodríguez "
    "martínez lópez wang chen kim nguyen singh patel"
)
_NAME_STOPWORDS = (
    "the a an and of in on at for this that dear new north south east west united street road "
    "avenue university institute company bank city general public license licence version der die "
    "das und le la les et el los las"
)
_STREET_SUFFIXES = (
    "street st avenue ave road rd boulevard blvd lane drive way court place square"
)

VOTED_KINDS = (
    PiiKind(
        "name",
        regex.compile(" "),
        # Use a lookahead so that every adjacent pair of capitalised words is a candidate.
        regex.compile(
            r"\p{Lu}(?<!\w.)\p{Ll}++ (?=(?P<rest>(?:\p{Lu}\. |O'|Mc)?\p{Lu}\p{Ll}++))"
        ),
        labelers=(
            make_pattern_labeler(
                r" (\p{Lu}\.|O'|Mc)|(son|sen|mann|ski|ova)$", r"^\w{16}|\w{20}$"
            ),
            make_keyword_labeler(_FIRST_NAMES, _NAME_STOPWORDS),
            make_keyword_labeler(
                "mr mrs ms dr prof herr frau mme señor señora name named patient customer "
                "contact signed regards sincerely dear",
                "hotel city river airport museum",
            ),
        ),
        prior=0.2,
    ),
    PiiKind(
        "address",
        _DIGIT_PATTERN,
        regex.compile(
            r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}(?:, \p{Lu}[\p{L} ,]{2,30} [0-9]{5}\b)?"
        ),
        labelers=(
            make_pattern_labeler(r"[0-9]{5}$", r"^(0|(19|20)[0-9]{2} )"),
            make_keyword_labeler(_STREET_SUFFIXES, "million billion percent years"),
            make_keyword_labeler(
                "address lives living resides ship deliver home",
                "page chapter figure top",
            ),
        ),
        prior=0.2,
    ),
    PiiKind(
        "local_phone",
        _DIGIT_PATTERN,
        regex.compile(
            r"(?<![\w.+-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
            r"|0[0-9]{1,4}(?:[ /.-][0-9]{2,8}){1,4})(?![\w-])"
        ),
        labelers=(
            make_pattern_labeler(
                r"^(\([2-9]..\) ?|[2-9]..-)[2-9]..-|^0(\D?\d){9,10}$", r"^(\D*\d){0,8}$"
            ),
            # Major city and mobile area codes vote positive; toll-free prefixes vote negative.
            make_keyword_labeler(
                "202 212 213 305 312 415 617 713 020 030 040 089 01 06 07",
                "800 833 844 855 866 877 888 0800",
                r"^\(?([0-9]+)",
            ),
            make_keyword_labeler(
                "call phone telephone tel mobile cell fax telefon téléphone teléfono",
                "order invoice isbn part serial tracking",
            ),
        ),
    ),
    PiiKind(
        "national_id",
        _DIGIT_PATTERN,
        regex.compile(r"(?<![\w.-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])"),
        labelers=(
            make_pattern_labeler("-", r"^(000|666|9)|^....00|0000$"),
            # Sample SSNs published in advertisements and forms.
            make_keyword_labeler("", "078-05-1120 219-09-9999", r".+"),
            make_keyword_labeler(
                "ssn social security taxpayer",
                "order invoice isbn part serial tracking",
            ),
        ),
    ),
    PiiKind(
        "bank_account",
        _DIGIT_PATTERN,
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        labelers=(
            _vote_on_iban_checksum,
            make_keyword_labeler(
                "at be ch cz de dk es fi fr gb ie it lu nl no pl pt se", token=r"^.."
            ),
            make_keyword_labeler(
                "iban account konto compte cuenta transfer", "tracking serial flight"
            ),
        ),
    ),
    PiiKind(
        "birth_date",
        _DIGIT_PATTERN,
        regex.compile(
            r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}"
            r"|[0-9]{1,2}(?:[./][0-9]{1,2}[./]| \p{Lu}\p{Ll}{2,8} )[0-9]{4})(?![\w/-])"
        ),
        labelers=(
            make_pattern_labeler(r"\b19[2-9][0-9]\b", r"\b(?!19|20)[0-9]{4}\b"),
            # Sentinel values commonly used for missing dates.
            make_keyword_labeler(
                "", "1900-01-01 1970-01-01 01/01/1900 01/01/1970", r".+"
            ),
            make_keyword_labeler(
                "born birth birthday dob geboren naissance nacimiento",
                "published updated posted released founded retrieved",
            ),
        ),
        prior=0.2,
    ),
    PiiKind(
        "credential",
        _DIGIT_PATTERN,
        regex.compile(r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{12,}+"),
        labelers=(
            make_pattern_labeler(
                r"^([0-9a-f]{16,}|[A-Z0-9]{20}|\w{32,})$",
                r"^[0-9_-]+$|[a-z]{3}-[a-z]{3}",
            ),
            # Well-known access key prefixes.
            make_keyword_labeler(
                "akia asia ghp_ gho_ xoxb xoxp aiza sk_l", token=r"^.{4}"
            ),
            make_keyword_labeler(
                "password passwd pwd secret token key bearer passwort contraseña",
                "commit checksum sha md hash digest uuid",
            ),
        ),
    ),
)

KINDS = STRICT_KINDS + VOTED_KINDS


class Candidate(NamedTuple):
    """A span with code point offsets. ``kind`` indexes ``KINDS``; strict kinds have no votes."""

    start: int
    kind: int
    end: int
    votes: list[int] | None = None
    features: list[int] | None = None


def candidates(text: str) -> list[Candidate]:
    """Return valid strict spans, plus the candidates of other kinds that do not overlap them."""
    prefilter_matches = {
        prefilter: prefilter.search(text)
        for prefilter in {kind.needs for kind in KINDS}
    }
    matches = [
        (kind, Candidate(start, kind_index, end))
        for kind_index, kind in enumerate(KINDS)
        if prefilter_matches[kind.needs]
        for start, end in _iter_match_spans(kind.pattern, text)
    ]
    strict_spans = sorted(
        c for kind, c in matches if kind.valid and kind.valid(text[c.start : c.end])
    )
    starts = [c.start for c in strict_spans]
    max_ends = [0, *accumulate((c.end for c in strict_spans), max)]
    return strict_spans + [
        _with_votes_and_features(kind, c, text)
        for kind, c in matches
        if kind.labelers and max_ends[bisect_left(starts, c.end)] <= c.start
    ]


def _iter_match_spans(pattern: regex.Pattern, text: str) -> Iterator[tuple[int, int]]:
    end_group = pattern.groupindex.get("rest", 0)
    return (
        (match.start(), match.end(end_group))
        for match in pattern.finditer(text, concurrent=False)
    )


def _with_votes_and_features(
    kind: PiiKind, candidate: Candidate, text: str
) -> Candidate:
    span = text[candidate.start : candidate.end]
    left_context = text[
        max(candidate.start - _CONTEXT_CHARACTERS, 0) : candidate.start
    ].lower()
    right_context = text[candidate.end : candidate.end + _CONTEXT_CHARACTERS].lower()
    votes = [
        labeler(snippet)
        for labeler, snippet in zip(kind.labelers, (span, span, left_context))
    ]
    features = [
        "any",
        f"shape {_WORD_SHAPE_PATTERN.sub(lambda match: match.lastgroup, span)}",
        f"length {len(span).bit_length()}",
        *(f"{name} {vote}" for name, vote in zip(LABELERS, votes)),
        *(f"after {word}" for word in _WORD_PATTERN.findall(left_context)[-2:]),
        *(f"before {word}" for word in _WORD_PATTERN.findall(right_context)[:1]),
    ]
    buckets = [
        crc32(f"{kind.name} {feature}".encode()) % FEATURE_BUCKETS
        for feature in features
    ]
    return candidate._replace(votes=votes, features=buckets)
