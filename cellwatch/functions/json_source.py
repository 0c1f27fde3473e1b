"""Extract values from a JSON object while preserving their original formatting.

Spark's JSON functions reserialize numbers and nested values, so ``0.0001`` becomes ``1.0E-4``.
Messages that quote a request need the original text, so values are sliced from the raw JSON.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a string literal, a bracket or separator, or a run of any other characters.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{}:,]|[^"\[\]{}:,]++'


def written_members(json_object: Column) -> Column:
    """Return the ``key`` and ``value`` of each member of a well-formed JSON object, in order.

    Strings are decoded, JSON null becomes SQL null, and other values keep their source text.
    """
    # Bind the tokens to a lambda argument so they are evaluated once rather than per reference.
    return F.transform(
        F.array(F.regexp_extract_all(json_object, F.lit(_JSON_TOKEN_PATTERN), 0)),
        _parse_members,
    )[0]


def get_last_member(members: Column, key: str) -> Column:
    """Return the last ``written_members`` entry with this key, or null if there is none."""
    return F.try_element_at(
        F.filter(members, lambda member: member.key == key), F.lit(-1)
    )


def _parse_members(tokens: Column) -> Column:
    def make_state(tokens_read: Column, depth: Column, boundaries: Column) -> Column:
        return F.struct(
            tokens_read.alias("read"), depth.alias("depth"), boundaries.alias("cuts")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc.depth
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        is_boundary = (acc.depth + depth == 1) | ((depth == 1) & token.isin(":", ","))
        boundaries = F.when(is_boundary, F.array_append(acc.cuts, acc.read + 1))
        return make_state(acc.read + 1, depth, boundaries.otherwise(acc.cuts))

    def extract_members(state: Column) -> Column:
        def get_fragment(index: Column) -> Column:
            start = F.get(state.cuts, index)
            stop = F.get(state.cuts, index + 1)
            return _decode_json_fragment(
                F.array_join(F.slice(tokens, start + 1, stop - start - 1), "")
            )

        def build_member(_: Column, i: Column) -> Column:
            is_key = (i % 2 == 0) & (i + 2 < F.size(state.cuts))
            return F.when(
                is_key,
                F.struct(
                    get_fragment(i).alias("key"), get_fragment(i + 1).alias("value")
                ),
            )

        return F.array_compact(F.transform(state.cuts, build_member))

    initial_state = make_state(F.lit(0), F.lit(0), F.array().cast("array<int>"))
    return F.aggregate(tokens, initial_state, consume_token, extract_members)


def _decode_json_fragment(fragment: Column) -> Column:
    text = F.btrim(fragment, F.lit(" \t\r\n"))
    is_string = text.startswith('"')
    return F.when(is_string, F.try_parse_json(text).cast("string")).when(
        text != "null", text
    )
