import re
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellwatch.llm import queries, simhash
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import data_dir, connect_duckdb, make_df, collect_sorted_rows


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(nodes, edges):
    """Map each node to the smallest node in its connected component using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@settings(deadline=None)
@given(st.text("aAÉé \n\x0b\xa0\x1c", max_size=40))
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint(
        text.encode()
    ) % 2**64 == compute_reference_fingerprint(text)


def test_fingerprint_uses_all_shingles_of_long_text():
    text = "same " * 70_000 + "other " * 70_050
    assert simhash.fingerprint(text.encode()) == simhash.fingerprint(b"other " * 4)


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(4, simhash.TILE_SIZE), (4, 5), (7, 6), (0, 5)]
)
def test_tiled_comparison_matches_brute_force_components(spark, radius, tile_size):
    rng = Random(radius)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, 2**radius - 1, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(300):
        values.append(
            flip_random_bits(rng.choice(values), rng.choice([1, radius, radius + 1]))
        )
    values += [flip_random_bits(values[5], 3) for _ in range(200)]
    fingerprints = {(value + 2**63) % 2**64 - 2**63: value for value in values}

    input_df = make_df(
        spark, "fingerprint long", [(signed,) for signed in fingerprints]
    ).repartition(3)
    edges = simhash.find_spanning_edges(input_df, radius, tile_size).collect()

    assert groups(fingerprints, edges) == groups(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


@pytest.mark.parametrize(
    ("corpus", "copies"), [(10**3, 1), (10**6, 5), (10**9, 15), (10**11, 35)]
)
def test_near_duplicates_share_lsh_bucket_at_any_corpus_size(spark, corpus, copies):
    flip_mask_sql = " ^ ".join(f"shiftleft(1L, hash(id, {n}))" for n in range(4))
    buckets = simhash._lsh_buckets(corpus, 4, 4096)
    pairs_df = (
        spark.range(5000)
        .withColumn("fingerprint", F.xxhash64("id"))
        .select(
            buckets.alias("own"),
            F.expr(f"fingerprint ^ {flip_mask_sql}").alias("fingerprint"),
        )
    )
    overlaps_df = pairs_df.select(
        F.size("own"), F.arrays_overlap("own", buckets)
    ).distinct()
    assert collect_sorted_rows(overlaps_df) == [(copies, True)]


def test_clique_produces_far_fewer_edges_than_pairs(spark):
    clique = [(1 << a | 1 << b,) for a in range(63) for b in range(a)]
    edges_df = simhash.find_spanning_edges(make_df(spark, "fingerprint long", clique))
    assert edges_df.count() < 3 * len(clique)


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    long_text, short_text, unrelated_text = (
        prose(Random(size), size) for size in (20_000, 5, 6)
    )
    mixed_case_text = short_text.replace("a", "A")
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text),
        (7, short_text),
        (7, short_text),
        (8, mixed_case_text),
    ]
    rows += [
        (2, None),
        (3, ""),
        (1, " \n"),
        (None, unrelated_text),
        (None, unrelated_text),
        (9, "another text"),
    ]
    input_df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))

    assert collect_sorted_rows(
        simhash.find_near_duplicate_groups(input_df), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, None), (None, 4), (1, 1), (2, 1), (3, 1), (4, 4)],
        *[(7, 7), (7, 7), (8, 7), (9, 4), (9, 9)],
    ]
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[n] for n in (9, 8, 1, 3, 11)
    ]
    assert simhash.drop_near_duplicates(input_df.limit(0)).isEmpty()


def test_query_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    texts = (
        connect_duckdb(input_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts
    }
    component_ids = groups(fingerprints, find_pairs_within_radius(fingerprints, 4))
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, input_dir)) == expected
    )
