"""SimHash near-duplicate detection, using exact tile-by-tile comparison to find every match.

Distinct fingerprints are packed into bounded-size tiles with the same popcount. Comparing two
tiles takes one XOR and one popcount per pair of fingerprints. Tiles whose popcounts differ by more
than the Hamming radius cannot contain a match and are never joined.

Pruning by popcount alone would leave over half of all pairs, so tiles are built within LSH buckets
of a few thousand fingerprints. Any two matching fingerprints share at least one bucket, so there
are no false negatives, and the cost scales with corpus size rather than quadratically.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellwatch.llm.columns import (
    make_batch_udf,
    row_key,
    unique_column_name,
    sanitize_text,
)
from cellwatch.operators.graph import connected_components
from cellwatch.runtime.scratch import materialize
from cellwatch.runtime.session import apply_defaults

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TILE_SIZE = 1024

_SEED = 42
_TILES_PER_BUCKET = 4
_MAX_REPLICATION = 200
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote over the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle. A text without words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest id in the document's connected component. Null and empty texts have fingerprint 0 and
    therefore form one group. ``component_id`` is null only if every id in the group is null.
    """
    grouped = _with_representatives(documents, shingle_words, radius, tile_size)
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group, dropping its exact duplicates too."""
    key_col = unique_column_name(documents, "document")
    grouped = _with_representatives(documents, shingle_words, radius, tile_size)
    duplicate_keys = materialize(
        grouped.groupBy(
            F.col("key").alias(key_col), F.expr("key = leader.key").alias("leads")
        )
        .count()
        .filter("NOT leads OR count > 1")
    )
    keyed = documents.withColumn(key_col, row_key())
    deduplicated = keyed.join(duplicate_keys, key_col, "left_anti")
    repeated_representatives = duplicate_keys.filter("leads")
    if not repeated_representatives.isEmpty():
        deduplicated = deduplicated.union(
            keyed.join(repeated_representatives, key_col, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


def _with_representatives(
    documents: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    spark = documents.sparkSession
    apply_defaults(spark)
    fingerprint_udf = make_batch_udf(
        spark, lambda texts: [fingerprint(t, shingle_words) for t in texts], "long"
    )
    fingerprinted = materialize(
        documents.select(
            "doc_id",
            row_key().alias("key"),
            fingerprint_udf(sanitize_text().cast("binary")).alias("fingerprint"),
        )
    )
    # Deduplicate by fingerprint so that later stages process identical texts only once.
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), radius, tile_size)
    )
    with_roots = distinct.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = materialize(
        with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    return fingerprinted.join(
        with_roots.drop("leader").join(representatives, "root"), "fingerprint"
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that span each connected component.

    A pair of tiles yields fewer edges than it has fingerprints, even if they all match.
    """
    if not 0 <= radius <= 64:
        raise ValueError("the radius must be from 0 to 64 bits")
    buckets = _lsh_buckets(fingerprints.count(), radius, tile_size * _TILES_PER_BUCKET)
    bucketed = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(buckets).alias("shelf"),
    )
    # Near-duplicates skew the buckets, so split oversized groups into as many tiles as needed.
    skewed_groups = materialize(
        bucketed.groupBy("shelf", "ones")
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter(F.col("tiles") > 1)
    )
    tile_count = F.coalesce("tiles", F.lit(1))
    tiles = materialize(
        bucketed.join(skewed_groups, ["shelf", "ones"], "left")
        .groupBy(
            "shelf", "ones", F.pmod(F.xxhash64("fingerprint"), tile_count).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    # Pair each tile with itself, later tiles of equal popcount, and those up to ``radius`` higher.
    first_tile = F.when(F.col("more") == 0, F.col("tile")).otherwise(0)
    probes = (
        tiles.withColumn("more", F.explode(F.sequence(F.lit(0), F.lit(radius))))
        .withColumn("ones", F.col("ones") + F.col("more"))
        .join(skewed_groups, ["shelf", "ones"], "left")
        .select(
            "shelf",
            "ones",
            F.explode(F.sequence(first_tile, tile_count - 1)).alias("tile"),
            F.col("members").alias("visitors"),
        )
    )
    tile_pairs = probes.join(tiles, ["shelf", "ones", "tile"]).select(
        "members", "visitors"
    )
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "one long, other long"
    )


def _lsh_buckets(num_fingerprints: int, radius: int, bucket_size: int) -> Column:
    """Return a fingerprint's bucket ids, one per combination of bands that a match could share.

    With ``radius + k`` bands, fingerprints within the radius agree on at least ``k``. A larger
    ``k`` means more replication but smaller buckets; the value that minimises comparisons is used.
    """

    def estimate_comparisons(k: int) -> float:
        replication = math.comb(radius + k, k)
        key_bits = k * (64 // max(radius + k, 1))
        return (
            replication * max(bucket_size, num_fingerprints >> key_bits)
            if replication <= _MAX_REPLICATION
            else math.inf
        )

    num_buckets = max(1, math.ceil(num_fingerprints / bucket_size))
    bands_per_key = min(range(8), key=estimate_comparisons)
    num_bands = radius + bands_per_key
    band_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    key_masks = np.array(
        [sum(masks) for masks in combinations(band_masks, bands_per_key)], np.uint64
    )
    keys = [
        F.col("fingerprint").bitwiseAND(mask)
        for mask in key_masks.view(np.int64).tolist()
    ]
    return F.array(
        *[
            F.pmod(F.xxhash64(key), num_buckets) + i * num_buckets
            for i, key in enumerate(keys)
        ]
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        for pair in zip(*batch.columns):
            left_tile, right_tile = (
                tile.values.to_numpy().view(np.uint64) for tile in pair
            )
            matches = np.flatnonzero(
                np.bitwise_count(left_tile[:, None] ^ right_tile) <= radius
            )
            if len(matches):
                left_indices, right_indices = np.divmod(matches, len(right_tile))
                edges.append(
                    _reduce_to_star_edges(
                        left_tile, right_tile, left_indices, right_indices
                    )
                )
        yield pa.record_batch(
            list(np.hstack(edges).view(np.int64)), names=["one", "other"]
        )


def _reduce_to_star_edges(
    left_tile: np.ndarray,
    right_tile: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Reduce a tile pair's matches to edges from each fingerprint to its component's minimum."""
    nodes, node_ids = np.unique(np.append(left_tile, right_tile), return_inverse=True)
    src = node_ids[left_indices]
    dst = node_ids[len(left_tile) + right_indices]
    roots = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
