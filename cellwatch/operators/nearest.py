"""Approximate nearest neighbour search on sparse unit vectors with an inverted file (IVF) index.

The n documents are clustered into about sqrt(n) inverted lists. Each query probes the lists with
the nearest centroids, doubling the number of probes while the farther half still contributes a
top-k match. Queries with fewer than k matches fall back to a term lookup. All returned similarities
are exact.

Centroids are kept in a DataFrame and searched block by block, so nothing is broadcast.

Vectors are rows of ``id``, ``terms`` and ``weights``.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellwatch.runtime.scratch import materialize

# Approximate number of rows per side (queries and documents) that a task compares at a time.
BLOCK_ROWS = 2048

_INITIAL_PROBES = 8
_KMEANS_ITERATIONS = 2
# A centroid sums many documents, so terms are hashed into this many buckets to bound its size.
_DIMENSIONS = 2048
_TERMS_PER_PRODUCT = 2048


def find_nearest_neighbours(
    queries: DataFrame, documents: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` positive matches: ``query``, ``document``, ``similarity``, ``position``."""
    queries, documents = (
        df.select("id", "terms", "weights") for df in (queries, documents)
    )
    queries = materialize(queries)
    indexed_docs, centroids = _build_index(documents, block_rows)

    def probe_lists(
        query_df: DataFrame, first_probe: int, num_probes: int
    ) -> DataFrame:
        assignments = _assign_nearest_centroids(
            query_df, centroids, num_probes, block_rows
        ).filter(F.col("probe") >= first_probe)
        return _search(
            materialize(query_df.join(assignments, "id")), indexed_docs, k, block_rows
        )

    def filter_queries(matches: DataFrame, how: str) -> DataFrame:
        return queries.join(matches.select(F.col("query").alias("id")), "id", how)

    num_probes, num_lists = _INITIAL_PROBES, centroids.count()
    top_matches = materialize(_top_k_matches(probe_lists(queries, 0, num_probes), k))
    while (
        num_probes < num_lists
        and not (
            far_matches := top_matches.filter(F.col("probe") >= num_probes // 2)
        ).isEmpty()
    ):
        new_matches = probe_lists(
            filter_queries(far_matches, "left_semi"), num_probes, 2 * num_probes
        )
        top_matches, num_probes = (
            materialize(
                _top_k_matches(top_matches.drop("position").unionByName(new_matches), k)
            ),
            2 * num_probes,
        )

    incomplete_queries = filter_queries(
        top_matches.filter(F.col("position") == k), "left_anti"
    )
    if not incomplete_queries.isEmpty():
        term_matches = _search(
            _explode_terms(incomplete_queries),
            _top_k_per_term(documents, k),
            k,
            block_rows,
        )
        candidates = top_matches.drop("position").unionByName(term_matches)
        top_matches = _top_k_matches(
            candidates.dropDuplicates(["query", "document"]), k
        )
    return top_matches.drop("probe")


def _explode_terms(vectors: DataFrame) -> DataFrame:
    entries = F.inline(F.arrays_zip("terms", "weights")).alias("list", "weight")
    return vectors.select("*", entries, F.lit(0).alias("probe"))


def _top_k_per_term(documents: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-weighted documents for each term.

    This is enough for a query to find ``k`` documents sharing a term with it, or all if fewer exist.
    """
    rank = F.row_number().over(
        Window.partitionBy("list").orderBy(F.desc("weight"), "id")
    )
    ranked_df = _explode_terms(documents).select("id", "list", rank.alias("rank"))
    return ranked_df.filter(F.col("rank") <= k).join(documents, "id")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(F.desc("similarity"), "document")
    ranked_df = matches.withColumn("position", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("position") <= k)


def _build_index(documents: DataFrame, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Run spherical k-means on all documents; return them with their ``list``, and the centroids."""
    num_lists = max(isqrt(documents.count()), 1)
    id_hash = F.xxhash64("id")
    centroids = materialize(
        _hash_terms_to_buckets(documents)
        .orderBy(id_hash)
        .limit(num_lists)
        .withColumn("id", id_hash)
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_nearest_centroids(
            documents, centroids, 1, block_rows
        ).drop("probe")
        # A document that shares no term with any centroid is assigned to a new list.
        list_id = F.coalesce("list", F.pmod(id_hash, F.lit(num_lists)))
        indexed_docs = materialize(
            documents.join(assignments, "id", "left").withColumn("list", list_id)
        )
        centroids = materialize(_compute_centroids(indexed_docs))
    return indexed_docs, centroids


def _hash_terms_to_buckets(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn(
        "terms", F.transform("terms", lambda term: F.pmod(term, _DIMENSIONS))
    )


def _compute_centroids(indexed_docs: DataFrame) -> DataFrame:
    entries = _hash_terms_to_buckets(indexed_docs).select(
        "list", F.inline(F.arrays_zip("terms", "weights"))
    )
    term_sums = entries.groupBy("list", "terms").agg(F.sum("weights").alias("weights"))
    summed_vectors = term_sums.groupBy("list").agg(
        F.collect_list(F.struct("terms", "weights")).alias("sum"),
        F.sqrt(F.sum(F.col("weights") ** 2)).alias("length"),
    )
    weights = F.transform("sum.weights", lambda weight: weight / F.col("length"))
    return summed_vectors.select(
        F.col("list").alias("id"), "sum.terms", weights.alias("weights")
    )


def _assign_nearest_centroids(
    vectors: DataFrame, centroids: DataFrame, num_probes: int, block_rows: int
) -> DataFrame:
    """Return ``id``, ``list`` and zero-based ``probe`` rank for each vector's nearest lists."""
    constant_cols = {"list": F.lit(0), "probe": F.lit(0)}
    search_inputs = _hash_terms_to_buckets(vectors).withColumns(
        constant_cols
    ), centroids.withColumns(constant_cols)
    ranked_df = _top_k_matches(
        _search(*search_inputs, num_probes, block_rows), num_probes
    )
    return ranked_df.select("query", "document", F.col("position") - 1).toDF(
        "id", "list", "probe"
    )


def _search(
    queries: DataFrame, documents: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` per block of its lists. Large lists are split on both sides."""

    def count_blocks(df: DataFrame, part_col: str) -> DataFrame:
        return df.groupBy("list").agg(
            F.ceil(F.count("*") / block_rows).alias(f"{part_col}s")
        )

    block_counts = materialize(
        count_blocks(queries, "query_part").join(
            count_blocks(documents, "document_part"), "list"
        )
    )

    def group_by_block(
        df: DataFrame, part_col: str, other_part_col: str
    ) -> GroupedData:
        return (
            df.join(block_counts, "list")
            .withColumn(part_col, F.pmod(F.xxhash64("id"), f"{part_col}s"))
            .withColumn(
                other_part_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_part_col}s") - 1)),
            )
            .drop("query_parts", "document_parts")
            .groupBy("list", "query_part", "document_part")
        )

    schema = (
        StructType()
        .add("query", queries.schema["id"].dataType)
        .add("probe", "integer")
        .add("document", documents.schema["id"].dataType)
        .add("similarity", "double")
    )
    cogrouped = group_by_block(queries, "query_part", "document_part").cogroup(
        group_by_block(documents, "document_part", "query_part")
    )
    return cogrouped.applyInArrow(
        lambda query_block, doc_block: _top_k_in_block(query_block, doc_block, k),
        schema,
    )


def _top_k_in_block(queries: pa.Table, documents: pa.Table, k: int) -> pa.Table:
    documents = documents.sort_by("id")
    query_entries = _to_sparse_entries(queries)
    doc_entries = _to_sparse_entries(documents)
    shared_terms = np.intersect1d(query_entries.terms, doc_entries.terms)
    scores = np.zeros((query_entries.vectors, doc_entries.vectors))
    for start in range(0, len(shared_terms), _TERMS_PER_PRODUCT):
        terms = shared_terms[start : start + _TERMS_PER_PRODUCT]
        scores += (
            _to_dense_matrix(query_entries, terms)
            @ _to_dense_matrix(doc_entries, terms).T
        )

    rows = np.arange(query_entries.vectors)
    top_indices = np.zeros(
        (min(k, doc_entries.vectors), query_entries.vectors), dtype=np.int64
    )
    similarities = np.zeros(top_indices.shape)
    for rank in range(len(top_indices)):
        top_indices[rank] = scores.argmax(axis=1)
        similarities[rank], scores[rows, top_indices[rank]] = (
            scores[rows, top_indices[rank]],
            0,
        )
    ranks, rows = np.nonzero(similarities > 0)
    return pa.table(
        {
            "query": queries["id"].take(rows),
            "probe": queries["probe"].take(rows),
            "document": documents["id"].take(top_indices[ranks, rows]),
            "similarity": similarities[ranks, rows],
        }
    )


class _SparseEntries(NamedTuple):
    """The non-zero entries of a batch of vectors, as parallel arrays (COO format)."""

    vectors: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def _to_sparse_entries(vectors: pa.Table) -> _SparseEntries:
    lengths = pc.list_value_length(vectors["terms"]).to_numpy()
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    return _SparseEntries(
        len(lengths), np.repeat(np.arange(len(lengths)), lengths), terms, weights
    )


def _to_dense_matrix(entries: _SparseEntries, sorted_terms: np.ndarray) -> np.ndarray:
    columns = np.minimum(
        np.searchsorted(sorted_terms, entries.terms), len(sorted_terms) - 1
    )
    in_vocab = sorted_terms[columns] == entries.terms
    matrix = np.zeros((entries.vectors, len(sorted_terms)))
    np.add.at(
        matrix, (entries.rows[in_vocab], columns[in_vocab]), entries.weights[in_vocab]
    )
    return matrix
