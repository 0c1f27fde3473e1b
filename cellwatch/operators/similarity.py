"""Text similarity search using the cosine similarity of TF-IDF vectors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.text import words
from cellwatch.operators.nearest import BLOCK_ROWS, find_nearest_neighbours
from cellwatch.runtime.scratch import materialize, materialize_all


def find_similar_texts(
    queries: DataFrame, documents: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query``, ``position``, ``document``, ``similarity``.

    Both inputs have a unique ``id`` and a ``text``. Before the search, queries are deduplicated and
    identical documents are capped at ``k`` copies, since no more can appear in any top ``k``.
    """
    term_counts = materialize(_count_terms(documents))
    idf = materialize(
        term_counts.groupBy("term")
        .agg(F.log(F.lit(documents.count()) / F.count("*")).alias("rarity"))
        .filter(F.col("rarity") > 0)
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy("id")
    )
    document_vectors, query_vectors = materialize_all(
        _build_tfidf_vectors(term_counts, idf)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k),
        _build_tfidf_vectors(_count_terms(queries), idf),
    )
    distinct_queries = query_vectors.dropDuplicates(["fingerprint"]).withColumn(
        "id", F.col("fingerprint")
    )
    matches = find_nearest_neighbours(distinct_queries, document_vectors, k, block_rows)
    return query_vectors.join(matches, F.col("fingerprint") == F.col("query")).select(
        F.col("id").alias("query"), "position", "document", "similarity"
    )


def _count_terms(texts: DataFrame) -> DataFrame:
    """Compute term frequencies per text, identifying each term by its 64-bit hash."""
    tokens = texts.select("id", F.explode(words(F.col("text"))).alias("word"))
    return tokens.groupBy("id", F.xxhash64("word").alias("term")).count()


def _build_tfidf_vectors(term_counts: DataFrame, idf: DataFrame) -> DataFrame:
    """Build L2-normalized sparse vectors. Texts with equal term counts share a ``fingerprint``."""
    weight = F.col("count") * F.col("rarity")
    bag_of_words = F.sort_array(
        F.collect_list(F.struct("term", "count", weight.alias("weight")))
    )
    raw_vectors = (
        term_counts.join(idf, "term")
        .groupBy("id")
        .agg(bag_of_words.alias("bag"), F.sqrt(F.sum(weight * weight)).alias("length"))
    )
    return raw_vectors.select(
        "id",
        F.col("bag.term").alias("terms"),
        F.transform("bag.weight", lambda value: value / F.col("length")).alias(
            "weights"
        ),
        F.md5(F.concat("bag.term", "bag.count").cast("string")).alias("fingerprint"),
    )
