"""Synthetic text and small document DataFrames for the corpus tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document Positions line lines site row measured failures n_words key leader fingerprint root "
    "matches score label draw bytes found candidates spans block canonical host possible a.b"
).split()


def words(rng: Random, count: int) -> list[str]:
    return rng.choices(VOCABULARY, k=count)


def sentence(rng: Random) -> str:
    return " ".join(words(rng, rng.randint(4, 14))).capitalize() + "."


def prose(rng: Random, num_sentences: int = 8) -> str:
    return " ".join(sentence(rng) for _ in range(num_sentences))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts, with ``doc_id`` starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
