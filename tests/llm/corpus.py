"""Synthetic text corpora for tests."""

import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "score label group size bucket digest kept place row part key words seeds spans n before start length record_id "
    "threshold rejected statistics is_own range_no detections fingerprint"
).split()


def prose(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are unlikely to contain duplicates."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]


def replace_words(
    rng: random.Random, words: Sequence[str], indices: Iterable[int]
) -> list[str]:
    replacements = {index: prose(rng, 1)[0] for index in indices}
    return [replacements.get(index, word) for index, word in enumerate(words)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("other").alias(name) for name in CLASHING_NAMES])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang])`` tuples, with extra columns to test name collisions."""
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, text string, lang string", list(rows)).coalesce(
            2
        )
    )
