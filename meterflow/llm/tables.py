"""Corpus table schemas and helpers that filter documents by ID, avoiding a shuffle of their text where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from meterflow.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# A broadcast hash table with this many IDs takes about 64 MB.
MAX_BROADCAST_IDS = 2_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def coalesce_to_empty(column: str) -> Column:
    return coalesce(column, lit("")).alias(column)


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with operator columns. Null text becomes empty."""
    return docs.select(col("doc_id").cast("bigint"), coalesce_to_empty("text"))


def get_valid_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring nulls and values other than 0 and 1. Conflicts resolve to 1."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(column).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(column).alias("label"))


def semi_join_docs(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``doc_ids``. Evaluates ``doc_ids`` twice."""
    return _join_on_doc_id(docs, doc_ids, "left_semi")


def anti_join_docs(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``doc_ids``. Evaluates ``doc_ids`` twice."""
    return _join_on_doc_id(docs, doc_ids, "left_anti")


def _join_on_doc_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    """Count the IDs and broadcast them if within ``MAX_BROADCAST_IDS``. Otherwise the join shuffles both sides by ID."""
    join_keys = doc_ids.select(col("doc_id").alias("chosen_id"))
    hinted_keys = (
        broadcast(join_keys) if join_keys.count() <= MAX_BROADCAST_IDS else join_keys
    )
    return docs.join(hinted_keys, col("doc_id") == join_keys.chosen_id, how)
