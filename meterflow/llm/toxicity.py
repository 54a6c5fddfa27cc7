"""Score and filter toxic documents using a convolutional classifier and per-language thresholds."""

from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    least,
    lit,
    octet_length,
    xxhash64,
)

from meterflow.llm.batches import map_partitions
from meterflow.llm.matches import record
from meterflow.llm.tables import (
    semi_join_docs,
    get_valid_labels,
    coalesce_to_empty,
    select_doc_texts,
    anti_join_docs,
)
from meterflow.llm.text_cnn import TextCnn
from meterflow.operators.joins import skew_join
from meterflow.sources.folders import materialize, scratch_scope
from meterflow.sources.records import from_records

DEFAULT_THRESHOLD = 0.5
THRESHOLDS = tuple(step / 20 for step in range(1, 20))
# Regularization penalty, in errors per unit of distance from the default, so a few labels cannot shift a threshold.
ERRORS_PER_UNIT = 10


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the number and total bytes of training texts. Texts are never truncated."""

    texts: int = 4_000
    text_bytes: int = 16 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """The model ``score_toxicity`` fits, reusable on unlabelled corpora. Edge cases are handled the same way."""

    network: TextCnn
    # One ``threshold`` per ``lang``.
    thresholds: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
    ) -> "ToxicityModel":
        with scratch_scope() as checkpoint:
            network, valid_labels = _train_model(docs, labels, limits)
            return cls(
                network,
                checkpoint(
                    calibrate_thresholds(
                        _predict_scores(
                            semi_join_docs(docs, valid_labels), network
                        ).join(valid_labels, "doc_id")
                    )
                ),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents with this model, returning the same columns as ``score_toxicity``."""
        return _apply_thresholds(
            materialize(_predict_scores(docs, self.network)), self.thresholds
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a directory. Fails without overwriting if a model already exists there."""
        self.thresholds.write.parquet(join(path, "thresholds"))
        from_records(
            spark, [{"arrays": self.network.to_bytes()}], "arrays binary"
        ).write.parquet(join(path, "network"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        network = TextCnn.from_bytes(
            spark.read.parquet(join(path, "network")).first().arrays
        )
        return cls(network, spark.read.parquet(join(path, "thresholds")))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, per-language ``threshold`` and ``rejected`` flag.

    The network is trained to predict ``labels.toxic`` on a sample capped by ``limits``, and scores each full text
    using only its words. Thresholds are then calibrated per ``lang`` on all labelled documents.

    Null text is scored as empty text. A null language forms its own group, and languages without labels use a
    threshold of 0.5. Duplicate rows and rows with a null id are each scored. Null labels are ignored, and nothing
    is rejected if there are no toxic examples. Extra columns are ignored, and empty input gives empty output.
    """
    with scratch_scope() as checkpoint:
        network, valid_labels = _train_model(docs, labels, limits)
        scored = checkpoint(_predict_scores(docs, network))
        return _apply_thresholds(
            scored,
            checkpoint(calibrate_thresholds(scored.join(valid_labels, "doc_id"))),
        )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Drop rows whose id is rejected by ``score_toxicity``. All columns and rows with a null id are kept."""
    return anti_join_docs(docs, score_toxicity(docs, labels, limits).filter("rejected"))


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """For each ``lang``, pick the ``threshold`` on ``score`` that minimizes regularized errors against ``label``."""

    def compute_cost(threshold):
        errors = count_if((col("score") >= threshold) != (col("label") == 1))
        return record(
            cost=errors + ERRORS_PER_UNIT * abs(threshold - DEFAULT_THRESHOLD),
            threshold=lit(threshold),
        )

    return scored.groupBy("lang").agg(
        least(*map(compute_cost, THRESHOLDS))["threshold"].alias("threshold")
    )


def _train_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[TextCnn, DataFrame]:
    """Return the trained network and the materialized ``label`` of every labelled document."""
    valid_labels = materialize(
        get_valid_labels(labels, "toxic").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )
    return TextCnn.fit(*_sample_training_data(docs, valid_labels, limits)), valid_labels


def _predict_scores(docs: DataFrame, network: TextCnn) -> DataFrame:
    # The sample limits cap the vocabulary size, and therefore the size of this broadcast.
    broadcast_network = docs.sparkSession.sparkContext.broadcast(network.to_bytes())

    def score_partition(rows):
        local_network = TextCnn.from_bytes(broadcast_network.value)
        return (
            (doc_id, lang, local_network.score(text)) for doc_id, lang, text in rows
        )

    inputs = docs.select(
        col("doc_id").cast("bigint"),
        coalesce_to_empty("lang"),
        coalesce_to_empty("text"),
    )
    return map_partitions(
        inputs, score_partition, "doc_id bigint, lang string, score double"
    )


def _apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return skew_join(scored, thresholds, ["lang"]).select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def _sample_training_data(
    docs: DataFrame, valid_labels: DataFrame, limits: SampleLimits
) -> tuple[list[str], list[int]]:
    """Sample texts and labels by id hash. Sizes are collected first so the collected texts stay within ``limits``."""
    sample_key = xxhash64("doc_id").alias("draw")
    clean, toxic = (
        valid_labels.filter(col("label") == label)
        .orderBy(sample_key)
        .limit(limits.texts)
        for label in (0, 1)
    )
    labelled_docs = select_doc_texts(docs).join(broadcast(clean.union(toxic)), "doc_id")
    candidates = materialize(
        labelled_docs.groupBy(sample_key, "label").agg(F.max("text").alias("text"))
    )

    remaining_bytes = [limits.text_bytes] * 2
    selected_keys = []
    for key, label, size in sorted(
        candidates.select("draw", "label", octet_length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append({"draw": key})
    selected_keys_df = broadcast(
        from_records(docs.sparkSession, selected_keys, "draw bigint")
    )
    sample = sorted(candidates.join(selected_keys_df, "draw").collect())
    return [row.text for row in sample], [row.label for row in sample]
