"""Score document quality from text features using regularised quadratic discriminant analysis (Friedman, 1989)."""

import json
import math
import string
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterflow.llm.batches import map_batches, map_rows
from meterflow.llm.tables import semi_join_docs, get_valid_labels, select_doc_texts
from meterflow.llm.words import split_on_whitespace, hash_words
from meterflow.sources.folders import materialize, read_text, write_text

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,;:",
    "exclamations": "!?",
    "separators": "|/\\_~=<>[]{}\t",
    "symbols": "#$%&*@^+",
}
FEATURE_NAMES = (
    *_CHARACTER_CLASSES,
    "stutters",
    "commonest_word",
    "repeated_lines",
    "words",
    "word_length",
    "line_length",
)

# Smooth ratios with this many neutral pseudo-words per text, so very short texts do not become outliers.
_PRIOR_WORDS = 10
_PRIOR_WORD_BYTES = 6
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking each class covariance towards the pooled covariance, then the overall feature variances."""

    to_pooled: float = 0.25
    to_diagonal: float = 0.1

    def __post_init__(self) -> None:
        if not (0 <= self.to_pooled <= 1 and 0 < self.to_diagonal <= 1):
            raise ValueError(
                "shrinkage must lie between 0 and 1, and be positive towards the diagonal"
            )


@dataclass(frozen=True)
class Moments:
    count: int
    mean: np.ndarray
    covariance: np.ndarray


class Gaussian:
    """Prior-weighted class density. The covariance is factored once, so scoring only needs a matrix product."""

    def __init__(self, prior: float, mean: np.ndarray, covariance: np.ndarray):
        cholesky_factor = np.linalg.cholesky(covariance)
        self._mean = mean
        self._whitening = np.linalg.inv(cholesky_factor).T
        self._constant = math.log(prior) - np.log(cholesky_factor.diagonal()).sum()

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self._mean) @ self._whitening).sum(
            axis=1
        )
        return self._constant - squared_mahalanobis / 2


class QuadraticDiscriminant:
    """Predict the probability of label 1, falling back to the smoothed class prior if either class has no examples."""

    def __init__(
        self, class_moments: Mapping[int, Moments], shrinkage: Shrinkage = Shrinkage()
    ):
        total = sum(moments.count for moments in class_moments.values())
        self._share = ((class_moments[1].count if 1 in class_moments else 0) + 1) / (
            total + 2
        )
        self._densities = []
        if len(class_moments) < 2:
            return
        neg, pos = class_moments[0], class_moments[1]
        pooled = (neg.count * neg.covariance + pos.count * pos.covariance) / total
        variances = pooled.diagonal() + neg.count * pos.count * np.square(
            (pos.mean - neg.mean) / total
        )
        diagonal = np.diag(np.where(variances > 1e-12, variances, 1.0))
        for moments in (neg, pos):
            blended = moments.covariance + shrinkage.to_pooled * (
                pooled - moments.covariance
            )
            covariance = blended + shrinkage.to_diagonal * (diagonal - blended)
            self._densities.append(
                Gaussian(moments.count / total, moments.mean, covariance)
            )

    def scores(self, features: np.ndarray) -> np.ndarray:
        if not self._densities:
            return np.full(len(features), self._share)
        log_neg, log_pos = (
            density.log_density(features) for density in self._densities
        )
        return np.exp(-np.logaddexp(0, log_neg - log_pos))


@dataclass(frozen=True)
class QualityModel:
    """The model fitted by ``score_quality``, reusable on unlabelled corpora. Edge cases are handled the same way."""

    classes: dict[int, Moments]
    shrinkage: Shrinkage

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
    ) -> "QualityModel":
        valid_labels = get_valid_labels(labels, "quality")
        return cls(
            compute_class_moments(
                _featurize_documents(semi_join_docs(docs, valid_labels)).join(
                    valid_labels, "doc_id"
                )
            ),
            shrinkage,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents, returning the same columns as ``score_quality``."""
        return self.score_statistics(materialize(_featurize_documents(docs)))

    def score_statistics(self, doc_features: DataFrame) -> DataFrame:
        discriminant = QuadraticDiscriminant(self.classes, self.shrinkage)

        def score_batches(batches):
            for batch in batches:
                features = (
                    batch["statistics"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, len(FEATURE_NAMES))
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": discriminant.scores(features)}
                )

        return map_batches(doc_features, score_batches, "doc_id bigint, score double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file. Fails without overwriting if the file already exists."""
        write_text(spark, path, json.dumps(asdict(self), default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        if (text := read_text(spark, path)) is None:
            raise FileNotFoundError(f"found no quality model at {path}")
        payload = json.loads(text)
        class_moments = {
            int(label): Moments(
                moments["count"],
                np.array(moments["mean"]),
                np.array(moments["covariance"]),
            )
            for label, moments in payload["classes"].items()
        }
        return cls(class_moments, Shrinkage(**payload["shrinkage"]))


def score_quality(
    docs: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the estimated probability that ``labels.quality`` is 1 for its text.

    Each text is read once, in full. Class moments are aggregated over all labelled documents.

    Null text is treated as empty. Duplicate rows are each scored and each contribute to the moments; rows with a null
    ID are only scored. Null labels and other columns are ignored, and empty input produces empty output.
    """
    doc_features = materialize(_featurize_documents(docs))
    class_moments = compute_class_moments(
        doc_features.join(get_valid_labels(labels, "quality"), "doc_id")
    )
    return QualityModel(class_moments, shrinkage).score_statistics(doc_features)


def extract_text_features(text: str) -> np.ndarray:
    """Compute the ``FEATURE_NAMES`` vector, applying arcsine square root to ratios and log to sizes for normality."""
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    word_hashes = hash_words(split_on_whitespace(text))
    lines = text.split("\n")
    n_words = len(word_hashes) + _PRIOR_WORDS
    n_bytes = len(text_bytes) + _PRIOR_WORDS * _PRIOR_WORD_BYTES
    ratios = [
        *_BYTE_CLASS_MATRIX @ np.bincount(text_bytes, minlength=256) / n_bytes,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        np.unique(word_hashes, return_counts=True)[1].max(initial=1) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
    ]
    sizes = [n_words, n_bytes / n_words, n_words / len(lines)]
    return np.concatenate((np.arcsin(np.sqrt(ratios)), np.log(sizes)))


def compute_class_moments(labelled: DataFrame) -> dict[int, Moments]:
    """Compute the count, mean and covariance of ``statistics`` for each ``label`` in a single aggregation."""
    n_features = len(FEATURE_NAMES)
    upper_indices = np.triu_indices(n_features)
    means = ", ".join(f"avg(statistics[{i}])" for i in range(n_features))
    products = ", ".join(
        f"avg(statistics[{i}] * statistics[{j}])" for i, j in zip(*upper_indices)
    )
    summaries = labelled.groupBy("label").agg(
        F.count("*"), expr(f"array({means})"), expr(f"array({products})")
    )

    class_moments = {}
    for label, count, mean, mean_products in summaries.collect():
        second_moment = np.zeros((n_features, n_features))
        second_moment[upper_indices] = second_moment.T[upper_indices] = mean_products
        class_moments[label] = Moments(
            count, np.array(mean), second_moment - np.outer(mean, mean)
        )
    return class_moments


def _featurize_documents(docs: DataFrame) -> DataFrame:
    schema = "doc_id bigint, statistics array<double>"
    return map_rows(
        select_doc_texts(docs),
        lambda doc_id, text: (doc_id, extract_text_features(text)),
        schema,
    )
