import random
import zlib

import numpy as np
import pytest

from meterflow.llm import queries
from meterflow.llm.quality import (
    FEATURE_NAMES,
    QuadraticDiscriminant,
    Moments,
    Shrinkage,
    score_quality,
    extract_text_features,
)
from tests.comparison import run_sql
from tests.llm.corpus import documents, prose
from tests.made_up import make_df, collect_sorted

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_scores(train_features, labels, test_features, shrinkage):
    groups = [train_features[labels == label] for label in (0, 1)]
    pooled_cov = sum(len(group) * np.cov(group.T, bias=True) for group in groups) / len(
        train_features
    )
    variances = np.where(
        train_features.var(axis=0) > 1e-12, train_features.var(axis=0), 1
    )

    def log_density(group):
        blended_cov = (1 - shrinkage.to_pooled) * np.cov(
            group.T, bias=True
        ) + shrinkage.to_pooled * pooled_cov
        covariance = (
            1 - shrinkage.to_diagonal
        ) * blended_cov + shrinkage.to_diagonal * np.diag(variances)
        centered = test_features - group.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        return (
            np.log(len(group))
            - (np.linalg.slogdet(covariance).logabsdet + distances) / 2
        )

    return (1 + np.tanh((log_density(groups[1]) - log_density(groups[0])) / 2)) / 2


def test_scores_match_reference_qda_including_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        " ".join(word + rng.choice([""] * 9 + [*".!|#\n7"]) for word in prose(rng, 40))
        for _ in range(80)
    ]
    labels = np.array([rng.random() < 0.6 for _ in texts], int)
    edge_cases = [
        (None, texts[0]),
        (100, None),
        (101, ""),
        (102, " ".join(texts) * 40),
        (103, "é"),
        (103, "é"),
    ]
    rows = [edge_cases[0], *enumerate(texts), *edge_cases[1:]]
    label_rows = [
        *enumerate(labels.tolist()),
        (0, int(labels[0])),
        (100, None),
        (None, 1),
        (999, 0),
    ]

    scored_rows = collect_sorted(
        score_quality(documents(spark, rows), make_df(spark, LABELS_SCHEMA, label_rows))
    )
    features = np.array([extract_text_features(text or "") for _, text in rows])
    expected = reference_scores(features[1:81], labels, features, Shrinkage())
    assert scored_rows == [
        (doc_id, pytest.approx(score, abs=1e-6))
        for (doc_id, _), score in zip(rows, expected)
    ]
    assert 0.05 < np.median(expected) < 0.95


def test_returns_scores_with_insufficient_labels():
    num_features = len(FEATURE_NAMES)
    moments = {
        label: Moments(
            1,
            np.full(num_features, float(label)),
            np.zeros((num_features, num_features)),
        )
        for label in (0, 1)
    }
    features = np.array([moments[0].mean, moments[1].mean])
    assert list(QuadraticDiscriminant({}).scores(features)) == [0.5, 0.5]
    assert list(QuadraticDiscriminant({1: moments[1]}).scores(features)) == [
        2 / 3,
        2 / 3,
    ]
    assert list(QuadraticDiscriminant(moments).scores(features).round()) == [0, 1]


def test_per_class_recall_is_high_on_held_out_realistic_documents(
    spark, realistic_tables
):
    scores = queries.quality_scores(spark, realistic_tables).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.7)).all()
    holdout = scores[scores.held_out].merge(
        run_sql("FROM labels", realistic_tables).to_pandas()
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.95
