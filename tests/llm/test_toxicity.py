"""Tests for toxicity scoring. The insults are synthetic nonsense words."""

import random
import zlib

import numpy as np
import pytest

from meterflow.llm import queries
from meterflow.llm.text_cnn import TextCnn, compute_word_keys
from meterflow.llm.toxicity import SampleLimits, calibrate_thresholds, score_toxicity
from tests.comparison import run_sql
from tests.llm.corpus import documents, replace_words, prose
from tests.made_up import make_df, collect_sorted

INSULTS = ["grobnik", "zarfel", "ümlox"]
VOCABULARY = prose(random.Random(0), 1500)


def make_text_with_phrases(rng: random.Random, *phrases: str, length: int = 80) -> str:
    words = rng.choices(VOCABULARY, k=length)
    for phrase in phrases:
        words.insert(rng.randrange(length), phrase)
    return " ".join(words)


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    keys = compute_word_keys("one two three four five six seven")
    initial = TextCnn.untrained(np.unique(keys), 0.5, rng)
    arrays = [
        rng.normal(0, 0.3, array.shape)
        for array in (initial.embeddings, *initial.layers)
    ]
    network = TextCnn(
        initial.keys, arrays[0], arrays[1] * (initial.filters != 0), *arrays[2:]
    )
    rows = network.rows(keys)
    layer_grads, touched_rows, row_grads = network.gradients(rows, 1)
    embedding_grads = np.zeros_like(network.embeddings)
    for indices in touched_rows:
        np.add.at(embedding_grads, indices, row_grads)

    for array, gradient in zip(
        [network.embeddings, *network.layers], [embedding_grads, *layer_grads]
    ):
        step = rng.normal(0, 1e-7, array.shape) * (array != 0)
        base_loss = -np.log(network.forward(rows)[0])
        array += step
        assert -np.log(network.forward(rows)[0]) - base_loss == pytest.approx(
            (step * gradient).sum(), rel=1e-3
        )


def test_does_not_overfit_rare_words_in_near_duplicate_toxic_texts():
    rng = random.Random(1)
    rare_words = prose(rng, 60)
    near_duplicates = [
        " ".join([*replace_words(rng, rare_words, [index]), "zarfel"])
        for index in range(50)
    ]
    toxic = [make_text_with_phrases(rng, rng.choice(INSULTS)) for _ in range(40)]
    network = TextCnn.fit(
        [*near_duplicates, *toxic, *(make_text_with_phrases(rng) for _ in range(200))],
        [1] * 90 + [0] * 200,
    )
    assert network.score(make_text_with_phrases(rng, *rare_words[:20])) < 0.1
    assert network.score(make_text_with_phrases(rng, "GROBNIKS!")) > 0.5


def test_predicts_non_toxic_without_toxic_examples():
    assert TextCnn.fit([], []).score("anything") < 0.5
    assert TextCnn.fit(["a b", "c d"], [0, 0]).score("a b") < 0.5
    assert 0 < TextCnn.fit(["", ""], [0, 1]).score("") < 1


def test_trains_on_bounded_sample_and_scores_full_text_of_every_row(spark, monkeypatch):
    rng = random.Random(2)
    original_fit = TextCnn.fit
    samples = []
    rows = [
        (
            n,
            make_text_with_phrases(rng, *rng.sample(INSULTS, n % 4 == 0)),
            rng.choice(["en", None]),
        )
        for n in range(600)
    ]
    long_text = make_text_with_phrases(rng, length=100_000)
    rows += [
        (600, long_text + " zarfel"),
        (601, long_text),
        (602, None),
        (603, ""),
        *[(604, "Ümlox?")] * 2,
        (None, "x"),
    ]
    label_rows = [*((n, int(n % 4 == 0)) for n in range(400)), (601, 0), (602, None)]
    labels_df = make_df(spark, "doc_id bigint, toxic int", label_rows)

    def spy_fit(*sample):
        samples.append(sample)
        monkeypatch.undo()
        return original_fit(*sample)

    monkeypatch.setattr(TextCnn, "fit", spy_fit)
    scored = collect_sorted(
        score_toxicity(documents(spark, rows), labels_df, SampleLimits(150, 70_000))
    )
    assert len(scored) == len(rows) and scored[-4][1] == scored[-3][1]
    assert [doc_id for doc_id, _, _, rejected in scored if rejected] == [
        *range(0, 601, 4),
        604,
        604,
    ]

    ((texts, labels),) = samples
    assert (
        sum(labels) == 100
        and 65_000
        < sum(len(text) for text, label in zip(texts, labels) if not label)
        <= 70_000
    )


def test_calibrates_threshold_per_language(spark):
    rows = [("de", 0.33, 1), ("de", 0.1, 0), ("en", 0.72, 0), ("en", 0.9, 1)] * 10 + [
        ("fr", 0.1, 1)
    ]
    thresholds = calibrate_thresholds(
        make_df(spark, "lang string, score double, label int", rows)
    )
    assert collect_sorted(thresholds) == [("de", 0.3), ("en", 0.75), ("fr", 0.5)]


def test_classifies_held_out_realistic_documents_accurately(spark, realistic_tables):
    scores = queries.toxicity_scores(spark, realistic_tables).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.5)).all()
    holdout = scores[scores.held_out].merge(
        run_sql("FROM labels", realistic_tables).to_pandas()
    )
    specificity, recall = (
        (holdout.predicted == holdout.toxic).groupby(holdout.toxic).mean()
    )
    # The recall bound is loose because these tables have only about 45 toxic examples across four languages.
    assert specificity > 0.95 and recall > 0.6
