import random
import re
from itertools import combinations

import numpy as np
import pytest

from meterflow.llm import near_duplicates, queries, setsketch
from meterflow.llm.components import connected_components
from meterflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from meterflow.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.comparison import assert_matches_sql
from tests.llm.corpus import documents, replace_words, prose
from tests.made_up import make_df, collect_sorted


def find_component_roots(edges) -> dict:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def brute_force_deduplicate(rows, shingle_size: int, threshold_pct: int) -> list[tuple]:
    def get_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    roots = find_component_roots(
        (a, b)
        for (a, x), (b, y) in pairs
        if (100 + threshold_pct) * len(x & y) >= threshold_pct * (len(x) + len(y))
    )
    return [
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with copies above and below the threshold, chained edits, a shared passage and edge-case texts and IDs."""
    rng = random.Random(1)
    base = prose(rng, 120)
    passage = prose(rng, 90)
    boundary_doc = prose(rng, 22)
    long_doc = prose(rng, 60_000)
    word_lists = [
        replace_words(rng, base, rng.sample(range(120), rng.randint(1, 4)))
        for _ in range(150)
    ]
    word_lists += [passage + prose(rng, rng.randint(2, 40)) for _ in range(60)]
    revision = prose(rng, 100)
    for step in range(30):
        word_lists.append(revision := replace_words(rng, revision, [step, 50 + step]))
    # Sharing 17 of 20 shingles exactly meets the 85% threshold; 16 falls below it.
    word_lists += [
        boundary_doc,
        boundary_doc[:19],
        boundary_doc[4:],
        long_doc,
        replace_words(rng, long_doc, [59_999]),
        long_doc[:30_000],
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "Hi",
        "hi ",
        "hi there",
        "HI\x0bTHERE",
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    texts += ["a\N{NO-BREAK SPACE}b", "a b"] + [texts[0].upper()] * 40
    rng.shuffle(texts)
    rows = [(2**40 - 7 * i if i % 2 else -i, text) for i, text in enumerate(texts)]
    return [*rows, *rows[:5], (None, texts[0]), (None, None)]


def test_groups_match_brute_force_when_clusters_span_many_tiles(spark, no_broadcasts):
    rows = make_edge_case_rows()
    groups_df = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(3, 85), block_documents=16
    )
    assert sorted(map(tuple, groups_df.collect()), key=str) == sorted(
        brute_force_deduplicate(rows, 3, 85), key=str
    )


def test_groups_match_sql_on_realistic_documents(spark, realistic_tables):
    assert_matches_sql(
        queries.near_duplicates(spark, realistic_tables),
        NEAR_DUPLICATE_GROUPS,
        realistic_tables,
    )


def test_keeps_one_row_per_group_without_tiling_for_near_duplicates_or_shared_passages(
    spark, monkeypatch
):
    monkeypatch.delattr(near_duplicates, "_links_in_tiles")
    rng = random.Random(2)
    base, passage = prose(rng, 400), prose(rng, 100)
    rows = [
        (doc_id, " ".join(replace_words(rng, base, [doc_id]))) for doc_id in range(300)
    ]
    rows += [(doc_id, " ".join(passage + prose(rng, 30))) for doc_id in range(300, 400)]
    docs_df = documents(
        spark,
        [
            *rows,
            rows[0],
            rows[1],
            rows[300],
            (500, None),
            (501, None),
            (None, rows[0][1]),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for doc_id, in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        0,
        *range(300, 400),
        500,
        501,
    ]


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000, 2000), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(60)),
        (5000, 5000),
        (7, 999),
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), links_per_task=50
    )
    assert collect_sorted(components_df) == sorted(
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    )


def random_set(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(-(2**63), 2**63, size)


def test_merged_sketches_equal_sketch_of_union():
    elements = random_set(3000, 0)
    sketches = setsketch.compute_sketch(elements[:2000]), setsketch.compute_sketch(
        elements[1500:]
    )
    assert (setsketch.merge(*sketches) == setsketch.compute_sketch(elements)).all()
    assert (
        setsketch.merge(sketches[0], setsketch.compute_sketch(elements[:0]))
        == sketches[0]
    ).all()


@pytest.mark.parametrize(
    "only_left, only_right", [(0, 0), (20, 20), (0, 40), (50, 50), (100, 100)]
)
def test_joint_estimate_maximizes_likelihood_and_approximates_true_jaccard(
    only_left, only_right
):
    sets = [random_set(200, seed) for seed in range(300)]
    left = np.array(
        [setsketch.compute_sketch(elements[: 200 - only_right]) for elements in sets]
    )
    right = np.array(
        [setsketch.compute_sketch(elements[only_left:]) for elements in sets]
    )
    likelihood = setsketch.JointLikelihood(
        left, right, np.array(200 - only_right), np.array(200 - only_left)
    )
    true_jaccard = 1 - (only_left + only_right) / 200
    estimate = likelihood.estimate()
    assert abs(estimate.mean() - true_jaccard) < 0.01 and estimate.std() < 0.04
    assert (likelihood.log_at(estimate) >= likelihood.log_at(true_jaccard) - 0.01).all()
    assert (likelihood.may_reach(0.8) == (true_jaccard >= 0.8)).all()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_bands_have_low_false_negative_rate_at_threshold(threshold):
    num_bands, band_width = setsketch.band_layout(threshold)
    assert (
        num_bands * band_width <= setsketch.NUM_REGISTERS
        and (1 - threshold**band_width) ** num_bands <= 1e-6
    )
