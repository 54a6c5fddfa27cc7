import random
import re
from itertools import combinations

import pytest

from meterflow.llm import queries
from meterflow.llm.decontamination import OverlapRule, find_overlaps, flag_contaminated
from tests.comparison import run_sql
from tests.llm.corpus import documents, replace_words, prose, with_clashing_columns
from tests.made_up import make_df, collect_sorted


def items(spark, rows):
    return with_clashing_columns(
        make_df(spark, "item_id bigint, text string", list(rows))
    )


def brute_force_match(words: list[str], item: list[str]):
    """Yield overlaps by checking every window at every alignment of the benchmark item with the document."""
    width, max_mismatches = (13, 2) if len(item) >= 13 else (max(len(item), 8), 1)
    for shift in range(-len(item), len(words)):
        aligned = range(max(shift, 0), min(len(words), shift + len(item)))
        mismatches = {i: words[i] != item[i - shift] for i in aligned}
        windows = [
            aligned[start : start + width] for start in range(len(aligned) - width + 1)
        ]
        if covered := {
            i
            for window in windows
            if sum(map(mismatches.get, window)) <= max_mismatches
            for i in window
        }:
            yield min(covered), len(covered), sum(map(mismatches.get, covered)), len(
                item
            )


def test_overlaps_match_brute_force_for_all_substitution_positions(
    spark, no_broadcasts
):
    rng = random.Random(0)
    benchmark = [*(prose(rng, length) for length in (13, 30, 12, 8, 7)), ["la"] * 15]
    texts = [
        replace_words(rng, benchmark[0], indices)
        for count in (2, 3)
        for indices in combinations(range(13), count)
    ]
    for item in benchmark * 25:
        quoted = replace_words(
            rng,
            item,
            rng.sample(range(len(item)), rng.choice([0, 0, 1, len(item) // 5])),
        )
        texts.append(
            prose(rng, rng.randrange(3))
            + quoted[rng.choice([0, 0, 4]) :]
            + prose(rng, rng.randrange(3))
        )

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    assert collect_sorted(
        find_overlaps(docs_df, items(spark, enumerate(map(" ".join, benchmark))))
    ) == sorted(
        {
            (doc_id, item_id, *overlap)
            for doc_id, words in enumerate(texts)
            for item_id, item in enumerate(benchmark)
            for overlap in brute_force_match(words, item)
        }
    )


def test_detects_contamination_despite_case_punctuation_length_and_edge_case_rows(
    spark,
):
    rng = random.Random(1)
    first, second, long_text = (
        " ".join(prose(rng, length)) for length in (19, 15, 100_000)
    )
    benchmark = [
        (5, f"Straße {first}"),
        (9, f"Straße {first}"),
        (None, second),
        (1, None),
        (2, ""),
    ]
    quote = "“STRASSE” " + first.upper().replace(" ", "!! ")
    rows = [
        (1, quote),
        (1, quote),
        (2, f"{long_text} {second}"),
        (3, long_text),
        (4, None),
        (5, ""),
        (None, quote),
    ]
    assert collect_sorted(
        flag_contaminated(documents(spark, rows), items(spark, benchmark))
    ) == [
        (1, 1, 5, 0, 20, 0, 20),
        (2, 1, None, 100_000, 15, 0, 15),
    ]


def test_matches_short_and_cjk_items_and_logs_count_below_min_length(spark, caplog):
    rng = random.Random(2)
    short_items = {length: prose(rng, length) for length in range(8, 13)}
    quotes = {
        100 * n + i: replace_words(rng, item, [i])
        for n, item in short_items.items()
        for i in range(n)
    }
    # These questions are synthetic test data.
    chinese = "哪一条河流经过这座古老的城市？"
    japanese = "この町でいちばん古い橋はどれですか"
    benchmark = [
        (1, chinese),
        (2, japanese),
        (3, "too short"),
        *((n, " ".join(item)) for n, item in short_items.items()),
    ]
    rows = [(1, f"他问{chinese}没人知道"), (2, f"問{japanese}答"), (3, "too short")]
    rows += [(doc_id, " ".join(words)) for doc_id, words in quotes.items()]
    overlaps_df = find_overlaps(documents(spark, rows), items(spark, benchmark))
    assert collect_sorted(
        overlaps_df, "doc_id", "item_id", "first_word", "n_substituted"
    ) == [
        (1, 1, 2, 0),
        (2, 2, 1, 0),
        *((doc_id, doc_id // 100, 0, 1) for doc_id in quotes),
    ]
    assert "1 benchmark items have under 8 words" in caplog.text


def test_empty_benchmark_returns_no_overlaps(spark):
    assert find_overlaps(documents(spark, [(1, "a " * 20)]), items(spark, [])).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(substitutions=3)
    OverlapRule(substitutions=3, masks=("111101", "110111", "1101000011"))


def test_flags_exactly_the_realistic_documents_containing_a_benchmark_item(
    spark, realistic_tables
):
    def load_normalized_texts(table):
        rows = run_sql(f"FROM {table}", realistic_tables).to_pylist()
        tokenized = (re.findall(r"\w+", row["text"].casefold()) for row in rows)
        return {
            row.get("doc_id", row.get("item_id")): f" {' '.join(words)} "
            for row, words in zip(rows, tokenized)
        }

    passages = load_normalized_texts("benchmark").values()
    expected_ids = sorted(
        doc_id
        for doc_id, text in load_normalized_texts("documents").items()
        if any(item in text for item in passages)
    )
    assert (
        [
            row[0]
            for row in collect_sorted(
                queries.contaminated_documents(spark, realistic_tables)
            )
        ]
        == expected_ids
        != []
    )
