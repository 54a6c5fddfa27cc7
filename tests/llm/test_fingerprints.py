import random
from collections import Counter
from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from meterflow.llm.fingerprints import (
    BASES,
    PRIMES,
    RollingHasher,
    common_extension_lengths,
    compare_versions,
    fingerprint_documents,
)
from tests.llm.corpus import documents, replace_words, prose
from tests.made_up import make_df, collect_sorted

TEXTS = st.text("ab\0\U0010ffff", max_size=30)
POSITIONS = st.integers(0, 12)


def reference_common_chars(left: str, right: str) -> int:
    """Count characters in the common prefix, suffix and shared 16-grams between them, respecting multiplicity."""

    def count_covered_chars(text, other):
        unmatched = Counter(other[i : i + 16] for i in range(len(other) - 15))
        positions = set()
        for i in range(len(text) - 15):
            if unmatched[span := text[i : i + 16]]:
                unmatched[span] -= 1
                positions.update(range(i, i + 16))
        return len(positions)

    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    return (
        prefix_len
        + suffix_len
        + min(count_covered_chars(left, right), count_covered_chars(right, left))
    )


@given(
    *[
        st.lists(
            st.sampled_from(
                ["a", "\0", "ab" * 9, "\U0010ffff" * 17, "the quick brown fox"]
            )
        ).map("".join)
    ]
    * 2
)
@settings(deadline=None, max_examples=300)
def test_common_char_count_matches_direct_comparison(left, right):
    left_hashed, right_hashed = map(RollingHasher(), (left, right))
    affix_lengths = left_hashed.common_ends(right_hashed)
    assert sum(affix_lengths) + left_hashed.common_middle(
        right_hashed, *affix_lengths
    ) == reference_common_chars(left, right)


@given(TEXTS, TEXTS, POSITIONS, POSITIONS, POSITIONS)
@settings(deadline=None, max_examples=500)
def test_spans_and_extensions_match_direct_comparison(
    left, right, start, other_start, length
):
    right += left[start:]
    left_hashed, right_hashed = map(RollingHasher(), (left, right))
    in_bounds = start + length <= len(left) and other_start + length <= len(right)
    is_equal = in_bounds and left[start:][:length] == right[other_start:][:length]
    assert left_hashed.spans_equal(start, right_hashed, other_start, length) == is_equal
    assert left_hashed.extension(start, right_hashed, other_start) == len(
        commonprefix([left[start:], right[other_start:]])
    )

    prefix_len = len(commonprefix([left, right]))
    assert left_hashed.common_ends(right_hashed) == (
        prefix_len,
        len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]])),
    )
    assert (left_hashed.fingerprint == right_hashed.fingerprint) == (left == right)


def test_fingerprint_matches_polynomial_hash_without_overflow():
    text = "\U0010ffff" * 20_000
    power_tables = (
        [pow(base, i, prime) for i in range(len(text))]
        for base, prime in zip(BASES, PRIMES)
    )
    hashes = [
        0x110000 * sum(powers) % prime for powers, prime in zip(power_tables, PRIMES)
    ]
    assert RollingHasher()(text).fingerprint == "".join(
        f"{value:08x}" for value in (len(text), *hashes)
    )


def test_only_equal_texts_share_a_fingerprint(spark):
    long_text = "word " * 200_000
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, None),
        (3, ""),
        (4, "\0"),
        (5, long_text + "a"),
        (6, long_text + "b"),
    ]
    ids, fingerprints = zip(
        *collect_sorted(fingerprint_documents(documents(spark, rows)))
    )
    assert list(ids) == [doc_id for doc_id, _ in rows]
    assert list(map(fingerprints.index, fingerprints)) == [0, 0, 0, 3, 3, 5, 6, 7]


def test_compares_versions_against_first_version(spark):
    versions = [(1, "the red car", "the blue car"), (2, None, ""), (3, "ab", None)]
    df = make_df(spark, "n int, old string, new string", versions)
    comparison_df = df.select(
        "n", compare_versions(["old", "new"])[1].alias("new")
    ).select("n", "new.*")
    assert collect_sorted(comparison_df.drop("fingerprint")) == [
        (1, 12, 4, 4, 8 / 12),
        (2, 0, 0, 0, 1.0),
        (3, 0, 0, 0, 0.0),
    ]


def test_similarity_includes_matching_spans_between_edits(spark):
    rng = random.Random(0)
    words = prose(rng, 400)
    variants = [
        replace_words(rng, words, [0, 100, 250, 399]),
        words[200:] + words[:200],
        prose(rng, 400),
    ]
    versions = [
        (n, " ".join(words), " ".join(variant)) for n, variant in enumerate(variants)
    ]
    df = make_df(spark, "n int, old string, new string", versions)
    comparison_df = df.select(
        "n", compare_versions(["old", "new"])[1]["likeness"].alias("likeness")
    )
    edited, reordered, unrelated = (
        similarity for _, similarity in collect_sorted(comparison_df)
    )
    assert 0.98 < edited < 1 and 0.98 < reordered < 1 and unrelated < 0.01


def test_computes_multiple_common_extensions_per_row(spark):
    schema = "text string, starts array<int>, others array<int>"
    df = make_df(
        spark,
        schema,
        [("abracadabra", [0, 0, 3, -1, 99], [7, 0, 5, 0, 0]), (None, None, None)],
    )
    extensions = common_extension_lengths("text", col("starts"), "text", col("others"))
    assert collect_sorted(df.select(extensions.alias("lengths"))) == [
        ([],),
        ([4, 11, 1, 0, 0],),
    ]
