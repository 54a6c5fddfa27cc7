"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A *seed* hashes the words at a mask's 1 positions and skips those at its 0 positions, where it therefore tolerates
substitutions. Matching seeds give candidate document-item alignments, which are then verified word by word.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    col,
    count_distinct,
    expr,
    inline,
    least,
    lit,
    min_by,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from meterflow.llm.batches import map_partitions
from meterflow.llm.tables import select_doc_texts, anti_join_docs
from meterflow.llm.words import tokenize_multilingual, hash_windows, hash_words
from meterflow.sources.folders import materialize, scratch_scope

log = logging.getLogger(__name__)

# The Bloom filter of benchmark seeds has 2**20 64-bit blocks (8 MB) regardless of benchmark size. With ten million
# seeds the false positive rate is 1 in 14, which affects run time but never the result.
_FILTER_ADDRESS_BITS = 20

_SEEDED_SCHEMA = "words array<bigint>, seeds array<bigint>, positions array<bigint>"
_OVERLAP_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, n_substituted bigint, item_words bigint"


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` consecutive words match with at most ``substitutions`` mismatches.

    Shorter items must match in full, with at most ``short_substitutions`` mismatches. Items under ``min_words`` are
    skipped as too generic. ``masks`` (``short_masks`` for shorter items) must guarantee a seed match for every overlap.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    short_substitutions: int = 1
    short_masks: tuple[str, ...] = ("1011111", "1110111", "1111101")

    def __post_init__(self) -> None:
        for item_length in (self.min_words, self.window):
            masks, (width, max_mismatches) = self.masks_for(
                item_length
            ), self._tolerance(item_length)
            if not all(
                _has_intact_seed(masks, width, positions)
                for positions in combinations(range(width), max_mismatches)
            ):
                raise ValueError(
                    f"the masks {', '.join(masks)} would miss some overlaps"
                )

    def masks_for(self, item_length: int) -> tuple[str, ...]:
        return self.masks if item_length >= self.window else self.short_masks

    def covered(self, mismatches: np.ndarray, item_length: int) -> np.ndarray:
        """Return the aligned positions inside an overlap, given a mismatch flag for each position."""
        width, max_mismatches = self._tolerance(item_length)
        if len(mismatches) < width:
            return np.empty(0, int)
        kernel = np.ones(width, int)
        return np.flatnonzero(
            np.convolve(
                np.convolve(mismatches, kernel, "valid") <= max_mismatches, kernel
            )
        )

    def _tolerance(self, item_length: int) -> tuple[int, int]:
        """Return the window width and mismatch limit. The limit for short items is capped at ``substitutions``."""
        if item_length >= self.window:
            return self.window, self.substitutions
        return item_length, min(self.short_substitutions, self.substitutions)


def _mask_offsets(masks: Iterable[str]) -> list[list[int]]:
    return [[offset for offset, bit in enumerate(mask) if bit == "1"] for mask in masks]


def _has_intact_seed(
    masks: Iterable[str], length: int, mismatch_positions: tuple[int, ...]
) -> bool:
    placements = (
        [start + offset for offset in mask]
        for mask in _mask_offsets(masks)
        for start in range(length - mask[-1])
    )
    return any(map(set(mismatch_positions).isdisjoint, placements))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a benchmark item.

    Output columns are ``doc_id``, ``item_id``, ``first_word`` (zero-based start in the document), ``n_words``
    (overlap length), ``n_substituted`` and ``item_words``. Matching ignores case and punctuation. In scripts without
    spaces, each character counts as a word. A warning reports how many items are too short to search.

    A fixed-size Bloom filter prunes seeds before the join, so clean text is scanned once and never shuffled. Join
    inputs are materialized so that adaptive query execution can handle skew from items quoted by many documents.

    Null and empty texts never match, and long texts are not truncated. Documents with a null id are skipped. Items
    are deduplicated by text, keeping the smallest id, and duplicate rows produce a single result. Other columns are
    ignored. The result is empty if either input is empty.
    """
    length_cap = max(rule.window, rule.min_words)
    with scratch_scope() as persist_result:
        items = materialize(_seed_benchmark_items(benchmark, rule))
        length_counts = dict(
            items.groupBy(least(size("words"), lit(length_cap))).count().collect()
        )
        if n_skipped := sum(
            count for length, count in length_counts.items() if length < rule.min_words
        ):
            log.warning(
                "%d benchmark items have under %d words and are not searched",
                n_skipped,
                rule.min_words,
            )
        masks = {
            mask
            for length in length_counts
            if length >= rule.min_words
            for mask in rule.masks_for(length)
        }

        item_seeds = _explode_seeds(items, "item_no", "item_position")
        candidates = materialize(
            _find_candidate_docs(
                select_doc_texts(docs).dropna(),
                _build_bloom_filter(item_seeds),
                masks or rule.masks,
            )
        )

        seed_matches = _explode_seeds(candidates, "doc_id", "position").join(
            item_seeds, "seed"
        )
        alignments = seed_matches.select(
            "doc_id", "item_no", expr("position - item_position AS shift")
        ).distinct()
        return persist_result(
            _verify_alignments(alignments, candidates, items, rule).distinct()
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each contaminated document's ``doc_id``, matched item count (``n_items``) and longest overlap.

    Clean documents are omitted. Edge cases are handled as in ``find_overlaps``.
    """
    overlaps = find_overlaps(docs, benchmark, rule)
    sort_key = struct(-col("n_words"), "n_substituted", "item_id", "first_word")
    longest_overlap = min_by(struct(*overlaps.columns[1:]), sort_key).alias("longest")
    n_items = count_distinct(struct("item_id")).alias("n_items")
    return (
        overlaps.groupBy("doc_id")
        .agg(n_items, longest_overlap)
        .select("doc_id", "n_items", "longest.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose id is reported by ``find_overlaps``. All columns and rows with a null id are preserved."""
    return anti_join_docs(docs, find_overlaps(docs, benchmark, rule))


def _compute_seeds(
    word_hashes: np.ndarray, mask_offsets: list[list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply every mask at every position and return the seeds and their start positions."""
    seeds_per_mask = [hash_windows(word_hashes, offsets) for offsets in mask_offsets]
    return np.concatenate(seeds_per_mask), np.concatenate(
        [np.arange(len(seeds)) for seeds in seeds_per_mask]
    )


def _seed_benchmark_items(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compute seeds per distinct item, keyed by a text hash (``item_no``) because ids may be null or duplicated."""

    def add_seeds(rows):
        for item_no, item_id, text in rows:
            word_hashes = hash_words(tokenize_multilingual(text))
            searchable_hashes = (
                word_hashes if len(word_hashes) >= rule.min_words else word_hashes[:0]
            )
            yield item_no, item_id, word_hashes, *_compute_seeds(
                searchable_hashes, _mask_offsets(rule.masks_for(len(word_hashes)))
            )

    distinct_items = (
        benchmark.filter(col("text").isNotNull())
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    keyed_items = distinct_items.select(
        xxhash64("text").alias("item_no"), col("item_id").cast("bigint"), "text"
    )
    return map_partitions(
        keyed_items, add_seeds, f"item_no bigint, item_id bigint, {_SEEDED_SCHEMA}"
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's high bits select a block, and its next two 6-bit fields each set a bit."""
    shift = 64 - _FILTER_ADDRESS_BITS
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift - offset}) & 63))"
        for offset in (6, 12)
    )
    blocks = item_seeds.groupBy(shiftrightunsigned("seed", shift).alias("address")).agg(
        bit_or(expr(bitmask_sql))
    )
    addresses, values = (column.to_numpy() for column in blocks.toArrow().columns)
    bloom_filter = np.zeros(2**_FILTER_ADDRESS_BITS, np.int64)
    bloom_filter[addresses] = values
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    shift = 64 - _FILTER_ADDRESS_BITS
    # A negative address indexes from the end, selecting the same block as its unsigned value.
    blocks = bloom_filter[seeds >> shift]
    return np.flatnonzero(
        blocks >> (seeds >> shift - 6 & 63) & blocks >> (seeds >> shift - 12 & 63) & 1
    )


def _find_candidate_docs(
    docs: DataFrame, bloom_filter: np.ndarray, masks: Iterable[str]
) -> DataFrame:
    """Return documents with at least one Bloom filter hit, keeping only the seeds that hit."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)
    offsets = _mask_offsets(masks)

    def filter_partition(rows):
        for doc_id, text in rows:
            word_hashes = hash_words(tokenize_multilingual(text))
            seeds, positions = _compute_seeds(word_hashes, offsets)
            if len(hit_indices := _probe_bloom_filter(broadcast_filter.value, seeds)):
                yield doc_id, word_hashes, seeds[hit_indices], positions[hit_indices]

    return map_partitions(docs, filter_partition, f"doc_id bigint, {_SEEDED_SCHEMA}")


def _explode_seeds(df: DataFrame, id_col: str, position_col: str) -> DataFrame:
    return df.select(
        id_col, inline(arrays_zip("seeds", "positions")).alias("seed", position_col)
    )


def _verify_alignments(
    alignments: DataFrame, candidates: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Compare each item with its aligned passage. Documents are sliced before the final join to reduce shuffle size."""

    def verify_partition(rows) -> Iterator[tuple]:
        for doc_id, item_id, shift, passage, item in rows:
            mismatches = passage != item[max(-shift, 0) :][: len(passage)]
            if len(positions := rule.covered(mismatches, len(item))):
                yield doc_id, item_id, max(shift, 0) + positions[0], len(
                    positions
                ), mismatches[positions].sum(), len(item)

    with_item_length = alignments.join(
        items.select("item_no", size("words").alias("item_words")), "item_no"
    )
    passage = expr(
        "slice(words, greatest(shift, 0) + 1, item_words + least(shift, 0)) AS passage"
    )
    passages = with_item_length.join(
        candidates.select("doc_id", "words"), "doc_id"
    ).select("doc_id", "item_no", "shift", passage)
    candidate_pairs = passages.join(items, "item_no").select(
        "doc_id", "item_id", "shift", "passage", "words"
    )
    return map_partitions(candidate_pairs, verify_partition, _OVERLAP_SCHEMA)
