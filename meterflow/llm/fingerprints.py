"""Document fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

A text's hash is the sum of its code points times increasing powers of a base, modulo a prime. Prefix sums give
the hash of any span in constant time, so two spans can be compared without scanning them.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce

from meterflow.llm.batches import make_row_udf
from meterflow.llm.tables import select_doc_texts

# Three independent hashes, 93 bits in total. The primes are small enough for sums of residues to fit in 64 bits.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_583_458_089, 950_706_376, 742_938_285)
# Span length used to match text between edits. Shorter spans, such as single words, match by chance.
ANCHOR_CHARS = 16


class RollingHasher:
    """Builds ``PrefixHashes``, caching the base powers for the longest text seen so far."""

    def __init__(self):
        self._powers = np.ones((len(PRIMES), 1), np.uint64)

    def __call__(self, text: str | None) -> "PrefixHashes":
        # Add 1 to each code point so that leading and trailing NULs affect the hash.
        symbols = np.frombuffer((text or "").encode("utf-32-le"), "<u4") + np.uint64(1)
        while (n_cached := self._powers.shape[1]) <= len(symbols):
            next_powers = [
                row * pow(base, n_cached, prime) % prime
                for row, base, prime in zip(self._powers, BASES, PRIMES)
            ]
            self._powers = np.hstack((self._powers, next_powers))

        sums = np.zeros((len(PRIMES), len(symbols) + 1), np.uint64)
        for row, powers, prime in zip(sums, self._powers, PRIMES):
            terms = symbols * powers[: len(symbols)]
            # In NumPy, floor division by a constant is several times faster than modulo.
            terms -= terms // prime * prime
            terms.cumsum(out=row[1:])
        return PrefixHashes(sums, self._powers)


class PrefixHashes:
    """Prefix hash arrays for one text. Positions are zero-based, and positions and lengths are in code points."""

    def __init__(self, sums: np.ndarray, powers: np.ndarray):
        self.length = sums.shape[1] - 1
        self._sums, self._powers = sums, powers
        self._rows = list(zip(map(memoryview, sums), map(memoryview, powers), PRIMES))

    @property
    def fingerprint(self) -> str:
        """The length and the hashes of the whole text, as 32 hexadecimal digits."""
        return f"{self.length:08x}" + "".join(
            f"{sums[self.length] % prime:08x}" for sums, _, prime in self._rows
        )

    def spans_equal(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether both spans are in bounds and have equal hashes."""
        if min(start, other_start, length) < 0 or length > min(
            self.length - start, other.length - other_start
        ):
            return False
        for (sums, powers, prime), (other_sums, other_powers, _) in zip(
            self._rows, other._rows
        ):
            # Each span's sum is scaled by base**start, so cross-multiply to make the two comparable.
            span_hash = (sums[start + length] - sums[start]) * other_powers[other_start]
            other_span_hash = (
                other_sums[other_start + length] - other_sums[other_start]
            ) * powers[start]
            if (span_hash - other_span_hash) % prime:
                return False
        return True

    def extension(
        self,
        start: int,
        other: "PrefixHashes",
        other_start: int,
        backwards: bool = False,
    ) -> int:
        """Binary search for the longest common extension length from these positions, forwards or backwards."""
        high = (
            min(start, other_start)
            if backwards
            else min(self.length - start, other.length - other_start)
        )
        low, probe = 0, 1
        while low < high:
            offset = probe if backwards else 0
            if self.spans_equal(start - offset, other, other_start - offset, probe):
                low = probe
            else:
                high = probe - 1
            probe = (low + high + 1) // 2
        return low

    def common_ends(self, other: "PrefixHashes") -> tuple[int, int]:
        """Return the common prefix and suffix lengths, capping the suffix so that they do not overlap."""
        prefix = self.extension(0, other, 0)
        suffix = self.extension(self.length, other, other.length, backwards=True)
        return prefix, min(suffix, self.length - prefix, other.length - prefix)

    def common_middle(self, other: "PrefixHashes", prefix: int, suffix: int) -> int:
        """Count the code points in shared substrings, in any order, between the common prefix and suffix.

        A substring must be at least ``ANCHOR_CHARS`` long, and counts only as many times as it occurs in both texts.
        """
        texts = self, other
        anchor_counts = [
            text.length - prefix - suffix - ANCHOR_CHARS + 1 for text in texts
        ]
        if min(anchor_counts) <= 0:
            return 0
        longer_text = max(texts, key=lambda text: text.length)
        descending_powers = longer_text._powers[:, longer_text.length :: -1]
        anchor_hashes = [
            text._anchors(0, slice(prefix, prefix + count), descending_powers)
            for text, count in zip(texts, anchor_counts)
        ]

        # Bucket by the low hash bits to prune most spans unique to one text before sorting.
        seen = np.zeros(8 << min(anchor_counts).bit_length(), np.uint8)
        buckets = [hashes & len(seen) - 1 for hashes in anchor_hashes]
        seen[buckets[0]] = 1
        seen[buckets[1]] |= 2
        starts = [np.flatnonzero(seen[text_buckets] == 3) for text_buckets in buckets]
        keys = [
            hashes[offsets] << 31
            | text._anchors(1, prefix + offsets, descending_powers)
            for text, hashes, offsets in zip(texts, anchor_hashes, starts)
        ]
        return min(
            _count_matched_chars(starts[0], *keys),
            _count_matched_chars(starts[1], *keys[::-1]),
        )

    def _anchors(
        self, hash_index: int, starts: slice | np.ndarray, descending_powers: np.ndarray
    ) -> np.ndarray:
        """Hash the anchor span at each start. Scaling by descending powers makes the hashes position-independent."""
        sums = self._sums[hash_index]
        prime = PRIMES[hash_index]
        hashes = sums[ANCHOR_CHARS:][starts] - sums[starts]
        hashes = (hashes - hashes // prime * prime) * descending_powers[hash_index][
            starts
        ]
        return (hashes - hashes // prime * prime).view(np.int64)


def _count_matched_chars(
    starts: np.ndarray, keys: np.ndarray, other_keys: np.ndarray
) -> int:
    """Count the code points covered by anchors matched one-to-one with the other text. ``starts`` must be ascending."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    other_sorted_keys = np.sort(other_keys)
    occurrence_index = np.arange(len(sorted_keys)) - sorted_keys.searchsorted(
        sorted_keys
    )
    matched_starts = np.sort(
        starts[
            order[
                occurrence_index
                < other_sorted_keys.searchsorted(sorted_keys, "right")
                - other_sorted_keys.searchsorted(sorted_keys)
            ]
        ]
    )
    return (
        ANCHOR_CHARS + int(np.minimum(np.diff(matched_starts), ANCHOR_CHARS).sum())
        if len(matched_starts)
        else 0
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``fingerprint``. Identical texts have identical fingerprints.

    Null text is treated as empty. Rows are processed independently, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces an empty result.
    """
    return select_doc_texts(docs).select(
        "doc_id", compare_versions(["text"])[0]["fingerprint"].alias("fingerprint")
    )


def compare_versions(text_cols: Sequence[Column | str]) -> Column:
    """Fingerprint several text columns, such as revisions, and compare each with the first.

    Returns one struct per text: ``fingerprint``, ``n_chars``, ``common_prefix``, ``common_suffix`` and ``likeness``,
    the fraction of the longer text covered by the prefix, the suffix and the shared substrings between them. Moved
    substrings count too, but only identical texts score 1. Nulls are treated as empty. Each text uses 24 bytes per
    code point while its row is compared, and several times that during substring matching.
    """
    hasher = RollingHasher()

    def compare(*versions):
        hashes = [hasher(text) for text in versions]
        results = []
        for version in hashes:
            affix_lengths = hashes[0].common_ends(version)
            max_length = max(hashes[0].length, version.length)
            n_matched = min(
                sum(affix_lengths) + hashes[0].common_middle(version, *affix_lengths),
                max_length - 1,
            )
            results.append(
                (
                    version.fingerprint,
                    version.length,
                    *affix_lengths,
                    n_matched / max_length if affix_lengths[0] < max_length else 1.0,
                )
            )
        return results

    fields = "fingerprint string, n_chars bigint, common_prefix bigint, common_suffix bigint, likeness double"
    return make_row_udf(compare, f"array<struct<{fields}>>")(*text_cols)


def common_extension_lengths(
    text: Column | str, starts: Column, other: Column | str, other_starts: Column
) -> Column:
    """Return the longest common extension, in code points, for each pair of starts, or 0 if either is out of range.

    Two spans are equal if the result is at least their length. Each text is hashed once, regardless of the number
    of starts. Null texts and null arrays are treated as empty, but array elements must not be null.
    """
    hasher = RollingHasher()

    def compute_lengths(left, left_starts, right, right_starts):
        left, right = hasher(left), hasher(right)
        return [
            left.extension(int(left_start), right, int(right_start))
            for left_start, right_start in zip(left_starts, right_starts)
        ]

    starts, other_starts = (
        coalesce(column, array()).cast("array<bigint>")
        for column in (starts, other_starts)
    )
    return make_row_udf(compute_lengths, "array<bigint>")(
        text, starts, other, other_starts
    )
