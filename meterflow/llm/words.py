"""Word tokenization and 64-bit hashing of words and n-grams. Hashes are deterministic across machines."""

import re
import string
import unicodedata
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_ASCII_PUNCTUATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Punctuation and spaces from Latin-1, the General Punctuation block, and Chinese and Japanese.
_UNICODE_PUNCTUATION = re.compile(
    "[\u0080-\u00bf\u2000-\u206f\u3000-\u303f\ufeff\uff01-\uff0f\uff1a-\uff1f]"
)
# Thai, Lao, Tibetan, Burmese and Khmer, then kana and Han characters.
_UNSPACED_SCRIPT_RANGES = (
    "\u0e00-\u109f\u1780-\u17ff"
    "\u3040-\u30ff\u31f0-\u31ff\uff66-\uff9f\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
)
_COMBINING_MARKS = "".join(
    char
    for char in map(chr, range(0x0E00, 0x3100))
    if unicodedata.category(char).startswith("M")
)
_UNSPACED_CHARACTER = re.compile(f"([{_UNSPACED_SCRIPT_RANGES}][{_COMBINING_MARKS}]*)")


def split_on_whitespace(text: str) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing A-Z and preserving punctuation."""
    return text.encode().lower().split()


def split_words(text: str) -> list[bytes]:
    """Apply Unicode case folding and split text on whitespace and punctuation."""
    normalized = text.casefold()
    if not normalized.isascii():
        normalized = _UNICODE_PUNCTUATION.sub(" ", normalized)
    return normalized.encode().translate(_ASCII_PUNCTUATION_TABLE).split()


def tokenize_multilingual(text: str) -> list[bytes]:
    """Like ``split_words``, but in unspaced scripts each character and its combining marks form one token."""
    return split_words(
        text if text.isascii() else " ".join(_UNSPACED_CHARACTER.split(text))
    )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return one hash per full sliding window, combining the word hashes at the given ascending ``offsets``."""
    num_windows = max(len(hashes) - offsets[-1], 0)
    window_hashes = np.zeros(num_windows, np.int64)
    for offset in offsets:
        odd_factor = xxh3_64_intdigest(b"", offset) >> 1 | 1
        window_hashes += hashes[offset : offset + num_windows] * odd_factor
    return window_hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Like ``np.unique``, but several times faster on document-sized arrays."""
    sorted_values = np.sort(values)
    return np.concatenate(
        (sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]])
    )
