"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import json
import re

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Outside these stable blocks, the two libraries' Unicode versions may disagree on which characters are letters.
_UNSTABLE_UNICODE_PATTERN = re.compile(
    "[^\u0000-\u04ff\u1e00-\u206f\u20a0-\u20b5\u2100-\u214f\u3000-\u30ff\u4e00-\u9fa5]"
)
# tiktoken takes quadratic time on very long words and overflows its stack on very long whitespace runs.
_RUN_CHARS = 2_000


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level BPE vocabulary is also loaded into tiktoken, which returns the same ids six times as fast
    and is used for every text on which the two libraries are known to agree. The tokenizer file is read only on
    the driver, and its content is broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        self.highest_id = max(tokenizer.get_vocab().values())
        self._added = [token["content"] for token in config["added_tokens"]]
        self._general = spark.sparkContext.broadcast(tokenizer)
        self._fast = spark.sparkContext.broadcast(_as_tiktoken(config))

    def encode(self, text: str) -> np.ndarray:
        if self._fast.value is not None and self._is_ordinary(text):
            return self._fast.value.encode_to_numpy(text, disallowed_special=())
        (encoded,) = self._general.value.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32)

    def _is_ordinary(self, text: str) -> bool:
        if any(token in text for token in self._added) or (
            not text.isascii() and _UNSTABLE_UNICODE_PATTERN.search(text)
        ):
            return False
        chunks = (
            text[end - _RUN_CHARS : end]
            for end in range(_RUN_CHARS, len(text), _RUN_CHARS)
        )
        return all(len(chunk.split(maxsplit=1)) == 2 for chunk in chunks)


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer with ids in merge order to tiktoken. Return None for any other."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return None
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
    ):
        return None

    # Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = dict(zip(printable, printable)) | dict(
        enumerate(sorted(set(range(256)) - set(printable)), 256)
    )
    base_tokens = [chr(code) for code in byte_decoder]
    merged_tokens = [left + right for left, right in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not model["vocab"].keys() >= set(base_tokens):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in base_tokens + merged_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
