import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterflow.llm import queries
from meterflow.llm.packing import TOKEN_DTYPE, assemble_sequences, pack_documents
from meterflow.llm.tokens import TokenEncoder
from tests.comparison import run_sql
from tests.llm.corpus import documents, prose


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark):
    return TokenEncoder(spark, queries.default_tokenizer_path())


TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "the",
    "ing",
    "a",
    "0",
    "12",
    "!",
    "=",
    "-",
    "<|endoftext|>",
]
CHARACTERS = st.characters(max_codepoint=0x4FF) | st.characters(codec="utf-8")


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | CHARACTERS).map("".join))
@settings(deadline=None, max_examples=300)
def test_fast_path_matches_reference_tokenizer(encoder, plain_ids, text):
    assert encoder.encode(text).tolist() == plain_ids(text)


def test_unicode_characters_and_long_runs_match_reference_tokenizer(encoder, plain_ids):
    texts = [
        f"a{char}1{char}!{char} {char}{char} b'{char}"
        for char in map(chr, range(0x5000))
    ]
    for text in [
        *texts,
        *(
            fragment * count
            for fragment in TEXT_FRAGMENTS[:-1]
            for count in (7, 64, 1500)
        ),
        " " * 200_000,
    ]:
        assert encoder.encode(text).tolist() == plain_ids(text)


def test_other_tokenizer_types_are_used_unmodified(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Hello,  World", add_special_tokens=False).ids
    )
    assert TokenEncoder(spark, path).encode("Hello,  World").tolist() == expected


def test_concatenates_documents_and_pads_only_last_sequence(spark, plain_ids):
    rng = random.Random(0)
    rows = [(doc_id, " ".join(prose(rng, rng.randrange(40)))) for doc_id in range(60)]
    rows = [
        (-1, " a" * 31),
        *rows,
        (60, None),
        (61, ""),
        (None, "no id"),
        rows[3],
        (62, " ".join(prose(rng, 20_000))),
    ]
    chunks_df = pack_documents(
        documents(spark, rows), queries.default_tokenizer_path(), sequence_tokens=32
    )
    sequences = sorted(assemble_sequences(chunks_df, 32, pad_id=7).collect())

    expected = [token for _, text in rows for token in [*plain_ids(text), 1]]
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(-(-len(expected) // 32))
    )
    tokens = np.frombuffer(
        b"".join(sequence.token_ids for sequence in sequences), TOKEN_DTYPE
    )
    assert tokens.tolist() == expected + [7] * (-len(expected) % 32)

    boundaries = [
        boundary for sequence in sequences for boundary in sequence.boundaries
    ]
    token_sources = [
        (boundary.doc_id, boundary.start + i)
        for boundary in boundaries
        for i in range(boundary.length)
    ]
    assert token_sources == [
        (doc_id, i) for doc_id, text in rows for i in range(len(plain_ids(text)) + 1)
    ]


def test_chunks_of_realistic_documents_contain_each_token_once_without_gaps(
    spark, realistic_tables, plain_ids
):
    rows = run_sql("FROM documents", realistic_tables).to_pylist()
    tokens_by_doc = {
        row["doc_id"]: np.array([*plain_ids(row["text"]), 1], "<u4") for row in rows
    }
    position, doc_offsets = 0, defaultdict(int)
    for chunk in (
        queries.packed_pieces(spark, realistic_tables)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.sequence_id, chunk.offset) == divmod(
            position, 2048
        ) and chunk.offset + chunk.length <= 2048
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        position += chunk.length
        doc_offsets[chunk.doc_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
