"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length."""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    spark_partition_id,
    struct,
    transform,
)

from meterflow.llm.batches import map_partitions
from meterflow.llm.tables import select_doc_texts
from meterflow.llm.tokens import TokenEncoder
from meterflow.sources.folders import materialize

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
# Binary layout of ``token_ids``, which ``np.frombuffer`` reads without a copy.
TOKEN_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return one row per *piece*, the part of a document within one sequence. Only the last sequence may be partial.

    A document has ``doc_tokens`` tokens, ending with ``eos_id``. A piece's ``token_ids`` holds ``length`` of them,
    beginning at ``start``, and is placed at ``offset`` in sequence ``sequence_id``.

    The first pass tokenizes each document and materializes it with its token offset within the partition. Prefix
    sums over the partition totals make those offsets global, and the second pass splits documents into pieces.
    Documents keep their read order, no tokens are shuffled, and a retried task produces the same splits.

    A null or empty text yields only ``eos_id``, and a long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = TokenEncoder(docs.sparkSession, tokenizer_file)
    storage_dtype = np.min_scalar_type(max(encoder.highest_id, eos_id)).newbyteorder(
        "<"
    )

    def tokenize(rows):
        local_offset = 0
        for doc_id, text, partition_id in rows:
            ids = np.append(encoder.encode(text), eos_id).astype(storage_dtype)
            yield doc_id, partition_id, local_offset, len(ids), ids.tobytes()
            local_offset += len(ids)

    texts = select_doc_texts(docs).withColumn("part", spark_partition_id())
    tokenized = materialize(
        map_partitions(
            texts,
            tokenize,
            "doc_id bigint, part int, before bigint, n bigint, ids binary",
        )
    )
    partition_totals = dict(sorted(tokenized.groupBy("part").agg(F.sum("n")).collect()))
    partition_offsets = dict(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )

    def split_into_pieces(rows):
        for doc_id, partition_id, local_offset, doc_tokens, token_bytes in rows:
            ids = np.frombuffer(token_bytes, storage_dtype).astype(TOKEN_DTYPE)
            start = 0
            while start < doc_tokens:
                sequence_id, offset = divmod(
                    partition_offsets[partition_id] + local_offset + start,
                    sequence_tokens,
                )
                length = min(doc_tokens - start, sequence_tokens - offset)
                yield doc_id, start, length, doc_tokens, sequence_id, offset, ids[
                    start : start + length
                ].tobytes()
                start += length

    return map_partitions(tokenized, split_into_pieces, _PIECE_SCHEMA)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that readers can verify each piece's tokens."""
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded ``token_ids`` and the piece ``boundaries`` for attention masks."""
    piece = struct("offset", "length", "doc_id", "start", "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        array_sort(collect_list(piece)).alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(concatenated_ids, sequence_tokens * TOKEN_DTYPE.itemsize, padding).alias(
            "token_ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "boundaries"
        ),
    )
