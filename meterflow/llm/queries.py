"""Report queries that run the corpus operators on a directory of corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from meterflow.llm.decontamination import flag_contaminated
from meterflow.llm.licenses import scan_licenses, summarize_licenses
from meterflow.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from meterflow.llm.packing import pack_documents, with_checksums
from meterflow.llm.page_differencing import extract_main_text
from meterflow.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from meterflow.llm.quality import score_quality
from meterflow.llm.tables import read_corpus_table
from meterflow.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity

TOKENIZER_NAME = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.7


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard similarity threshold on three-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(3, 85)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads and other boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a checksum for the four core kinds."""
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds):
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans):
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, folds=4)
    return _with_predictions(
        score_quality(docs, labels.filter(~held_out)), held_out, QUALITY_THRESHOLD
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its tokens."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer_path(),
    )
    return with_checksums(chunks).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses and rights-reserved notices mentioned in each document."""
    return summarize_licenses(
        scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the documents are ``held_out`` from training for evaluation.

    ``predicted`` uses a global threshold, while ``rejected`` uses the threshold for the document's language.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, folds=5)
    return _with_predictions(
        score_toxicity(docs, labels.filter(~held_out)), held_out, DEFAULT_THRESHOLD
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that quote a benchmark item, allowing word substitutions, and report each one's longest match."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == fold


def _with_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *scores.columns[2:]
    )
