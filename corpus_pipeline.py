"""Pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR [--resume]

Each stage writes its output as a Parquet table, which is the input to the next stage.
"""

import argparse
import hashlib
import logging
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from meterflow.llm.decontamination import drop_contaminated
from meterflow.llm.near_duplicates import drop_near_duplicates
from meterflow.llm.packing import pack_documents, with_checksums
from meterflow.llm.personal_data import redact_personal_data
from meterflow.llm.queries import default_tokenizer_path
from meterflow.llm.tables import read_corpus_table
from meterflow.llm.toxicity import drop_toxic
from meterflow.session import build_session
from meterflow.sources.folders import (
    resolve_output_folder,
    read_text,
    scratch_scope,
    write_text,
)
from meterflow.sources.tables import publish, table_path

log = logging.getLogger("meterflow.corpus_pipeline")

# Completion marker, written last to each stage's table. Holds a hash of the stage's input file paths.
MADE_FROM = "_made_from"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table. Empty texts are kept."""
    return drop_toxic(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each cluster's lowest id. All empty texts are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the ``benchmark`` table. Empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments of 2,048-token sequences. An empty text yields one EOS token."""
    return with_checksums(pack_documents(docs, default_tokenizer_path()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, write each output to ``<stage>.parquet``, and return the final output.

    See each operator's docstring for how it handles null ids, duplicate rows and extra columns. Empty input
    produces five empty tables.

    With ``resume``, a stage is skipped if its output is complete and its input file paths are unchanged.
    Spark generates new file names on every write, so rerunning a stage invalidates all downstream stages.
    In-place changes to input tables are not detected and require a run without ``resume``.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = table_path(folder, name)
        input_hash = _hash_input_paths(docs)
        if resume and read_text(spark, join(stage_path, MADE_FROM)) == input_hash:
            docs = spark.read.parquet(stage_path)
            log.info("%s is already done", name)
            continue
        with scratch_scope():
            docs = publish(stage(spark, docs, sf_dir), folder, name)
        write_text(spark, join(stage_path, MADE_FROM), input_hash)
        log.info("%s wrote %d rows", name, docs.count())
    return docs


def _hash_input_paths(df: DataFrame) -> str:
    return hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="folder to write one table per stage to")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run has finished",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterflow").setLevel(logging.INFO)
    run(build_session(), args.data_dir, args.output_dir, args.resume)


if __name__ == "__main__":
    main()
