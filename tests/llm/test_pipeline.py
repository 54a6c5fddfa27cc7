"""Corpus pipeline tests. The toxic term and email address are synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meterflow.llm import queries
from meterflow.llm.fingerprints import fingerprint_documents
from meterflow.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import replace_words, prose, with_clashing_columns
from tests.made_up import make_df, collect_sorted


def write_corpus(spark, output_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, tables.get(name, [])).coalesce(1).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    words_by_doc = {doc_id: prose(rng, 100) for doc_id in range(60)}
    benchmark_item = " ".join(prose(rng, 20))
    texts = {
        doc_id: " ".join(words) + " grobnik" * (doc_id < 10)
        for doc_id, words in words_by_doc.items()
    }
    texts |= {
        # The toxicity filter drops the original, so deduplication retains this copy.
        60: " ".join(words_by_doc[0]),
        61: " ".join(replace_words(rng, words_by_doc[20], [50])),
        62: " ".join(prose(rng, 50)) + f" {benchmark_item}",
        63: "write to someone@example.org",
        64: None,
        65: "",
        66: " ".join(prose(rng, 50_000)),
        None: "no id",
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id < 10)) for doc_id in range(2, 50)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[30]],
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )

    docs_df = with_clashing_columns(read_corpus_table(spark, data_dir, "documents"))
    columns, results = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        results[name] = docs_df = spark.read.parquet(str(tmp_path / name))

    def get_doc_ids(stage_name):
        return [doc_id for doc_id, in collect_sorted(results[stage_name], "doc_id")]

    assert get_doc_ids("toxicity") == [None, *range(10, 31), *range(30, 67)]
    assert get_doc_ids("near_duplicates") == [None, *range(10, 61), *range(62, 67)]
    assert (
        get_doc_ids("decontamination")
        == get_doc_ids("personal_data")
        == [None, *range(10, 61), *range(63, 67)]
    )
    final_texts = {doc_id: texts[doc_id] for doc_id in get_doc_ids("personal_data")} | {
        63: "write to [EMAIL]"
    }
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in final_texts.items()
    ]
    assert (
        collect_sorted(results["personal_data"], "doc_id", "text", "n_chars")
        == expected
    )

    packed = dict.fromkeys(final_texts, b"")
    for doc_id, _, token_ids in collect_sorted(
        results["packing"], "doc_id", "start", "token_ids"
    ):
        packed[doc_id] += token_ids
    decode = Tokenizer.from_file(queries.default_tokenizer_path()).decode
    decoded = [
        decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
        for token_bytes in packed.values()
    ]
    assert decoded == [text or "" for text in final_texts.values()]


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path)
    assert corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect() == []
    assert {table.stem for table in (tmp_path / "out").iterdir()} == {
        name for name, _ in corpus_pipeline.STAGES
    }
    for query in (
        queries.personal_data,
        queries.quality_scores,
        queries.license_labels,
    ):
        assert query(spark, data_dir).collect() == []
    assert (
        fingerprint_documents(read_corpus_table(spark, data_dir, "documents")).collect()
        == []
    )


def test_resume_skips_completed_stages_and_reruns_stale_stages(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(spark, tmp_path, documents=[(1, "", None, None, 0)])
    started_stages = []

    def run_pipeline(run_id, fail_at=None, resume=False):
        def make_stage(name):
            def append_marker(spark, docs, sf_dir):
                started_stages.append(name + run_id)
                if name == fail_at:
                    raise InterruptedError
                return docs.selectExpr("doc_id", f"text || '{name}{run_id}' AS text")

            return name, append_marker

        monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
        return (
            corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"), resume)
            .first()
            .text
        )

    assert run_pipeline("1", resume=True) == "a1b1c1"
    with pytest.raises(InterruptedError):
        run_pipeline("2", fail_at="b")
    assert run_pipeline("3", resume=True) == run_pipeline("4", resume=True) == "a2b3c3"
    assert started_stages == ["a1", "b1", "c1", "a2", "b2", "b3", "c3"]
