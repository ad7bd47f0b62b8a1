"""The pipeline from documents to token ids. The address in it is made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statcube.llm import decontamination
from statcube.llm.__main__ import main
from statcube.llm.byte_pairs import decode
from statcube.llm.latent_space import Passages, fit_latent_space
from statcube.llm.tables import load_multilingual_ranks
from statcube.llm.texts import TextBatch
from statcube.sources.tables import read_table
from tests.llm.support import documents, replace_random_words, prose, write_data_folder
from tests.support.compare import assert_same_rows

CLEAN_DOCS = {doc_id: prose(doc_id, 200) for doc_id in range(30)}
LOW_QUALITY_DOCS = {
    doc_id: prose(doc_id).replace(" ", "### ") for doc_id in range(30, 50)
}
BENCHMARK_ITEM = prose("item", 30)
INJECTED_DOCS = {
    50: None,
    51: "Too short.",
    52: CLEAN_DOCS[0],
    53: replace_random_words(CLEAN_DOCS[1], 2, 0),
    54: f"{prose(54)} {BENCHMARK_ITEM} {prose(-54)}",
    55: f"{prose(55)} ann@mail.example.com",
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    return write_data_folder(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "xx", None, len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in CLEAN_DOCS), 0)
            for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        ],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_removes_expected_documents_and_preserves_schema(
    spark, planted_dir, tmp_path
):
    docs = read_table(spark, planted_dir, "documents").withColumn("kept", F.lit("own"))
    removed_ids_by_stage = [{*LOW_QUALITY_DOCS, 50, 51}, {52, 53}, {54}, set()]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        stage(spark, docs, planted_dir).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        assert {
            row.doc_id for row in input_docs.join(docs, "doc_id", "anti").collect()
        } == expected
    assert docs.filter("n_chars != length(text) OR kept != 'own'").isEmpty()


def test_decontamination_fits_latent_space_on_every_document(
    spark, tmp_path, monkeypatch
):
    fitted_spaces = []

    def spy_fit_latent_space(docs, queries):
        fitted_spaces.append(fit_latent_space(docs, queries))
        return fitted_spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", spy_fit_latent_space)
    rare_terms = [f"rare{n}" for n in range(40)]
    common_docs = spark.range(100, 300_100).select(
        "id", F.expr("concat('usual', id % 60)")
    )
    docs = documents(spark, [BENCHMARK_ITEM, *rare_terms]).union(common_docs)
    benchmark = list(enumerate([BENCHMARK_ITEM, *(f"usual{n}" for n in range(60))]))
    data_dir = write_data_folder(tmp_path, benchmark=benchmark)
    cleaned_df = corpus_pipeline.drop_benchmark_leaks(spark, docs, data_dir)
    assert cleaned_df.agg(F.min("doc_id"), F.count("*")).first() == (1, 300_040)
    [(_, vectors)] = fitted_spaces[0].embed(Passages(TextBatch(rare_terms).terms))
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-4)


def test_failed_run_resumes_after_last_completed_stage(
    spark, planted_dir, tmp_path, monkeypatch
):
    def fail_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("stopped").cast("string"))

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    tokens = corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    texts = decode(tokens, load_multilingual_ranks()).select(
        "doc_id", F.col("decoded").cast("string")
    )
    assert_same_rows(texts, (CLEAN_DOCS | {55: f"{prose(55)} [EMAIL]"}).items())


def test_output_tokens_round_trip_to_document_text(spark, corpus_dir):
    tokens = corpus_pipeline.run(spark, corpus_dir)
    assert tokens.filter("NOT round_trips OR n_tokens < 50").isEmpty()


def test_cli_runs_single_job(spark, planted_dir, tmp_path):
    main(["personal-data-findings", planted_dir, "--save", str(tmp_path / "found")])
    findings = spark.read.parquet(str(tmp_path / "found")).filter("spans != ''")
    assert_same_rows(findings.select("doc_id", "n_email"), [(55, 1)])
