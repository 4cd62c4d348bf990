import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from offerlake.cli import main
from offerlake.llm.corpus import materialize
from offerlake.llm.queries import JOBS
from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import records, settings, to_sorted_tuples

QUESTION = prose(30, 500)
NOTICE = prose(12, 501)
CLEAN_DOCS = {
    100 + n: f"{prose(40 + 9 * n, 600 + n)}\n{prose(25, 700 + n)}" for n in range(20)
}
SPAM_DOCS = {200 + seed: "BUY!! " * (30 + 9 * seed) for seed in range(20)}


@pytest.fixture
def folder(tmp_path):
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS)}
        for doc_id in CLEAN_DOCS | SPAM_DOCS
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_content(spark, folder, ids_of):
    words = prose(200, 502).split()
    injected_docs = {
        300: f"{NOTICE}\n{prose(50, 503)}",
        301: f"{prose(50, 504)}\n{NOTICE} again",
        302: f"{' '.join(words[:100])}\n{' '.join(words[100:])}",
        303: " ".join(words),
        304: f"{prose(50, 505)} {QUESTION}",
    }
    docs = documents(
        spark, [*(CLEAN_DOCS | SPAM_DOCS | injected_docs).items(), *EDGE_CASE_ROWS]
    )
    docs = df = docs.withColumn("n_chars", length("text").cast("long"))
    dropped_by_stage = []
    remaining_ids = set(CLEAN_DOCS | SPAM_DOCS | injected_docs)
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(run_stage(spark, df, folder))
        assert df.dtypes == docs.dtypes
        rows_by_id = {row["doc_id"]: row for row in records(df)}
        dropped_by_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids &= rows_by_id.keys()
    assert dropped_by_stage == [set(SPAM_DOCS), set(), {303}, {304}]
    assert (rows_by_id[301]["text"], rows_by_id[301]["n_chars"]) == (
        prose(50, 504),
        len(prose(50, 504)),
    )
    assert all(
        rows_by_id[doc_id]["text"] == text for doc_id, text in CLEAN_DOCS.items()
    )

    token_counts_df = (
        corpus_pipeline.pack(spark, df, folder).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(to_sorted_tuples(token_counts_df)) == {
        key: len(ids_of(row["text"])) for key, row in rows_by_id.items()
    }


def test_empty_corpus_returns_empty_packing_plan(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    documents(spark, CLEAN_DOCS).write.parquet(f"{folder}/documents.parquet")
    stage_calls = []
    failures = [OSError("The cluster went away.")]

    def make_drop_stage(doc_id):
        def run_stage(spark, docs, data_dir):
            stage_calls.append(doc_id)
            if doc_id == 101 and failures:
                raise failures.pop()
            return docs.filter(col("doc_id") != doc_id)

        return f"without_{doc_id}", run_stage

    def run_pipeline(*drop_ids):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_drop_stage, drop_ids))
        )
        result_df = corpus_pipeline.run_resumably(spark, folder, f"{tmp_path}/out")
        return {doc_id for (doc_id,) in to_sorted_tuples(result_df, "doc_id")}

    with pytest.raises(OSError, match="went away"):
        run_pipeline(100, 101, 102)
    assert (
        run_pipeline(100, 101, 102)
        == run_pipeline(100, 101, 102)
        == set(CLEAN_DOCS) - {100, 101, 102}
    )
    assert stage_calls == [100, 101, 101, 102]
    assert run_pipeline(100, 103, 102) == set(CLEAN_DOCS) - {100, 103, 102}
    assert stage_calls[4:] == [103, 102]


def test_single_job_runs_from_cli(spark, folder):
    documents(spark, CLEAN_DOCS).write.parquet(f"{folder}/documents.parquet")
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(
            ["fingerprint-documents", "--data-dir", folder, "--save", f"{folder}/out"],
            JOBS,
        )
    assert spark.read.parquet(f"{folder}/out").count() == len(CLEAN_DOCS)
