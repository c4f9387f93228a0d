"""Tests for the corpus pipeline stages and the jobs that have a SQL equivalent."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from jobtide.llm import jobs, jobs_sql
from jobtide.llm.corpus import read_table
from jobtide.workspace import stage
from tests.compare import rows
from tests.llm.made_up import documents, replace_words, generate_text, table

EXACT_JOBS = [
    (jobs.benchmark_contamination, jobs_sql.BENCHMARK_CONTAMINATION_SQL),
    (jobs.near_duplicate_components, jobs_sql.NEAR_DUPLICATE_COMPONENTS_SQL),
]
QUESTION = generate_text("question", 12)
ORIGINAL = generate_text("original", 200)
FOOTER = "\n".join(generate_text(f"footer {i}", 8) for i in range(3))


def write_corpus(spark, corpus_dir, docs, labels):
    tables = {
        "documents": documents(spark, docs).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, [(0, QUESTION)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("job", "sql"), EXACT_JOBS, ids=[job.__name__ for job, _ in EXACT_JOBS]
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected_df = spark.createDataFrame(pa.table(connection.sql(sql)))
    actual_df = job(spark, data_dir)
    assert actual_df.dtypes == expected_df.dtypes
    assert rows(actual_df) == rows(expected_df)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    high_quality = [(i, generate_text(i, 20 + 5 * i)) for i in range(30)]
    # Synthetic text, deliberately corrupted.
    low_quality = [
        (i, generate_text(i, 60).replace(" ", "### ")) for i in range(30, 45)
    ]
    cases = [
        (50, f"{generate_text(50, 40)}\n{FOOTER}"),
        (51, f"{generate_text(51, 40)}\n{FOOTER}"),
        (52, FOOTER),
        (53, ORIGINAL),
        (54, replace_words(ORIGINAL, 54, 2)),
        (55, f"{generate_text(55, 80)} {QUESTION}"),
        (56, generate_text("long", 50_000)),
        (57, None),
        (58, ""),
        (None, generate_text("nameless", 50)),
        high_quality[0],
    ]
    labels = [(i, int(i < 30)) for i in range(40)] + [(57, 1)]
    corpus_dir = write_corpus(
        spark, tmp_path, high_quality + low_quality + cases, labels
    )

    def collect_ids(df):
        return [doc_id for (doc_id,) in rows(df.select("doc_id"))]

    docs_df = read_table(spark, corpus_dir, "documents")
    removed_by_stage = [list(range(30, 45)), [52], [0, 54], [55]]
    for (name, transform), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        filtered_df = stage(transform(spark, docs_df, corpus_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted(collect_ids(filtered_df) + removed_ids, key=str) == sorted(
            collect_ids(docs_df), key=str
        ), name
        docs_df = filtered_df
    trimmed_doc = docs_df.where("doc_id = 51").first()
    assert (trimmed_doc.text, trimmed_doc.n_chars) == (
        generate_text(51, 40),
        len(generate_text(51, 40)),
    )
    assert collect_ids(
        corpus_pipeline.run(spark, corpus_dir).where("piece = 0")
    ) == collect_ids(docs_df)


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(
        spark, tmp_path, [(1, "one"), (2, "two"), (3, "three")], []
    )
    output_dir, calls = tmp_path / "output", []

    def make_drop_stage(doc_id):
        def transform(spark, docs_df, sf_dir):
            calls.append(doc_id)
            if calls == [1, 2]:
                raise ConnectionError("the cluster is gone")
            return docs_df.where(col("doc_id") != doc_id)

        return transform

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(1)), ("second", make_drop_stage(2))],
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, corpus_dir, str(output_dir))
    # Simulate a partial file left by an interrupted write.
    partial_file = output_dir / "second" / "attempt-1" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(b"PAR1")

    for _ in range(2):
        assert rows(
            corpus_pipeline.run(spark, corpus_dir, str(output_dir)).select("doc_id")
        ) == [(3,)]
    assert calls == [1, 2, 2]
    assert partial_file.exists()


def test_handles_empty_corpus(spark, tmp_path):
    assert not rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])))
