"""End-to-end tests for the corpus pipeline. All documents, including the toxic ones, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.building import create_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_prose

CLEAN_DOCS = [(100 + n, generate_prose(100 + n, 80), "abc"[n % 3]) for n in range(150)]
TOXIC_DOCS = [
    (300 + n, f"{generate_prose(300 + n, 40)} blockhead {generate_prose(-n, 40)}", "a")
    for n in range(30)
]
DUPLICATE_DOCS = [(400, CLEAN_DOCS[0][1], "a"), (401, CLEAN_DOCS[1][1].upper(), "b")]


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in rows]
    create_dataframe(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + EDGE_CASE_TEXTS[:-1]
    data_dir = write_corpus(spark, tmp_path, rows)
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results.append(docs.collect())
    non_toxic, exact_deduped, near_deduped, mixed, _ = (
        Counter(row.doc_id for row in result) for result in results
    )

    assert Counter(row[0] for row in rows) - non_toxic == Counter(
        row[0] for row in TOXIC_DOCS
    )
    assert non_toxic - exact_deduped == Counter([100, 1, 6, 6, None])
    assert exact_deduped - near_deduped == Counter([401, 3])
    source_counts = Counter(row.source for row in results[3])
    assert [
        source_counts[source] / source_counts["c"] for source in "ab"
    ] == pytest.approx([5, 2], rel=0.1)
    assert (
        set(mixed) <= set(near_deduped)
        and Counter(row.doc_id for row in results[4] if row.piece == 0) == mixed
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
