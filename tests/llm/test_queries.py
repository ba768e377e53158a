"""Test every query on empty tables and on tables where all columns except the id are null."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wakelens.llm import queries

ROW_PRESERVING_QUERIES = [
    queries.page_main_texts,
    queries.exact_copy_groups,
    queries.quality_scores,
    queries.personal_data_spans,
    queries.archived_pages,
    queries.source_mix,
    queries.packed_sequences,
    queries.near_copy_groups,
    queries.toxicity_scores,
]


@pytest.fixture(scope="module", params=[0, 3])
def hollow_tables(request, corpus_dir, tmp_path_factory) -> tuple[str, int]:
    data_dir = tmp_path_factory.mktemp("hollow")
    for name in ("documents", "embeddings", "labels", "pages"):
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        rows = [{schema.names[0]: row_id} for row_id in range(request.param)]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir), request.param


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES)
def test_returns_non_null_result_for_every_row(spark, hollow_tables, query):
    data_dir, n_rows = hollow_tables
    result = query(spark, data_dir).drop("url", "source", "refers_to").toArrow()
    assert len(result) == len(result.drop_null()) == n_rows


def test_vector_search_returns_no_rows_without_embeddings(spark, hollow_tables):
    assert queries.find_nearest_vectors(spark, hollow_tables[0]).isEmpty()
