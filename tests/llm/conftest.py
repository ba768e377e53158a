"""Fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_documents_df(spark, EDGE_CASE_TEXTS)


@pytest.fixture
def small_batches(spark, many_partitions):
    """Use small Arrow batches and multiple partitions so that groups span both batch and partition boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
