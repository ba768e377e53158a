"""Test that query results can be recomputed after executor loss."""

import pytest

from wakelens.llm import queries


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks on a local session's single executor."""
    context = spark.sparkContext._jsc
    context.env().mapOutputTracker().removeOutputsOnExecutor(context.env().executorId())
    for cached_rdd in context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copy_groups,
        queries.near_copy_groups,
        queries.archived_pages,
        queries.packed_sequences,
    ],
)
def test_recomputes_same_result_after_executor_loss(
    spark, many_partitions, data_root, query
):
    result = query(spark, str(data_root / "sf0.001"))
    expected = sorted(result.collect())
    simulate_executor_loss(spark)
    assert expected and sorted(result.collect()) == expected
