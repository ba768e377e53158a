"""Test that same-second conflicts are exact under any partitioning and that aggregates exclude conflict-free seconds."""

from collections.abc import Iterator

import pytest

from tests.building import KM_PER_EQUATOR_DEGREE as DEGREE
from tests.building import positions
from wakelens.operators.quality import same_second_conflicts
from wakelens.scratch import materialise

REPORTS_PER_SPLIT = 10_000


def steps(plan) -> Iterator:
    """Yield every node of an executed plan, including those inside adaptive query stages."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from steps(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from steps(plan.plan())
    for index in range(plan.children().size()):
        yield from steps(plan.children().apply(index))


def find_plan_nodes(df, name: str) -> list:
    return [
        node
        for node in steps(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == name
    ]


def get_metric_value(node, name: str) -> int:
    return node.metrics().apply(name).value()


def create_feed(spark, n_partitions: int, epoch_s_expr: str, lon_expr: str):
    """Create reports from SQL expressions over ``id``. The checkpoint stops Spark from constant-folding their keys."""
    ids = spark.range(0, REPORTS_PER_SPLIT * n_partitions, 1, n_partitions)
    return materialise(
        ids.selectExpr(
            "'1' mmsi", f"{epoch_s_expr} epoch_s", "0F lat", f"float({lon_expr}) lon"
        )
    )


def create_low_conflict_feed(spark, n_partitions: int, copies: int = 1):
    """Create a feed in which each report appears ``copies`` times and only the first second has two positions."""
    return create_feed(
        spark, n_partitions, f"greatest(id div {copies}, 1)", f"id div {copies} % 2"
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_aggregates_exclude_seconds_with_one_position(spark, copies):
    conflicts = same_second_conflicts(create_low_conflict_feed(spark, 2, copies))
    assert conflicts.collect() == [("1", 1, 2 * copies, 2, pytest.approx(DEGREE))]
    assert (
        max(
            get_metric_value(node, "numOutputRows")
            for node in find_plan_nodes(conflicts, "HashAggregate")
        )
        == 2
    )


def test_rows_per_task_do_not_grow_with_feed_size(spark):
    def measure_rows_per_task(n_partitions: int) -> float:
        conflicts = same_second_conflicts(create_low_conflict_feed(spark, n_partitions))
        conflicts.collect()
        shuffles = find_plan_nodes(conflicts, "Exchange")
        return max(
            get_metric_value(node, "shuffleRecordsWritten") / node.numPartitions()
            for node in shuffles
        )

    assert measure_rows_per_task(6) <= measure_rows_per_task(2)


def test_detects_conflicting_position_regardless_of_duplicate_count(
    spark, many_partitions
):
    counts = range(1, 70)
    duplicates = [(n, 0, 0) for n in counts for _ in range(n)]
    east, west = ([(n, 0, lon) for n in counts] for lon in (1, -1))
    first_df = positions(
        spark,
        {
            "east": duplicates + east,
            "west": duplicates + west,
            None: duplicates,
            "quiet": duplicates,
        },
    )
    second_df = positions(spark, {None: east, "quiet": duplicates})
    conflicts = same_second_conflicts(
        first_df.coalesce(1).union(second_df.coalesce(2))
    ).collect()
    expected = {
        (mmsi, n): (n + 1, 2, pytest.approx(DEGREE))
        for mmsi in ("east", "west", None)
        for n in counts
    }
    assert len(conflicts) == len(expected)
    assert {row[:2]: row[2:] for row in conflicts} == expected


@pytest.mark.parametrize("places", [2, 32_769])
def test_hot_key_is_counted_exactly_without_partition_skew(
    spark, many_partitions, places
):
    n_reports = 8 * REPORTS_PER_SPLIT
    conflicts = same_second_conflicts(
        create_feed(spark, 8, "5L", f"id % {places} / {places - 1}")
    )
    assert conflicts.collect() == [("1", 5, n_reports, places, pytest.approx(DEGREE))]
    for stage in find_plan_nodes(conflicts, "ShuffleQueryStage"):
        if get_metric_value(stage.shuffle(), "shuffleRecordsWritten") == n_reports:
            partition_sizes = list(stage.mapStats().get().bytesByPartitionId())
            assert max(partition_sizes) < sum(partition_sizes) / 2


def test_empty_feed_has_no_conflicts(spark):
    assert same_second_conflicts(positions(spark, {})).collect() == []
