"""Test sliced windows, grouped batches and connected components against simple reference results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import create_dataframe
from tests.comparing import assert_same_rows
from wakelens.operators.batches import map_sorted_groups, with_blocks
from wakelens.operators.components import with_components
from wakelens.operators.ordering import (
    SLICE,
    with_range_slices,
    with_neighbours,
    with_global_row_number,
    with_running_sum,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    keys = rng.choice(
        ["hot", "warm", None, "rare"], 600, p=[0.7, 0.2, 0.09, 0.01]
    ).tolist()
    return create_dataframe(
        spark,
        "key string, at bigint, period bigint",
        [(key, i, i // 7) for i, key in enumerate(keys)],
    )


@pytest.mark.parametrize("offsets", [(-1,), (-1, 1), (-4, -2, 3)])
def test_neighbours_match_lag_and_lead_across_slices(rows, offsets):
    actual_df = with_neighbours(
        rows,
        ["key"],
        "period",
        "at",
        {f"n{offset}": ("at", offset) for offset in offsets},
    )
    key_window = Window.partitionBy("key").orderBy("at")
    assert_same_rows(
        actual_df,
        rows.withColumns(
            {f"n{offset}": F.lead("at", offset).over(key_window) for offset in offsets}
        ),
    )


def test_running_sum_carries_across_slices(rows):
    actual_df = with_running_sum(
        with_range_slices(rows, ["key"], ["at"]), ["key"], ["at"], "total", F.col("at")
    )
    assert actual_df.filter("key = 'hot'").select(SLICE).distinct().count() > 2
    expected_total = F.sum("at").over(Window.partitionBy("key").orderBy("at"))
    assert_same_rows(actual_df.drop(SLICE), rows.withColumn("total", expected_total))


def test_global_row_numbers_are_consecutive_from_one(rows):
    assert_same_rows(
        with_global_row_number(rows, [F.desc("at")]),
        rows.withColumn("place", 600 - F.col("at")),
    )


def test_duplicate_rows_are_distributed_across_slices(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).select(
        F.lit("same").alias("key"), F.lit(1).alias("at")
    )
    slice_counts = (
        with_range_slices(duplicates_df, ["key"], ["at"])
        .groupBy(SLICE)
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_counts) <= 3000


def test_blocks_are_bounded_and_consecutive(rows):
    blocks = (
        with_blocks(rows, ["key"], "period", 50).filter("key = 'hot'").groupBy("block")
    )
    block_stats = blocks.agg(
        F.count("*").alias("n"), F.min("at").alias("low"), F.max("at").alias("high")
    )
    block_stats = block_stats.sort("block").collect()
    assert len(block_stats) > 5 and all(block.n < 50 + 7 for block in block_stats)
    assert all(
        previous.high < current.low
        for previous, current in zip(block_stats, block_stats[1:])
    )


@pytest.mark.parametrize("batch_rows", [1, 16])
def test_groups_are_complete_and_sorted_for_any_batch_size(spark, rows, batch_rows):
    def count_group_rows(batch, group_starts):
        assert all(
            (np.diff(group) > 0).all()
            for group in np.split(batch["at"].to_numpy(), group_starts[1:])
        )
        return pa.record_batch(
            {
                "key": batch["key"].take(group_starts),
                "count": np.diff(group_starts, append=len(batch)),
            }
        )

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        actual = map_sorted_groups(
            rows, ["key"], ["at"], count_group_rows, "key string, count bigint"
        ).toArrow()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_rows(actual, rows.groupBy("key").count())


def test_connected_components_of_long_shuffled_chains(spark):
    chains = np.split(np.random.default_rng(1).permutation(400) - 200, [1, 3, 150])
    edges = [
        pair for chain in chains for pair in zip(chain.tolist(), chain[1:].tolist())
    ]
    nodes_df = create_dataframe(
        spark, "node bigint", [(node,) for node in range(-200, 200)]
    )
    edges_df = create_dataframe(
        spark, "a bigint, b bigint", edges + edges[:9] + [(5, 5)]
    )
    expected = [(node, int(chain.min())) for chain in chains for node in chain.tolist()]
    assert_same_rows(with_components(nodes_df, "node", edges_df, "component"), expected)
