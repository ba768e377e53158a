"""Check the physical plan properties that queries rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from wakelens.operators.joins import broadcast_if_small
from wakelens.operators.positions import aggregate_per_second
from wakelens.operators.tones import speckle_images
from wakelens.plans.image_files import write_renderings
from wakelens.queries.catalogue import QUERIES
from wakelens.sources.dataset import read_table


@pytest.fixture
def final_plan(capsys):
    def explain(df) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_longest_route_scans_once_and_sends_only_hourly_summaries_to_python(
    spark, odd_dir, final_plan
):
    plan = final_plan(QUERIES["longest_route"](spark, odd_dir))
    assert plan.count("FileScan csv") == plan.count("ArrowEvalPython") == 1
    assert sorted(re.findall(r"RLIKE\((\w+)#", plan)) == ["lat", "lon", "ts_text"]
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("ArrowEvalPython")
        < plan.index("partial_min_by")
    )
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "name",
    ["speed_limit_sweep", "vessel_voyages", "position_spikes", "same_second_conflicts"],
)
def test_both_branches_share_one_pruned_and_filtered_scan(
    spark, odd_dir, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, odd_dir))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<ts_text:string,mmsi:string,lat:float,lon:float>" in plan
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(lat,-90", plan)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin", plan)


def test_skewed_mmsi_aggregates_to_at_most_one_row_per_second(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "'1' mmsi", "id % 5000 epoch_s", "float(id / 1e4) lat", "0F lon"
    )
    hourly_df = (
        aggregate_per_second(skewed_df)
        .groupBy("hour_s")
        .agg(F.count("*"), F.sum("reports"))
        .sort("hour_s")
    )
    assert [tuple(row) for row in hourly_df.collect()] == [
        (0, 3600, 144_000),
        (3600, 1400, 56_000),
    ]


@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, final_plan, max_rows, join
):
    assert join in final_plan(
        spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id")
    )


@pytest.mark.parametrize("name", ["vessel_legs", "speed_gate_audit"])
def test_leg_queries_scan_once_and_send_only_long_legs_to_python(
    spark, odd_dir, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, odd_dir))
    assert plan.count("FileScan parquet") == plan.count("ArrowEvalPython") == 1
    assert not re.search("ExistingRDD|rangepartitioning|Join", plan)
    assert re.search(r"ArrowEvalPython.*\n(.*Project.*\n)?.*Filter.*> 0\.5", plan)
    assert re.search(r"hashpartitioning\(mmsi#\d+, hour_s#", plan)


def test_speckle_noise_is_generated_and_applied_without_shuffle(
    spark, odd_dir, final_plan
):
    plan = final_plan(
        speckle_images(read_table(spark, odd_dir, "image_rasters"), "image_id")
    )
    assert (
        plan.count("MapInArrow") == plan.count("FileScan") == 1
        and "Exchange" not in plan
    )


def test_images_are_written_in_single_stage(spark, odd_dir, tmp_path, final_plan):
    files_df = read_table(spark, odd_dir, "image_files")
    plan = final_plan(
        write_renderings(
            files_df, str(tmp_path), {"copy": lambda image, name: (image, {})}
        )
    )
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan
