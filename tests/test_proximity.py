"""Check the proximity join against brute force and measure its shuffle volume and skew. All fleets are synthetic."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import create_dataframe, positions
from tests.comparing import assert_same_rows
from tests.measuring import counting
from wakelens.functions.geodesy import with_cartesian_km
from wakelens.operators import proximity
from wakelens.operators.encounters import find_close_encounters
from wakelens.operators.proximity import find_nearby_pairs
from wakelens.scratch import materialise


@pytest.mark.parametrize(
    "sides", [("plain", "plain"), ("located", "located"), ("plain", "located")]
)
def test_pairs_are_found_once_across_regions_with_nulls_and_duplicates(
    spark, many_partitions, sides
):
    # Region boundaries lie wherever an Earth-centred coordinate is zero.
    points = np.repeat([(0, 0), (0, 180), (89.99, 0), (55, 90)], 30, axis=0)
    points += np.random.default_rng(0).uniform(-0.007, 0.007, points.shape)
    rows = [
        (n % 2 if n % 7 else None, f"{n % 25}" if n % 11 else None, *point)
        for n, point in enumerate(points.tolist())
    ]
    points_df = create_dataframe(
        spark,
        "minute bigint, name string, lat float, lon float",
        [*rows, *rows[:9], (0, "1", None, 0)],
    )
    tables = {"plain": points_df, "located": with_cartesian_km(points_df)}
    expected = [
        (a.minute, a.name, b.name, a.lon, b.lon)
        for a, b in itertools.permutations(tables["located"].dropna().collect(), 2)
        if a.minute == b.minute
        and a.name < b.name
        and math.dist((a.x, a.y, a.z), (b.x, b.y, b.z)) <= 0.5
    ]
    pairs_df = find_nearby_pairs(
        *(tables[side] for side in sides), ["minute"], "name", 0.5, block_size=3
    )
    assert len(expected) > 100
    assert_same_rows(
        pairs_df.select("minute", "name_a", "name_b", "lon_a", "lon_b"), expected
    )


def test_isolated_vessels_are_shuffled_about_twice(spark):
    fleet_df = positions(spark, {str(i): [(0, i % 71, i / 50)] for i in range(5000)})
    with counting(spark) as metrics:
        assert find_close_encounters(fleet_df).collect() == []
    assert metrics["rows_shuffled"] < 2.3 * 5000


def test_dense_region_is_sorted_across_multiple_partitions(spark, monkeypatch):
    grid = itertools.product(np.linspace(0.01, 0.27, 90).tolist(), repeat=2)
    fleet_df = positions(spark, {str(i): [(0, *point)] for i, point in enumerate(grid)})
    captured_dfs = []
    monkeypatch.setattr(
        proximity,
        "materialise",
        lambda df: captured_dfs.append(materialise(df)) or captured_dfs[-1],
    )
    find_close_encounters(fleet_df)
    partition_sizes = [
        n for _, n in captured_dfs[0].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


@pytest.mark.parametrize(
    "fleet", [{}, {None: [(0, 55, 12)], "1": [(0, 55, 12), (0, 55, 12)]}]
)
def test_encounters_exclude_self_pairs_and_null_mmsi(spark, fleet):
    assert find_close_encounters(positions(spark, fleet)).collect() == []
