"""Grid-based spatial join of points within a given distance of each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakelens.functions.geodesy import AXES, with_cartesian_km
from wakelens.scratch import materialise
from wakelens.session import get_shuffle_partitions

BLOCK_SIZE = 256

_CUBE_KEYS = [f"cube_{axis}" for axis in AXES]
_REGION_KEYS = [f"region_{axis}" for axis in AXES]
_RADII_PER_CUBE = 4
# Per axis. On average a point's radius overlaps 3.4 cubes, but only 1.2 regions. Larger regions would barely
# reduce replication, and would send all of a busy sea area to one task.
_CUBES_PER_REGION = 8


def find_nearby_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: str,
    radius_km: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all pairs with equal non-null ``keys``, increasing ``order`` and a chord length of at most ``radius_km``.

    Both sides need either Earth-centred ``x``, ``y`` and ``z``, or ``lat`` and ``lon``, which are cheaper to shuffle.
    Non-key columns are suffixed with ``_a`` (left) and ``_b`` (right).

    Space is divided into a grid of cubes. Each right point is assigned to one cube and each left point is replicated
    to the cubes within its radius, so an equi-join matches every nearby pair exactly once and never compares distant
    points. Right points in a dense cube are salted into blocks of about ``block_size``, which spreads a busy harbour
    over many tasks. In a self-join, the input is computed only once, eagerly during this call.
    """
    if left is right:
        left_points, right_points = _prepare_self_join_sides(
            left, keys, order, radius_km, block_size
        )
    else:
        left_points, right_points = _prepare_join_sides(
            left, right, keys, order, radius_km, block_size
        )
    right_points = _ensure_cartesian(right_points).withColumn(
        "block", F.pmod(F.xxhash64(order, *AXES), "blocks")
    )
    left_points = left_points.withColumn(
        "block", F.explode(F.expr("sequence(0L, blocks - 1)"))
    )
    join_keys = [*keys, *_CUBE_KEYS, "block"]

    def repartition_and_suffix(
        points: DataFrame, columns: list[str], suffix: str
    ) -> DataFrame:
        points = points.select(
            *join_keys, *(name for name in columns if name not in keys)
        )
        # Set the partition count explicitly, because a small input can produce a very large number of pairs.
        points = _ensure_cartesian(
            points.repartition(get_shuffle_partitions(left.sparkSession), *join_keys)
        )
        suffixed_cols = [
            F.col(name).alias(f"{name}_{suffix}")
            for name in points.columns
            if name not in join_keys
        ]
        return points.select(*join_keys, *suffixed_cols)

    pairs = repartition_and_suffix(left_points, left.columns, "a").join(
        repartition_and_suffix(right_points, right.columns, "b"), join_keys
    )
    is_match = (F.col(f"{order}_a") < F.col(f"{order}_b")) & (chord_km() <= radius_km)
    return pairs.filter(is_match).drop("block", *_CUBE_KEYS)


def chord_km() -> Column:
    """Return the straight-line distance between the two points in a ``find_nearby_pairs`` row."""
    return F.expr("sqrt(pow(x_a - x_b, 2) + pow(y_a - y_b, 2) + pow(z_a - z_b, 2))")


def _prepare_join_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: str,
    radius_km: float,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the left and right join candidates, each with its cube and that cube's number of ``blocks``."""
    join_keys = [*keys, *_CUBE_KEYS]
    right_points = _ensure_cartesian(right).withColumns(
        {f"cube_{axis}": _cube_index(axis, radius_km) for axis in AXES}
    )
    cube_stats = right_points.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / block_size).alias("blocks"), F.max(order).alias("top")
    )
    # Before the pair join, prune left rows whose cube is empty or contains only the point itself.
    left_points = (
        _replicate_to_cells(left, _CUBE_KEYS, radius_km)
        .join(cube_stats, join_keys)
        .filter(F.col(order) < F.col("top"))
    )
    return left_points, right_points.join(cube_stats, join_keys)


def _prepare_self_join_sides(
    points: DataFrame,
    keys: Sequence[str],
    order: str,
    radius_km: float,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Like ``_prepare_join_sides`` for a self-join, in one shuffle: replicas in their own cube form the right side.

    Points are shuffled to regions of several cubes and only then replicated to cubes. A single task only sorts and
    counts each region; the pairs of a dense region are still generated per block.
    """
    for key in keys:
        points = points.filter(F.col(key).isNotNull())
    region_points = _replicate_to_cells(
        points, _REGION_KEYS, radius_km, _CUBES_PER_REGION
    ).select(*points.columns, *_REGION_KEYS)
    region_points = region_points.repartition(
        get_shuffle_partitions(points.sparkSession), *keys, *_REGION_KEYS
    )
    replicas = _replicate_to_cells(region_points, _CUBE_KEYS, radius_km)
    is_own_cube = F.lit(True)
    for axis in AXES:
        replicas = replicas.filter(
            f"floor(cube_{axis} / {_CUBES_PER_REGION}) = region_{axis}"
        )
        is_own_cube &= F.col(f"cube_{axis}") == _cube_index(axis, radius_km)

    cube_window = Window.partitionBy(*keys, *_REGION_KEYS, *_CUBE_KEYS)
    window_cols = {
        "blocks": F.ceil(F.count_if("resides").over(cube_window) / block_size),
        "is_visitor": F.col(order)
        < F.max(F.when(F.col("resides"), F.col(order))).over(cube_window),
        "is_resident": F.col("resides")
        & (F.col(order) > F.min(order).over(cube_window)),
    }
    candidates = materialise(
        replicas.select(
            *region_points.columns, *_CUBE_KEYS, is_own_cube.alias("resides")
        )
        .withColumns(window_cols)
        .filter("is_visitor OR is_resident")
        .drop("resides", *_REGION_KEYS)
    )
    return candidates.filter("is_visitor"), candidates.filter("is_resident")


def _replicate_to_cells(
    points: DataFrame,
    cell_cols: Sequence[str],
    radius_km: float,
    cubes_per_cell: int = 1,
) -> DataFrame:
    """Replicate each point to every grid cell within its radius, storing the per-axis indices in ``cell_cols``."""
    points = _ensure_cartesian(points)
    for name, axis in zip(cell_cols, AXES):
        bounds = (
            F.floor(_cube_index(axis, radius_km, offset) / cubes_per_cell)
            for offset in (-radius_km, radius_km)
        )
        points = points.withColumn(name, F.explode(F.sequence(*bounds)))
    return points


def _cube_index(axis: str, radius_km: float, offset_km: float = 0.0) -> Column:
    return F.floor((F.col(axis) + offset_km) / (_RADII_PER_CUBE * radius_km))


def _ensure_cartesian(points: DataFrame) -> DataFrame:
    return points if set(AXES) <= set(points.columns) else with_cartesian_km(points)
