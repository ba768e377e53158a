"""Split an identifier shared by several transmitters, such as a factory default, into separate tracks.

Such an identifier is the hottest key in a feed, so it is never processed as one group. Its points are partitioned by
fixed regions and periods, then associated into tracklets by dead reckoning. Tracklets are linked end to start across
partition boundaries and reporting gaps, and each connected component becomes a track.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakelens.functions.geodesy import (
    AXES,
    flat_km,
    sum_km,
    with_cartesian_km,
    with_short_km,
)
from wakelens.functions.packing import unpack_position
from wakelens.functions.times import DAY_S, HOUR_S, period_start
from wakelens.kernels import transmitters
from wakelens.kernels.ellipsoid import geodesic_km
from wakelens.kernels.graphs import label_connected_components
from wakelens.operators.batches import columns_to_numpy, map_sorted_groups
from wakelens.operators.components import with_components
from wakelens.operators.joins import null_safe_join, broadcast_if_small
from wakelens.operators.legs import MAX_SPEED_KMH, REPORT_ORDER
from wakelens.operators.ordering import SLICE, with_range_slices, with_running_sum
from wakelens.operators.positions import VESSEL_KEYS, aggregate_per_second
from wakelens.operators.proximity import find_nearby_pairs
from wakelens.scratch import materialise

MAX_GAP_S = 900
# Link search passes as (max gap in s, search radius in km). Each pass sees only unmatched endpoints, so the fine grid
# of the first resolves nearly all links. The last finds a transmitter that is switched on again at its berth.
LINK_SEARCHES = ((MAX_GAP_S, 3.0), (HOUR_S, 30.0), (3 * DAY_S, 0.05))

_CLASH_DISTANCE_KM = 1
_DETOUR_SHARE = 0.75
_REGION_KM = 100
_REGION_KEYS = ["mmsi", *(f"region_{axis}" for axis in AXES)]
_POINT_COLUMNS = ["mmsi", "point_id", *REPORT_ORDER, "reports"]
_TRACKLET_SCHEMA = (
    "mmsi string, point_id bigint, epoch_s bigint, lat float, lon float, reports bigint,"
    " tracklet bigint, is_last boolean, km double, vx double, vy double, vz double"
)


def find_shared_identifiers(
    positions: DataFrame,
    min_clashes: int = 10,
    min_clash_ratio: float = 0.05,
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Return identifiers with more ``clashes`` among their reported ``seconds`` than isolated outliers can explain.

    A clash is a second with positions far apart, or a detour whose inbound and outbound legs both exceed
    ``max_speed_kmh``. Requiring a detour excludes aircraft, which also exceed that speed but travel straight.
    """
    hour_window = Window.partitionBy("mmsi", "hour_s").orderBy("epoch_s")
    neighbour_cols = {
        f"{prefix}_{name}": offset_fn(source_col).over(hour_window)
        for prefix, offset_fn in (("prev", F.lag), ("next", F.lead))
        for name, source_col in (("s", "epoch_s"), ("packed", "first_packed"))
    }
    per_second = aggregate_per_second(positions).withColumns(neighbour_cols)
    for point in ("prev", "first", "last", "next"):
        per_second = per_second.withColumns(
            unpack_position(f"{point}_packed", f"{point}_")
        )

    inbound_km = flat_km("prev_", "first_")
    outbound_km = flat_km("first_", "next_")
    max_km_per_s = max_speed_kmh / HOUR_S
    exceeds_max_speed = (inbound_km > F.expr("epoch_s - prev_s") * max_km_per_s) & (
        outbound_km > F.expr("next_s - epoch_s") * max_km_per_s
    )
    is_detour = flat_km("prev_", "next_") < _DETOUR_SHARE * (inbound_km + outbound_km)
    is_clash = (exceeds_max_speed & is_detour) | (
        flat_km("first_", "last_") > _CLASH_DISTANCE_KM
    )
    return (
        per_second.groupBy("mmsi")
        .agg(F.count("*").alias("seconds"), F.count_if(is_clash).alias("clashes"))
        .filter(
            (F.col("clashes") >= min_clashes)
            & (F.col("clashes") >= min_clash_ratio * F.col("seconds"))
        )
    )


def assign_tracks(
    positions: DataFrame,
    max_gap_s: int = MAX_GAP_S,
    max_speed_kmh: float = MAX_SPEED_KMH,
    period_s: int = 3 * HOUR_S,
) -> DataFrame:
    """Return each distinct point with its ``track_id``, number of ``reports`` and ``km`` from the previous point.

    Within a track, timestamps strictly increase and no leg exceeds ``max_speed_kmh``. Gaps longer than ``max_gap_s``
    are bridged only between multi-point tracklets. An unmatched point becomes its own track.
    """
    points = (
        positions.groupBy("mmsi", *REPORT_ORDER)
        .agg(F.count("*").alias("reports"))
        .transform(with_cartesian_km)
        .withColumns(
            {f"region_{axis}": F.floor(F.col(axis) / _REGION_KM) for axis in AXES}
        )
        .withColumns(
            {
                "period": period_start("epoch_s", period_s),
                "point_id": F.monotonically_increasing_id(),
            }
        )
    )
    # Checkpoint to keep the non-deterministic point IDs stable across task retries.
    tracklet_points = materialise(
        _assign_tracklets(materialise(points), max_gap_s, max_speed_kmh)
    )
    links = _link_tracklets(tracklet_points, max_gap_s, max_speed_kmh)

    tracklets = (
        tracklet_points.filter("point_id = tracklet")
        .select("tracklet")
        .join(links, "tracklet", "left")
    )
    track_assignments = with_components(
        tracklets, "tracklet", links.select("tracklet", "earlier"), "track_id"
    )
    km = F.expr("if(point_id = tracklet, coalesce(joint_km, 0D), km)").alias("km")
    return tracklet_points.join(track_assignments, "tracklet").select(
        "mmsi", "track_id", *REPORT_ORDER, "reports", km
    )


def split_shared_identifiers(
    positions: DataFrame,
    max_gap_s: int = MAX_GAP_S,
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Return the endpoints and distance of each plausible ``track`` per shared identifier, numbered by start time."""
    shared_ids = broadcast_if_small(
        find_shared_identifiers(positions, max_speed_kmh=max_speed_kmh).select("mmsi")
    )
    track_stats = (
        assign_tracks(
            null_safe_join(positions, shared_ids, VESSEL_KEYS, "semi"),
            max_gap_s,
            max_speed_kmh,
        )
        .groupBy("mmsi", "track_id")
        .agg(
            F.sum("reports").alias("reports"),
            F.count("*").alias("fixes"),
            F.min("epoch_s").alias("first_s"),
            F.max("epoch_s").alias("last_s"),
            *[
                F.min_by(name, "epoch_s").alias(f"first_{name}")
                for name in ("lat", "lon")
            ],
            *[
                F.max_by(name, "epoch_s").alias(f"last_{name}")
                for name in ("lat", "lon")
            ],
            sum_km("km").alias("total_km"),
        )
        .drop("track_id")
    )
    order_cols = ["first_s", "first_lat", "first_lon"]
    numbered_tracks = with_running_sum(
        with_range_slices(track_stats, VESSEL_KEYS, order_cols),
        VESSEL_KEYS,
        order_cols,
        "track",
        F.lit(1),
    )
    return numbered_tracks.drop(SLICE).select("mmsi", "track", *track_stats.columns[1:])


def _assign_tracklets(
    points: DataFrame, max_gap_s: int, max_speed_kmh: float
) -> DataFrame:
    """Group the points in each region and period into tracklets, identified by the ID of their first point."""

    def associate_batch(
        batch: pa.RecordBatch, group_starts: np.ndarray
    ) -> pa.RecordBatch:
        point_id, epoch_s, lat, lon = columns_to_numpy(batch, "point_id", *REPORT_ORDER)
        coords = np.stack(columns_to_numpy(batch, *AXES), axis=1)
        row_idx = np.arange(batch.num_rows)
        prev_idx = transmitters.associate_tracks(
            epoch_s, coords, group_starts, max_gap_s, max_speed_kmh
        )
        velocity = (
            (coords - coords[prev_idx]).T
            * HOUR_S
            / np.maximum(epoch_s - epoch_s[prev_idx], 1)
        )
        tracklet_cols = {
            "tracklet": point_id[
                label_connected_components(len(row_idx), row_idx, prev_idx)
            ],
            "is_last": ~np.isin(row_idx, prev_idx[prev_idx != row_idx]),
            "km": geodesic_km(lat[prev_idx], lon[prev_idx], lat, lon),
            **{f"v{axis}": kmh for axis, kmh in zip(AXES, velocity)},
        }
        return pa.record_batch(
            {**{name: batch.column(name) for name in _POINT_COLUMNS}, **tracklet_cols}
        )

    return map_sorted_groups(
        points,
        [*_REGION_KEYS, "period"],
        REPORT_ORDER,
        associate_batch,
        _TRACKLET_SCHEMA,
    )


def _link_tracklets(
    tracklet_points: DataFrame, max_gap_s: int, max_speed_kmh: float
) -> DataFrame:
    """Return one row per link: a ``tracklet``, its predecessor ``earlier``, and the distance ``joint_km`` between them."""
    cartesian_points = with_cartesian_km(tracklet_points).withColumn(
        "identifier", F.xxhash64("mmsi")
    )
    ends = cartesian_points.filter("is_last")
    starts = cartesian_points.filter("point_id = tracklet")
    links_by_pass = []
    for search_gap_s, search_radius_km in LINK_SEARCHES:
        period = F.floor(F.col("epoch_s") / search_gap_s)
        replicated_ends = ends.withColumn(
            "period", F.explode(F.array(period, period + 1))
        )
        pairs = find_nearby_pairs(
            replicated_ends,
            starts.withColumn("period", period),
            ["identifier", "period"],
            "epoch_s",
            search_radius_km,
        )
        gap_limit_sql = f"if(point_id_a = tracklet_a OR is_last_b, {min(max_gap_s, search_gap_s)}, {search_gap_s})"
        links_by_pass.append(
            materialise(
                _match_tracklet_endpoints(
                    pairs.filter(f"epoch_s_b - epoch_s_a <= {gap_limit_sql}"),
                    search_radius_km,
                    max_speed_kmh,
                )
            )
        )
        ends = ends.join(
            links_by_pass[-1].selectExpr("earlier AS tracklet"), "tracklet", "anti"
        )
        starts = starts.join(links_by_pass[-1], "tracklet", "anti")
    return reduce(DataFrame.unionByName, links_by_pass)


def _match_tracklet_endpoints(
    pairs: DataFrame, search_radius_km: float, max_speed_kmh: float
) -> DataFrame:
    """Match ends to starts by dead reckoning: select the lowest-cost end per start, then the lowest-cost start per end.

    Dead reckoning fails when a vessel starts moving or reverses course. Its course is then treated as unknown,
    provided that the search radius covers the maximum distance it could have travelled.
    """
    gap_hours = (F.col("epoch_s_b") - F.col("epoch_s_a")) / HOUR_S
    known_drift_kmh = transmitters.DRIFT_KMH + transmitters.DRIFT_SPEED_RATIO * F.expr(
        "hypot(vx_a, hypot(vy_a, vz_a))"
    )
    squared_error = sum(
        (F.col(f"{axis}_a") + F.col(f"v{axis}_a") * gap_hours - F.col(f"{axis}_b")) ** 2
        for axis in AXES
    )
    exceeds_tolerance = F.sqrt(squared_error) > transmitters.MAX_STITCHING_RESIDUAL * (
        transmitters.JITTER_KM + known_drift_kmh * gap_hours
    )
    is_course_unknown = F.expr("point_id_a = tracklet_a") | (
        exceeds_tolerance & (gap_hours * max_speed_kmh <= search_radius_km)
    )
    drift_kmh = F.when(is_course_unknown, transmitters.UNKNOWN_DRIFT_KMH).otherwise(
        known_drift_kmh
    )
    return (
        with_short_km(pairs, "joint_km", "lat_a", "lon_a", "lat_b", "lon_b")
        .withColumn("spread", transmitters.JITTER_KM + drift_kmh * gap_hours)
        .withColumn("miss_sq", F.try_divide(squared_error, F.col("spread") ** 2))
        .filter("mmsi_a <=> mmsi_b")
        .filter(
            (F.col("miss_sq") <= transmitters.MAX_STITCHING_RESIDUAL**2)
            & (F.col("joint_km") <= gap_hours * max_speed_kmh)
        )
        .groupBy(F.col("tracklet_b").alias("tracklet"))
        .agg(
            F.expr(
                "min(struct(spread * (1 + miss_sq) AS cost, tracklet_a AS earlier, joint_km))"
            ).alias("best")
        )
        .groupBy("best.earlier")
        .agg(F.expr("min(struct(best.cost, tracklet, best.joint_km))").alias("taken"))
        .select("taken.tracklet", "earlier", "taken.joint_km")
    )
