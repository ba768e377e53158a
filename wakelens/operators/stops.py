"""Detect vessel stops and the voyages between them.

Both are runs of consecutive legs (gaps and islands). Runs are merged within each hour first, so the per-vessel
window operates on track segments instead of individual fixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakelens.functions.geodesy import geodesic_km, sum_km
from wakelens.functions.times import HOUR_S
from wakelens.operators.legs import MAX_SPEED_KMH, fix_leg_parts
from wakelens.operators.positions import VESSEL_KEYS, deduplicate_fixes

_ENDPOINT_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")


@dataclass(frozen=True)
class StopRule:
    """A vessel is stationary while its speed is under ``below_kmh`` and it reports at least every ``max_gap_s``."""

    below_kmh: float = 2.0
    max_gap_s: int = HOUR_S
    min_duration_s: int = 1800

    def is_still(self) -> Column:
        return F.col("dt_s").between(1, self.max_gap_s) & (
            F.col("speed_kmh") < self.below_kmh
        )


def find_stops(positions: DataFrame, rule: StopRule = StopRule()) -> DataFrame:
    """Return the location and time range of each stop, and the distance accumulated from position jitter."""
    return (
        _segment_tracks(fix_leg_parts(deduplicate_fixes(positions)), rule)
        .filter("still")
        .selectExpr(
            "mmsi",
            "start_s",
            "end_s",
            "steps + 1 AS fixes",
            "start_lat AS lat",
            "start_lon AS lon",
            "km AS jitter_km",
        )
    )


def find_voyages(
    positions: DataFrame,
    rule: StopRule = StopRule(),
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Return the voyages between consecutive stops, with their endpoints and sailed and direct distances."""
    voyages = voyages_from_legs(
        fix_leg_parts(deduplicate_fixes(positions), max_speed_kmh), rule
    )
    return voyages.withColumn("direct_km", geodesic_km(*_ENDPOINT_COLUMNS))


def voyages_from_legs(
    leg_parts: tuple[DataFrame, DataFrame], rule: StopRule = StopRule()
) -> DataFrame:
    """Like ``find_voyages``, but take the output of ``fix_leg_parts`` and omit the direct distance."""
    vessel_window = Window.partitionBy("mmsi").orderBy("start_s")
    between_stops = F.lag("still").over(vessel_window) & F.lead("still").over(
        vessel_window
    )
    return (
        _merge_runs(_segment_tracks(leg_parts, rule), VESSEL_KEYS)
        .withColumn("between_stops", between_stops)
        .filter("between_stops")
        .selectExpr(
            "mmsi",
            "start_s AS depart_s",
            "end_s AS arrive_s",
            "km AS sailed_km",
            "overspeed_steps",
            *_ENDPOINT_COLUMNS,
        )
    )


def _segment_tracks(
    leg_parts: tuple[DataFrame, DataFrame], rule: StopRule
) -> DataFrame:
    """Split tracks into segments, flagging stops with ``still``."""
    intra_hour, cross_hour = (
        legs.filter("dt_s IS NOT NULL")
        .withColumn("still", rule.is_still())
        .selectExpr(
            "mmsi",
            "hour_s",
            "still",
            "prev_epoch_s AS start_s",
            "prev_lat AS start_lat",
            "prev_lon AS start_lon",
            "epoch_s AS end_s",
            "lat AS end_lat",
            "lon AS end_lon",
            "1L AS steps",
            "bigint(status = 'overspeed') AS overspeed_steps",
            "km",
        )
        for legs in leg_parts
    )
    # A short pause between two moving segments can never become a stop, so it can be merged within its hour.
    hour_keys = ["mmsi", "hour_s"]
    meets_min_duration = F.expr(f"end_s - start_s >= {rule.min_duration_s}")
    hour_window = Window.partitionBy(*hour_keys).orderBy("start_s")
    at_boundary = (
        F.lag("still").over(hour_window).isNull()
        | F.lead("still").over(hour_window).isNull()
    )
    hourly = _merge_runs(
        _merge_runs(intra_hour, hour_keys).withColumn(
            "still", F.col("still") & (meets_min_duration | at_boundary)
        ),
        hour_keys,
    )
    return _merge_runs(hourly.unionByName(cross_hour), VESSEL_KEYS).withColumn(
        "still", F.col("still") & meets_min_duration
    )


def _merge_runs(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive segments with the same ``still`` value."""
    window = Window.partitionBy(*keys).orderBy("start_s")
    changed = ~F.col("still").eqNullSafe(F.lag("still").over(window))
    return (
        segments.withColumn("changed", changed.cast("int"))
        .withColumn(
            "run",
            F.sum("changed").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "run", "still")
        .agg(
            F.min("start_s").alias("start_s"),
            *[
                F.min_by(name, "start_s").alias(name)
                for name in ("start_lat", "start_lon")
            ],
            F.max("end_s").alias("end_s"),
            *[F.max_by(name, "end_s").alias(name) for name in ("end_lat", "end_lon")],
            *[F.sum(name).alias(name) for name in ("steps", "overspeed_steps")],
            sum_km("km").alias("km"),
        )
        .drop("run")
    )
