"""Vessel distance metrics, computed from plausible legs only. All operators expect valid positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakelens.functions.columns import ascending_nulls_last
from wakelens.functions.geodesy import sum_km, quantise_km
from wakelens.functions.times import DAY_S, HOUR_S, period_start, utc_day
from wakelens.operators.joins import null_safe_join
from wakelens.operators.legs import (
    MAX_SPEED_KMH,
    REPORT_ORDER,
    with_hourly_distance,
    point_legs,
    summarise_hours,
    timed_legs,
)
from wakelens.operators.ordering import (
    with_range_slices,
    with_global_row_number,
    with_running_sum,
)
from wakelens.operators.positions import (
    VESSEL_KEYS,
    most_frequent_per_vessel,
    aggregate_per_second,
)
from wakelens.scratch import materialise


def vessel_totals(
    positions: DataFrame,
    max_speed_kmh: float = MAX_SPEED_KMH,
    keys: Sequence[str] = VESSEL_KEYS,
) -> DataFrame:
    """Return one row per track with ``reports``, ``last_s`` and ``total_km``."""
    return vessel_totals_from_hours(
        summarise_hours(aggregate_per_second(positions, keys), max_speed_kmh, keys),
        max_speed_kmh,
        keys,
    )


def vessel_totals_from_hours(
    hourly_summaries: DataFrame,
    max_speed_kmh: float = MAX_SPEED_KMH,
    keys: Sequence[str] = VESSEL_KEYS,
) -> DataFrame:
    """Compute ``vessel_totals`` from newly computed or stored hourly summaries."""
    return (
        with_hourly_distance(hourly_summaries, max_speed_kmh, keys)
        .groupBy(*keys)
        .agg(
            F.sum("reports").alias("reports"),
            F.max("last_s").alias("last_s"),
            sum_km("hour_km").alias("total_km"),
        )
    )


def distance_ranking_order() -> list[Column]:
    """Return the sort order for all rankings: distance descending, then MMSI ascending with nulls last."""
    return [F.desc("total_km"), F.asc_nulls_last("mmsi")]


def furthest_vessel() -> Column:
    """Return an aggregate that selects the ``(mmsi, total_km)`` ranked first by ``distance_ranking_order``."""
    return F.min_by(
        F.struct("mmsi", "total_km"),
        F.struct(-F.col("total_km"), ascending_nulls_last("mmsi")),
    )


def longest_routes(
    positions: DataFrame, k: int = 1, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return the top ``k`` vessels by distance travelled, or no rows if the input is empty."""
    return (
        vessel_totals(positions, max_speed_kmh)
        .select("mmsi", "total_km")
        .orderBy(*distance_ranking_order())
        .limit(k)
    )


def longest_route_by(
    positions: DataFrame, group_col: str, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return the top vessel by distance and the vessel count per ``group_col`` value. Legs never cross groups."""
    return (
        vessel_totals(positions, max_speed_kmh, keys=("mmsi", group_col))
        .groupBy(group_col)
        .agg(furthest_vessel().alias("winner"), F.count("*").alias("vessels"))
        .select(group_col, "winner.*", "vessels")
    )


def rank_vessels(
    positions: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Rank all vessels by distance, with ``place`` 1 for the vessel that travelled furthest."""
    ranked = with_global_row_number(
        vessel_totals(positions, max_speed_kmh), distance_ranking_order()
    )
    return ranked.select("mmsi", "place", "reports", "total_km")


def top_vessels_by(
    positions: DataFrame, field: str, k: int = 10, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return the top ``k`` vessels by distance per ``field`` value, using each vessel's most often reported value."""
    totals = null_safe_join(
        vessel_totals(positions, max_speed_kmh),
        most_frequent_per_vessel(positions, field),
        VESSEL_KEYS,
        "left",
    )
    # Spark pushes the row-number limit below the shuffle, so each task sends at most k rows per group.
    row_number = F.row_number().over(
        Window.partitionBy(field).orderBy(*distance_ranking_order())
    )
    return totals.select(field, row_number.alias("place"), "mmsi", "total_km").filter(
        F.col("place") <= k
    )


def daily_distance(
    positions: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return the distance per vessel and UTC day, with a running total. Each leg is assigned to the day it ends on."""
    cumulative_window = (
        Window.partitionBy("mmsi")
        .orderBy("report_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_hourly_distance(
            summarise_hours(aggregate_per_second(positions), max_speed_kmh),
            max_speed_kmh,
        )
        .groupBy("mmsi", utc_day("hour_s").alias("report_day"))
        .agg(F.sum("reports").alias("reports"), sum_km("hour_km").alias("day_km"))
        .withColumn("running_km", F.sum("day_km").over(cumulative_window))
    )


def max_rolling_distance(
    positions: DataFrame, window_s: int = DAY_S, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return each vessel's maximum distance over complete legs in any ``window_s`` seconds, and its total distance.

    A leg enters the sliding window when it ends and exits when its start falls outside the window, so the result is
    the maximum of a running sum. The peak and net change are computed per hour, then combined per vessel.
    """
    legs = timed_legs(positions, max_speed_kmh).withColumn("km", quantise_km("km"))
    is_eligible = f"dt_s <= {window_s} AND km > 0"
    entry_event = F.expr(
        f"struct(epoch_s AS at_s, if({is_eligible}, km, 0D) AS change, km)"
    )
    exit_event = F.expr(
        f"struct(if({is_eligible}, prev_epoch_s + {window_s} + 1, NULL) AS at_s, -km AS change, 0D AS km)"
    )
    events = (
        legs.select("mmsi", F.inline(F.array(entry_event, exit_event)))
        .filter("at_s IS NOT NULL")
        .withColumn("hour_s", period_start("at_s", HOUR_S))
    )
    hour_window = (
        Window.partitionBy("mmsi", "hour_s")
        .orderBy("at_s", "change")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hourly_stats = (
        events.withColumn("balance", F.sum("change").over(hour_window))
        .groupBy("mmsi", "hour_s")
        .agg(
            F.max("balance").alias("peak"),
            F.sum("change").alias("net"),
            F.sum("km").alias("km"),
        )
    )
    preceding_hours_window = (
        Window.partitionBy("mmsi")
        .orderBy("hour_s")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hourly_stats.withColumn(
            "peak",
            F.col("peak")
            + F.coalesce(F.sum("net").over(preceding_hours_window), F.lit(0.0)),
        )
        .groupBy("mmsi")
        .agg(F.max("peak").alias("best_km"), F.sum("km").alias("total_km"))
    )


def trace_routes(
    positions: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return each track's distinct points in sequence with cumulative distance. Points at implausible jumps are kept."""
    legs = point_legs(positions.select("mmsi", *REPORT_ORDER).distinct(), max_speed_kmh)
    legs = materialise(
        legs.select(F.col("reports_so_far").alias("seq"), "mmsi", *REPORT_ORDER, "km")
    )
    routes = with_running_sum(
        with_range_slices(legs, VESSEL_KEYS, ["seq"]),
        VESSEL_KEYS,
        ["seq"],
        "running_km",
        quantise_km("km"),
    )
    return routes.select("seq", "mmsi", *REPORT_ORDER, "running_km")


def trace_longest_route(
    positions: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Run ``trace_routes`` for the vessel that travelled furthest. The MMSI filter is pushed down to the scan."""
    top_vessel = longest_routes(positions, 1, max_speed_kmh).first()
    is_top_vessel = (
        F.col("mmsi").eqNullSafe(top_vessel["mmsi"]) if top_vessel else F.lit(False)
    )
    return trace_routes(positions.filter(is_top_vessel), max_speed_kmh)
