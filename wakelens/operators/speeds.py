"""Speed limit tuning: audit what a limit filters out, compare alternatives, and fit limits to the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakelens.functions.geodesy import sum_km
from wakelens.functions.times import utc_day
from wakelens.operators.distances import furthest_vessel
from wakelens.operators.joins import null_safe_join, broadcast_if_small
from wakelens.operators.legs import MAX_SPEED_KMH, point_legs, timed_legs
from wakelens.operators.ordering import with_range_slices, with_running_sum
from wakelens.operators.positions import VESSEL_KEYS, most_frequent_per_vessel
from wakelens.scratch import materialise

SWEPT_LIMITS_KMH = (30, 50, 80, 107, 150, 300)
REPORTED_PERCENTS = (25, 50, 75, 90, 95, 99)

_BANDS_PER_KMH = 64


def audit_speed_gate(
    positions: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return each vessel's leg counts by status, along with its raw and speed-filtered distance."""
    status_counts = {
        status: F.count_if(F.col("status") == status)
        for status in ("ok", "zero_dt", "overspeed")
    }
    status_counts["zero_dt"] += F.sum(F.col("copies") - 1)
    return (
        point_legs(positions, max_speed_kmh)
        .groupBy("mmsi")
        .agg(
            *[count.alias(f"{status}_legs") for status, count in status_counts.items()],
            sum_km("raw_km").alias("raw_km"),
            sum_km("km").alias("total_km"),
            F.max("speed_kmh").alias("max_speed_kmh"),
        )
    )


def sweep_speed_limits(
    positions: DataFrame, limits_kmh: Sequence[int] = SWEPT_LIMITS_KMH
) -> DataFrame:
    """Return the fleet distance and furthest-travelled vessel for each limit. Legs are measured once for all limits."""
    speed = F.col("speed_kmh")
    limit_metrics = [
        F.struct(
            F.lit(limit).alias("limit_kmh"),
            F.count_if(speed > limit).alias("overspeed_legs"),
            sum_km(F.when(speed <= limit, F.col("raw_km"))).alias("total_km"),
        )
        for limit in limits_kmh
    ]
    per_vessel = (
        timed_legs(positions, max(limits_kmh))
        .groupBy("mmsi")
        .agg(F.array(*limit_metrics).alias("outcomes"))
    )
    return (
        per_vessel.select("mmsi", F.inline("outcomes"))
        .groupBy("limit_kmh")
        .agg(
            F.sum("overspeed_legs").alias("overspeed_legs"),
            F.sum(F.col("total_km").cast("decimal(28, 12)"))
            .cast("double")
            .alias("fleet_km"),
            furthest_vessel()["mmsi"].alias("winner_mmsi"),
            F.max("total_km").alias("winner_km"),
        )
    )


def daily_speed_quantiles(
    positions: DataFrame,
    percentiles: Sequence[int] = REPORTED_PERCENTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate daily quantiles of unfiltered leg speed, using mergeable sketches with rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "speed_kmh", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        timed_legs(positions, measure_jumps=True)
        .filter("speed_kmh IS NOT NULL")
        .groupBy(utc_day("epoch_s").alias("report_day"))
        .agg(
            F.count("*").alias("legs"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("speeds"),
        )
        .select("report_day", "legs", F.explode("speeds").alias("percent", "speed_kmh"))
        .select("report_day", "percent", "legs", "speed_kmh")
    )


def fit_speed_limits(
    positions: DataFrame,
    percentile: int = 99,
    headroom: float = 1.25,
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Fit a speed limit per ship type, and compute each vessel's distance under the limit for its type.

    The limit is ``headroom`` times the exact ``percentile`` of the type's plausible leg speeds.
    """
    legs = timed_legs(positions, max_speed_kmh).select("mmsi", "speed_kmh", "km")
    legs = materialise(
        null_safe_join(
            legs, most_frequent_per_vessel(positions, "ship_type"), VESSEL_KEYS, "left"
        )
    )
    type_quantiles = _speed_quantile(
        legs.filter(F.col("speed_kmh") <= max_speed_kmh), "ship_type", percentile
    )
    return (
        null_safe_join(legs, type_quantiles, ["ship_type"], "left")
        .withColumn(
            "limit_kmh", F.least(F.col("quantile_kmh") * headroom, F.lit(max_speed_kmh))
        )
        .groupBy("mmsi", "ship_type", "limit_kmh")
        .agg(sum_km(F.expr("if(speed_kmh <= limit_kmh, km, NULL)")).alias("fitted_km"))
    )


def _speed_quantile(legs: DataFrame, group_col: str, percentile: int) -> DataFrame:
    """Return the speed at rank ``ceil(percentile * n / 100)`` in each group, without sorting the whole group.

    A histogram locates the narrow speed band that contains the rank, and only that band is sorted.
    """
    banded = legs.select(
        group_col,
        "speed_kmh",
        F.floor(F.col("speed_kmh") * _BANDS_PER_KMH).alias("band"),
    )
    group_window = Window.partitionBy(group_col)
    target_bands = (
        banded.groupBy(group_col, "band")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "total": F.sum("n").over(group_window),
                "so_far": F.sum("n").over(group_window.orderBy("band")),
            }
        )
        .selectExpr(
            group_col,
            "band",
            "n",
            f"({percentile} * total + 99) DIV 100 - (so_far - n) AS rank",
        )
        .filter("rank BETWEEN 1 AND n")
        .drop("n")
    )
    speed_counts = (
        null_safe_join(banded, broadcast_if_small(target_bands), [group_col, "band"])
        .groupBy(group_col, "rank", "speed_kmh")
        .count()
    )
    ranked = with_running_sum(
        with_range_slices(speed_counts, [group_col], ["speed_kmh"]),
        [group_col],
        ["speed_kmh"],
        "n",
        F.col("count"),
    )
    return broadcast_if_small(
        ranked.filter("n >= rank")
        .groupBy(group_col)
        .agg(F.min("speed_kmh").alias("quantile_kmh"))
    )
