"""Legs: the segments between a vessel's consecutive reports, and the rules that classify their plausibility.

Reports are ordered by time, lat and lon. Every leg table has one row per leg end, with the columns ``epoch_s``,
``lat``, ``lon``, their ``prev_`` counterparts, ``dt_s``, ``raw_km``, ``speed_kmh``, ``status`` and ``km``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakelens.functions.geodesy import (
    SHORT_RANGE_KM,
    geodesic_km,
    sum_km,
    quantise_km,
    with_short_km,
)
from wakelens.functions.packing import unpack_position
from wakelens.functions.times import HOUR_S, period_start
from wakelens.operators.ordering import neighbour_parts
from wakelens.operators.positions import VESSEL_KEYS, aggregate_per_second

# The top speed of the fastest ferry in service; anything faster indicates a position error.
MAX_SPEED_KMH = 107.0

REPORT_ORDER = ("epoch_s", "lat", "lon")
LEG_ENDS = ("prev_lat", "prev_lon", "lat", "lon")
PREVIOUS_POINT = {f"prev_{name}": (name, -1) for name in REPORT_ORDER}

_COPIES_PER_ARRAY = 65_536
# 1000 times the maximum difference between the closed-form formula for short legs and the geodesic solver.
_JUMP_MARGIN_KM = 0.001


def measure_legs(pairs: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Compute the distance, speed and status of legs of any length from their endpoints."""
    return _classify_legs(
        pairs.withColumn("raw_km", geodesic_km(*LEG_ENDS)), max_speed_kmh
    )


def measure_brief_legs(
    pairs: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH, max_dt_s: int = HOUR_S
) -> DataFrame:
    """Like ``measure_legs`` for legs of at most ``max_dt_s``, staying in the JVM where the limits allow.

    Such a leg is either short enough for the closed-form formula or over the speed limit. ``status`` and ``km`` are
    exact; ``raw_km`` and ``speed_kmh`` underestimate jumps beyond ``SHORT_RANGE_KM``.
    """
    if max_speed_kmh * max_dt_s / HOUR_S > SHORT_RANGE_KM:
        return measure_legs(pairs, max_speed_kmh)
    return _classify_legs(with_short_km(pairs, "raw_km", *LEG_ENDS), max_speed_kmh)


def measure_mostly_short_legs(
    pairs: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Like ``measure_legs``, but only legs spanning more than half a degree are computed outside the JVM."""
    is_long = F.expr(
        "coalesce(abs(lat - prev_lat) > 0.5 OR abs(lon - prev_lon) > 0.5, false)"
    )
    short_legs = with_short_km(pairs.filter(~is_long), "raw_km", *LEG_ENDS)
    return _classify_legs(
        short_legs.unionByName(
            pairs.filter(is_long).withColumn("raw_km", geodesic_km(*LEG_ENDS))
        ),
        max_speed_kmh,
    )


def point_legs(positions: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Return the leg ending at each distinct point, with the point's ``copies`` and its vessel's ``reports_so_far``.

    Duplicates are counted before the shuffle, and the window is partitioned by vessel and hour. Each hour is seeded
    with one carry-over row: the last preceding point, holding the count of all of the vessel's earlier reports.
    """
    points = positions.groupBy("mmsi", *REPORT_ORDER).agg(F.count("*").alias("copies"))
    points = points.withColumn("hour_s", period_start("epoch_s", HOUR_S))
    track_window = Window.partitionBy("mmsi").orderBy("hour_s")
    carry_over_rows = (
        points.groupBy("mmsi", "hour_s")
        .agg(F.max(F.struct(*REPORT_ORDER)).alias("last"), F.sum("copies").alias("n"))
        .withColumns(
            {
                "before": F.lag("last").over(track_window),
                "copies": F.sum("n").over(track_window) - F.col("n"),
            }
        )
        .filter("before IS NOT NULL")
        .select("mmsi", "before.*", "copies", "hour_s")
    )
    hour_window = Window.partitionBy("mmsi", "hour_s").orderBy(*REPORT_ORDER)
    window_cols = {
        f"prev_{name}": F.lag(name).over(hour_window) for name in REPORT_ORDER
    }
    window_cols["reports_so_far"] = F.sum("copies").over(
        hour_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    seeded = points.withColumn("own", F.lit(True)).unionByName(
        carry_over_rows.withColumn("own", F.lit(False))
    )
    return measure_mostly_short_legs(
        seeded.withColumns(window_cols).filter("own").drop("own", "hour_s"),
        max_speed_kmh,
    )


def report_legs(
    positions: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """The leg that ends at every single report, repeats included, numbered by ``seq`` within its vessel."""
    duplicate_exprs = {f"prev_{name}": name for name in REPORT_ORDER}
    duplicate_exprs |= {
        "dt_s": "0L",
        "raw_km": "0D",
        "speed_kmh": "NULL",
        "status": "'zero_dt'",
        "km": "0D",
    }
    # Explode in two steps to keep the arrays small regardless of the number of duplicates.
    return (
        point_legs(positions, max_speed_kmh)
        .withColumn(
            "chunk", F.explode(F.expr(f"sequence(1L, copies, {_COPIES_PER_ARRAY})"))
        )
        .withColumn(
            "copy",
            F.explode(
                F.expr(
                    f"sequence(chunk, least(chunk + {_COPIES_PER_ARRAY - 1}, copies))"
                )
            ),
        )
        .withColumns(
            {
                name: F.expr(f"if(copy = 1, {name}, {value})")
                for name, value in duplicate_exprs.items()
            }
        )
        .withColumn("seq", F.expr("reports_so_far - copies + copy"))
        .drop("reports_so_far", "copies", "chunk", "copy")
    )


def timed_legs(
    positions: DataFrame,
    max_speed_kmh: float = MAX_SPEED_KMH,
    measure_jumps: bool = False,
) -> DataFrame:
    """Return legs of positive duration, plus each vessel's ``first`` row. These cover all speed-filtered distance.

    Set ``measure_jumps`` if the exact length of overspeed legs matters; see ``measure_brief_legs``.
    """
    lag_specs = {"prev_epoch_s": ("epoch_s", -1), "prev_packed": ("last_packed", -1)}
    within_hour, cross_hour = map(
        _unpack_endpoints,
        neighbour_parts(
            aggregate_per_second(positions), VESSEL_KEYS, "hour_s", "epoch_s", lag_specs
        ),
    )
    if measure_jumps:
        legs = measure_legs(within_hour.unionByName(cross_hour), max_speed_kmh)
    else:
        legs = measure_brief_legs(within_hour, max_speed_kmh).unionByName(
            measure_legs(cross_hour, max_speed_kmh)
        )
    return legs.drop("first_packed", "last_packed", "prev_packed", "reports")


def fix_leg_parts(
    fixes: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> tuple[DataFrame, DataFrame]:
    """Return the legs between consecutive fixes: those within an hour, partitioned by vessel and hour, and the rest."""
    within_hour, cross_hour = neighbour_parts(
        fixes, VESSEL_KEYS, "hour_s", "epoch_s", PREVIOUS_POINT
    )
    return measure_brief_legs(within_hour, max_speed_kmh), measure_legs(
        cross_hour, max_speed_kmh
    )


def pair_within_hours(
    seconds: DataFrame, keys: Sequence[str] = VESSEL_KEYS
) -> DataFrame:
    """Add the incoming leg's endpoints to each ``aggregate_per_second`` row, unless it starts in an earlier hour."""
    hour_window = Window.partitionBy(*keys, "hour_s").orderBy("epoch_s")
    lag_cols = {
        "prev_epoch_s": F.lag("epoch_s").over(hour_window),
        "prev_packed": F.lag("last_packed").over(hour_window),
    }
    return _unpack_endpoints(seconds.withColumns(lag_cols))


def summarise_hours(
    seconds: DataFrame,
    max_speed_kmh: float = MAX_SPEED_KMH,
    keys: Sequence[str] = VESSEL_KEYS,
    jumps_apart: bool = False,
) -> DataFrame:
    """Roll up ``aggregate_per_second`` rows into hourly summaries with the first and last point and ``inner_km``.

    The window and the aggregation share one shuffle and stay in the JVM. With ``jumps_apart``, a second whose leg may
    be overspeed is kept as a separate row with that leg's start; pass the result to ``split_hours_and_jumps``.
    """
    is_jump_candidate = (
        F.col("raw_km") + _JUMP_MARGIN_KM > F.col("dt_s") / HOUR_S * max_speed_kmh
    )
    jump_start_cols = [
        F.when(is_jump_candidate, F.col(name)).alias(name)
        for name in ("prev_epoch_s", "prev_packed")
    ]
    return (
        measure_brief_legs(pair_within_hours(seconds, keys), max_speed_kmh)
        .groupBy(*keys, "hour_s", *(jump_start_cols if jumps_apart else ()))
        .agg(
            F.min("epoch_s").alias("first_s"),
            F.min_by("first_packed", "epoch_s").alias("first_packed"),
            F.max("epoch_s").alias("last_s"),
            F.max_by("last_packed", "epoch_s").alias("last_packed"),
            F.sum("reports").alias("reports"),
            sum_km("km").alias("inner_km"),
        )
    )


def split_hours_and_jumps(
    partial_summaries: DataFrame, keys: Sequence[str] = VESSEL_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Split ``summarise_hours`` output with ``jumps_apart`` into hourly summaries and overspeed candidate endpoints."""
    hours = partial_summaries.groupBy(*keys, "hour_s").agg(
        F.min("first_s").alias("first_s"),
        F.min_by("first_packed", "first_s").alias("first_packed"),
        F.max("last_s").alias("last_s"),
        F.max_by("last_packed", "last_s").alias("last_packed"),
        F.sum("reports").alias("reports"),
        sum_km("inner_km").alias("inner_km"),
    )
    return hours, _unpack_endpoints(
        partial_summaries.filter("prev_epoch_s IS NOT NULL").withColumnRenamed(
            "first_s", "epoch_s"
        )
    )


def pair_periods(periods: DataFrame, keys: Sequence[str] = VESSEL_KEYS) -> DataFrame:
    """Add the endpoints of the leg that connects each period summary to the track's previous period."""
    track_window = Window.partitionBy(*keys).orderBy("first_s")
    lag_cols = {
        "prev_epoch_s": F.lag("last_s").over(track_window),
        "prev_packed": F.lag("last_packed").over(track_window),
    }
    return _unpack_endpoints(
        periods.withColumns({**lag_cols, "epoch_s": F.col("first_s")})
    )


def with_hourly_distance(
    hours: DataFrame,
    max_speed_kmh: float = MAX_SPEED_KMH,
    keys: Sequence[str] = VESSEL_KEYS,
) -> DataFrame:
    """Add ``hour_km`` to hourly summaries: the speed-filtered distance of all legs that end in the hour."""
    incoming_legs = measure_legs(pair_periods(hours, keys), max_speed_kmh)
    return incoming_legs.select(
        *hours.columns, (F.col("inner_km") + quantise_km("km")).alias("hour_km")
    )


def classify_supplied_legs(
    legs: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH, strict: bool = False
) -> DataFrame:
    """Add ``status`` and ``km`` to legs given as ``start_s``, ``end_s``, ``lat1``, ``lon1``, ``lat2``, ``lon2``.

    Legs with a missing endpoint, zero duration or excess speed count as 0 km. Missing or reversed timestamps and
    invalid coordinates are errors, with null km. With ``strict``, a leg that ends before it starts fails the job.
    """
    has_missing_endpoint = F.expr(
        "lat1 IS NULL OR lon1 IS NULL OR lat2 IS NULL OR lon2 IS NULL"
    )
    is_reversed = F.expr("start_s > end_s")
    if strict:
        # Run the check as a filter so that column pruning cannot remove it.
        error_message = F.format_string(
            "leg times are out of order: starts at %d, ends at %d", "start_s", "end_s"
        )
        legs = legs.filter(
            F.when(
                is_reversed & ~has_missing_endpoint, F.raise_error(error_message)
            ).otherwise(True)
        )
    duration_s = (F.col("end_s").cast("decimal(20)") - F.col("start_s")).cast("double")
    status = (
        F.when(has_missing_endpoint, "missing")
        .when(F.expr("start_s IS NULL OR end_s IS NULL"), "no_time")
        .when(is_reversed, "reversed")
        .when(F.col("_length").isNull(), "bad_point")
        .when(F.expr("start_s = end_s"), "zero_dt")
        .when(F.try_divide("_length", duration_s) * HOUR_S > max_speed_kmh, "overspeed")
        .otherwise("ok")
    )
    km = F.expr(
        "CASE WHEN status = 'ok' THEN _length WHEN status IN ('missing', 'zero_dt', 'overspeed') THEN 0D END"
    )
    measured = legs.withColumn("_length", geodesic_km("lat1", "lon1", "lat2", "lon2"))
    return measured.withColumn("status", status).withColumn("km", km).drop("_length")


def _unpack_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {**unpack_position("first_packed"), **unpack_position("prev_packed", "prev_")}
    )


def _classify_legs(legs: DataFrame, max_speed_kmh: float) -> DataFrame:
    legs_with_speed = legs.selectExpr(
        "*",
        "epoch_s - prev_epoch_s AS dt_s",
        f"try_divide(raw_km, epoch_s - prev_epoch_s) * {HOUR_S} AS speed_kmh",
    )
    within_limit = f"speed_kmh <= double('{max_speed_kmh}')"
    status = (
        "CASE WHEN dt_s IS NULL THEN 'first' WHEN dt_s = 0 THEN 'zero_dt'"
        f" WHEN {within_limit} THEN 'ok' ELSE 'overspeed' END"
    )
    return legs_with_speed.selectExpr(
        "*", f"{status} AS status", f"if({within_limit}, raw_km, 0D) AS km"
    )
