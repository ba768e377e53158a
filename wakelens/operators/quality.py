"""Data quality checks for a feed: invalid rows, duplicates, hot keys, conflicts, spikes and reporting gaps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakelens.functions.geodesy import geodesic_km, with_short_km
from wakelens.functions.packing import pack_position, unpack_position
from wakelens.functions.times import HOUR_S, period_start, utc_day
from wakelens.operators.joins import null_safe_join
from wakelens.operators.legs import (
    LEG_ENDS,
    MAX_SPEED_KMH,
    PREVIOUS_POINT,
    REPORT_ORDER,
    measure_legs,
    pair_periods,
)
from wakelens.operators.ordering import with_neighbours
from wakelens.operators.positions import (
    VESSEL_KEYS,
    is_valid_latitude,
    is_valid_longitude,
    parse_times,
    deduplicate_fixes,
    valid_positions,
)
from wakelens.session import get_shuffle_partitions

# Reports take several times more space in a sort than in Parquet, so each input split is spread over this many tasks.
_TASKS_PER_SPLIT = 8
_REPORTS_PER_BUCKET = 32


def delivery_quality(reports: DataFrame) -> DataFrame:
    """Count the rows per ``file_day`` that fail each rule, arrive after their report day, or are duplicates."""
    is_valid = F.col("epoch_s").isNotNull() & is_valid_latitude() & is_valid_longitude()
    counts = (
        parse_times(reports)
        .groupBy("file_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("epoch_s").isNull()).alias("bad_time"),
            F.count_if(~is_valid_latitude()).alias("bad_lat"),
            F.count_if(~is_valid_longitude()).alias("bad_lon"),
            F.count_if(F.col("mmsi").isNull()).alias("no_mmsi"),
            F.count_if(is_valid).alias("valid"),
            F.count_if(is_valid & (utc_day("epoch_s") < F.col("file_day"))).alias(
                "late"
            ),
        )
    )
    first_seen_counts = (
        valid_positions(reports)
        .groupBy("mmsi", *REPORT_ORDER)
        .agg(F.min("file_day").alias("file_day"))
        .groupBy("file_day")
        .agg(F.count("*").alias("novel"))
    )
    duplicate_count = F.col("valid") - F.coalesce("novel", F.lit(0))
    return (
        null_safe_join(counts, first_seen_counts, ["file_day"], "left")
        .withColumn("repeats", duplicate_count)
        .drop("novel")
    )


def busiest_transmitters(reports: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the identifiers that account for at least ``min_share`` of all rows.

    Counts are combined map-side and the scan reads one column, so exact counts cost no more than a sketch.
    """
    counts = reports.groupBy("mmsi").agg(F.count("*").alias("reports"))
    return (
        counts.withColumn("total_rows", reports.agg(F.count("*")).scalar())
        .selectExpr("mmsi", "reports", "reports / total_rows AS share", "total_rows")
        .filter(F.col("share") >= min_share)
    )


def same_second_conflicts(positions: DataFrame) -> DataFrame:
    """Find seconds in which one identifier reports multiple positions, with the maximum distance from the lowest."""
    group_keys = ["mmsi", "epoch_s"]
    points = (
        _find_conflict_candidates(positions)
        .groupBy(*group_keys, "packed")
        .agg(F.count("*").alias("copies"))
    )
    # Referencing ``copies`` in the count keeps that column in both branches, so they can reuse one scan and shuffle.
    conflicts = (
        points.groupBy(*group_keys)
        .agg(
            F.min("packed").alias("prev_packed"),
            F.count_if(F.col("copies") > 0).alias("positions"),
        )
        .filter("positions > 1")
    )
    return (
        null_safe_join(points, conflicts, group_keys)
        .withColumns(
            {**unpack_position("packed"), **unpack_position("prev_packed", "prev_")}
        )
        .withColumn("km", geodesic_km(*LEG_ENDS))
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("reports"),
            F.count("*").alias("positions"),
            F.max("km").alias("spread_km"),
        )
    )


def position_spikes(
    positions: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Find fixes whose incoming and outgoing legs are overspeed while the leg between their neighbours is not."""
    neighbours = {
        **PREVIOUS_POINT,
        **{f"next_{name}": (name, 1) for name in REPORT_ORDER},
    }
    fixes = with_neighbours(
        deduplicate_fixes(positions), VESSEL_KEYS, "hour_s", "epoch_s", neighbours
    )
    in_dt_s = F.expr("epoch_s - prev_epoch_s")
    out_dt_s = F.expr("next_epoch_s - epoch_s")

    def is_overspeed(km, dt_s):
        return km / dt_s * HOUR_S > max_speed_kmh

    # A geodesic is at most pi / 2 times its chord, so the short-range formula finds all candidates in the JVM.
    candidates = with_short_km(fixes, "rough_km", *LEG_ENDS).filter(
        is_overspeed(F.col("rough_km") * math.pi / 2, in_dt_s)
    )
    measured = candidates.withColumns(
        {
            "in_km": geodesic_km(*LEG_ENDS),
            "out_km": geodesic_km("lat", "lon", "next_lat", "next_lon"),
            "direct_km": geodesic_km("prev_lat", "prev_lon", "next_lat", "next_lon"),
        }
    )
    return measured.filter(
        is_overspeed(F.col("in_km"), in_dt_s)
        & is_overspeed(F.col("out_km"), out_dt_s)
        & ~is_overspeed(F.col("direct_km"), in_dt_s + out_dt_s)
    ).select("mmsi", *REPORT_ORDER, "in_km", "out_km")


def find_reporting_gaps(
    positions: DataFrame, min_gap_s: int = HOUR_S, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Find legs that last longer than ``min_gap_s``, and flag whether they count towards the total distance.

    Such a leg cannot fit within a period of that length, so only each period's first and last points are shuffled.
    """
    point = F.struct("epoch_s", "packed")
    periods = (
        positions.withColumn("packed", pack_position())
        .groupBy("mmsi", period_start("epoch_s", min_gap_s))
        .agg(F.min(point).alias("opening"), F.max(point).alias("closing"))
        .selectExpr(
            "mmsi",
            "opening.epoch_s AS first_s",
            "opening.packed AS first_packed",
            "closing.epoch_s AS last_s",
            "closing.packed AS last_packed",
        )
    )
    gaps = pair_periods(periods).filter(
        F.col("epoch_s") - F.col("prev_epoch_s") > min_gap_s
    )
    return measure_legs(gaps, max_speed_kmh).selectExpr(
        "mmsi",
        "prev_epoch_s AS start_s",
        "epoch_s AS end_s",
        "dt_s AS gap_s",
        "raw_km",
        "status = 'ok' AS counted",
    )


def _find_conflict_candidates(positions: DataFrame) -> DataFrame:
    """Return ``mmsi``, ``epoch_s`` and ``packed`` for all reports in seconds that may have multiple positions.

    Aggregating by second would need an entry for nearly every report, so this sorts instead, scaling the partition
    count with the input. To spread out a skewed second, its reports in each split are assigned to numbered, fixed-size
    buckets and shuffled by bucket number. If no split fills its first bucket, the first buckets contain all reports
    for that second, which is filtered out if their positions are identical.
    """
    num_partitions = max(
        get_shuffle_partitions(positions.sparkSession),
        _TASKS_PER_SPLIT * positions.rdd.getNumPartitions(),
    )
    split_keys = ["epoch_s", "mmsi", "split"]
    bucket_keys = ["epoch_s", "mmsi", "lot"]
    split_window = Window.partitionBy(*split_keys).orderBy("packed")
    bucket_window = Window.partitionBy(*bucket_keys)
    may_span_buckets = F.max("nth").over(bucket_window) >= _REPORTS_PER_BUCKET
    has_conflict = F.min("packed").over(bucket_window) < F.max("packed").over(
        bucket_window
    )
    return (
        positions.select(
            "mmsi",
            "epoch_s",
            pack_position().alias("packed"),
            F.spark_partition_id().alias("split"),
        )
        .repartition(num_partitions, *split_keys)
        .withColumn("nth", F.row_number().over(split_window))
        .withColumn("lot", F.ceil(F.col("nth") / _REPORTS_PER_BUCKET))
        .repartition(num_partitions, *bucket_keys)
        .withColumn("suspect", may_span_buckets | has_conflict)
        .filter("suspect")
        .select("mmsi", "epoch_s", "packed")
    )
