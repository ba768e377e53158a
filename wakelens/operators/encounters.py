"""Find pairs of vessels that were close to each other at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelens.functions.geodesy import SHORT_RANGE_KM, with_short_km
from wakelens.functions.times import MINUTE_S, period_start
from wakelens.operators.legs import REPORT_ORDER
from wakelens.operators.proximity import BLOCK_SIZE, find_nearby_pairs


def find_close_encounters(
    positions: DataFrame, radius_km: float = 0.5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one row per pair of vessels with non-null MMSIs that were within ``radius_km`` in the same minute.

    A vessel's first report in each minute is used as its position for that minute.
    """
    if not 0 < radius_km <= SHORT_RANGE_KM:
        raise ValueError(f"radius_km must be above 0 and at most {SHORT_RANGE_KM}")
    points = (
        positions.filter("mmsi IS NOT NULL")
        .groupBy("mmsi", period_start("epoch_s", MINUTE_S).alias("minute_s"))
        .agg(F.min(F.struct(*REPORT_ORDER)).alias("first"))
        .select("mmsi", "minute_s", "first.lat", "first.lon")
    )
    # Chord distance never exceeds geodesic distance, so the join misses no pairs; the margin covers rounding error.
    candidate_pairs = find_nearby_pairs(
        points, points, ["minute_s"], "mmsi", radius_km * (1 + 1e-6), block_size
    )
    return (
        with_short_km(candidate_pairs, "km", "lat_a", "lon_a", "lat_b", "lon_b")
        .filter(F.col("km") <= radius_km)
        .groupBy("mmsi_a", "mmsi_b")
        .agg(
            F.count("*").alias("minutes"),
            F.min("minute_s").alias("first_s"),
            F.max("minute_s").alias("last_s"),
            F.min("km").alias("min_km"),
        )
    )
