"""Validate raw position reports and aggregate them to at most one row per vessel and second."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelens.functions.columns import with_pushdown_barrier
from wakelens.functions.packing import pack_position, unpack_position
from wakelens.functions.times import HOUR_S, period_start, parse_report_time

VESSEL_KEYS = ("mmsi",)


def parse_times(reports: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``ts_text`` into ``epoch_s`` (UTC). An invalid timestamp yields null, or fails the job if ``strict``."""
    epoch_s = parse_report_time("ts_text")
    if strict:
        epoch_s = F.coalesce(
            epoch_s,
            F.raise_error(F.format_string("unusable report time: %s", "ts_text")),
        )
    return reports.withColumn("epoch_s", with_pushdown_barrier(epoch_s))


def is_valid_latitude() -> Column:
    """Check that ``lat`` is in [-90, 90]. Rejects 91 (sent for "unknown") and NaN, which sorts above every number."""
    return F.expr("lat IS NOT NULL AND lat >= -90F AND lat <= 90F")


def is_valid_longitude() -> Column:
    """Check that ``lon`` is in [-180, 180]. Rejects 181 (sent for "unknown")."""
    return F.expr("lon IS NOT NULL AND lon >= -180F AND lon <= 180F")


def valid_positions(reports: DataFrame, strict: bool = False) -> DataFrame:
    """Keep reports with a valid timestamp and coordinates, adding ``epoch_s``. Duplicates are retained."""
    return parse_times(
        reports.filter(is_valid_latitude() & is_valid_longitude()), strict
    ).filter("epoch_s IS NOT NULL")


def with_rejection_reason(reports: DataFrame) -> DataFrame:
    """Add ``epoch_s`` and ``reason``: the first validation rule that a report fails, or null if it is valid."""
    reason = (
        F.when(F.isnull("epoch_s"), "bad_time")
        .when(~is_valid_latitude(), "bad_lat")
        .when(~is_valid_longitude(), "bad_lon")
    )
    return parse_times(reports).withColumn("reason", reason)


def aggregate_per_second(
    positions: DataFrame, keys: Sequence[str] = VESSEL_KEYS
) -> DataFrame:
    """Aggregate each track to one row per reported second: ``first_packed``, ``last_packed`` and ``reports``.

    Legs within a second add no distance, so only the minimum and maximum position of each second are needed.
    Partial aggregation runs before the shuffle, and regardless of skew (a shared identifier, duplicates, a stuck
    clock) the output has at most 3600 rows per track and ``hour_s``. All downstream track operators rely on that bound.
    """
    return (
        positions.select(*keys, "epoch_s", pack_position().alias("packed"))
        .groupBy(*keys, "epoch_s")
        .agg(
            F.min("packed").alias("first_packed"),
            F.max("packed").alias("last_packed"),
            F.count("*").alias("reports"),
        )
        .withColumn("hour_s", period_start("epoch_s", HOUR_S))
    )


def deduplicate_fixes(positions: DataFrame) -> DataFrame:
    """Keep one fix per vessel and reported second, choosing the lowest lat, then the lowest lon."""
    per_second = aggregate_per_second(positions).withColumns(
        unpack_position("first_packed")
    )
    return per_second.select("mmsi", "hour_s", "epoch_s", "lat", "lon")


def most_frequent_per_vessel(
    positions: DataFrame, field: str, keep_undeclared: bool = False
) -> DataFrame:
    """Return each vessel's most frequent non-null value of ``field``, breaking ties by the smallest value.

    A vessel with only nulls gets null if ``keep_undeclared`` is set, and is omitted otherwise.
    """
    counts = (
        (positions if keep_undeclared else positions.dropna(subset=field))
        .groupBy("mmsi", field)
        .count()
    )
    return counts.groupBy("mmsi").agg(
        F.min_by(field, F.struct(F.isnull(field), -F.col("count"), field)).alias(field)
    )
