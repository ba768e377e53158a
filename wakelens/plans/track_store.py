"""Incremental track storage that accepts arbitrarily late reports, at a cost independent of history size."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakelens.functions.times import date_literal, utc_day
from wakelens.operators.distances import vessel_totals_from_hours
from wakelens.operators.joins import null_safe_join
from wakelens.operators.legs import (
    MAX_SPEED_KMH,
    split_hours_and_jumps,
    summarise_hours,
)
from wakelens.operators.positions import (
    VESSEL_KEYS,
    aggregate_per_second,
    valid_positions,
)
from wakelens.scratch import materialise
from wakelens.sources.dataset import collect_distinct_days, split_by_day
from wakelens.sources.stored import HourlyTable, VersionedTable, UpdateId

HOUR_KEYS = ["mmsi", "hour_s"]

_SECONDS_SCHEMA = "mmsi string, hour_s bigint, epoch_s bigint, first_packed bigint, last_packed bigint, reports bigint"
_HOURS_SCHEMA = (
    "mmsi string, hour_s bigint, first_s bigint, first_packed bigint, last_s bigint, last_packed bigint,"
    " reports bigint, inner_km double"
)
_CALENDARS_SCHEMA = f"mmsi string, days array<date>, near_days array<date>, latest struct<{_HOURS_SCHEMA}>, lead_in struct<{_HOURS_SCHEMA}>"
_TOTALS_SCHEMA = (
    "mmsi string, reports bigint, last_s bigint, total_km double, new_reports bigint"
)
_VERSIONS_PER_VESSEL = 8


class TrackStore:
    """Stores each vessel's per-second reports (``seconds``), hourly summaries (``hours``) and active days (``calendars``).

    An update recomputes only the hours that contain new reports. The calendars identify the days containing the
    preceding and following hours, so no other days are read. History is stored in Parquet rather than executor
    memory, so it needs no TTL.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_speed_kmh: float = MAX_SPEED_KMH
    ):
        self.max_speed_kmh = max_speed_kmh
        self.seconds = HourlyTable(
            spark, f"{location}/seconds", _SECONDS_SCHEMA, compact_after=256
        )
        self.hours = HourlyTable(
            spark, f"{location}/hours", _HOURS_SCHEMA, HOUR_KEYS, compact_after=32
        )
        self.calendars = _open_vessel_table(
            spark, f"{location}/calendars", _CALENDARS_SCHEMA
        )

    def absorb(self, positions: DataFrame, update_id: UpdateId) -> None:
        """Ingest valid positions, idempotently per ``update_id``. The ``touched_*`` methods return the affected rows."""
        self.seconds.append(aggregate_per_second(positions), update_id)
        self.hours.upsert(self._touched_hours(), update_id)
        self.calendars.upsert(self._touched_calendars(), update_id)

    def touched_seconds(self) -> DataFrame:
        """Return existing and new per-second rows for the affected hours, merged as in ``aggregate_per_second``."""
        # Pairing consecutive seconds reuses this sort, whereas an aggregation would also hold every row in memory.
        hour_window = Window.partitionBy(*HOUR_KEYS).orderBy("epoch_s")
        same_second_window = hour_window.rangeBetween(0, 0)
        merged_columns = {
            "first_packed": F.min("first_packed").over(same_second_window),
            "last_packed": F.max("last_packed").over(same_second_window),
            "reports": F.sum("reports").over(same_second_window),
            "opens_second": ~F.lag("epoch_s")
            .over(hour_window)
            .eqNullSafe(F.col("epoch_s")),
        }
        return (
            self.seconds.last_written()
            .unionByName(self.seconds.before_last_append(HOUR_KEYS))
            .withColumns(merged_columns)
            .filter("opens_second")
            .drop("opens_second")
        )

    def touched_tracks(self) -> DataFrame:
        """Return affected and adjacent hourly summaries, flagged as current ``before`` or ``after`` the update.

        Both snapshots contain each vessel's affected days and the nearest hours on either side. Any gaps are the
        same in both, so measurements across a gap cancel out in the delta.
        """
        calendars = self.calendars.last_written()
        near_days = calendars.select("mmsi", F.explode("near_days").alias("day"))
        hours = self.hours.around_last_upsert(
            collect_distinct_days(near_days, "day")
        ).withColumn("day", utc_day("hour_s"))
        lead_in_hours = calendars.filter("lead_in IS NOT NULL").selectExpr(
            "lead_in.*", "true AS before", "true AS after"
        )
        return (
            null_safe_join(hours, near_days, ["mmsi", "day"], "semi")
            .drop("day")
            .unionByName(lead_in_hours)
        )

    def _touched_hours(self) -> DataFrame:
        return summarise_hours(self.touched_seconds(), self.max_speed_kmh)

    def _touched_calendars(self) -> DataFrame:
        """Build the updated calendars. Storing the ``latest`` hour avoids reading old days after a reporting gap."""
        updates = self.hours.last_written().groupBy("mmsi")
        updates = updates.agg(
            F.collect_set(utc_day("hour_s")).alias("touched"),
            F.max(F.struct("*")).alias("newest"),
        )
        existing = self.calendars.read().selectExpr(
            "mmsi", "days AS old_days", "latest AS old_latest"
        )
        is_near = (
            "array_contains(touched, day) OR array_contains(touched, get(days, place - 1))"
            " OR array_contains(touched, get(days, place + 1)) AND day != element_at(old_days, -1)"
        )
        return (
            null_safe_join(updates, existing, VESSEL_KEYS, "left")
            .withColumn(
                "days",
                F.expr("sort_array(array_union(touched, coalesce(old_days, touched)))"),
            )
            .withColumn("near_days", F.expr(f"filter(days, (day, place) -> {is_near})"))
            .withColumn(
                "lead_in",
                F.expr(
                    "if(array_contains(near_days, element_at(old_days, -1)), NULL, old_latest)"
                ),
            )
            .withColumn(
                "latest",
                F.expr("if(old_latest.hour_s > newest.hour_s, old_latest, newest)"),
            )
        )


class JumpStore(TrackStore):
    """Track store that also finds candidate overspeed legs within the affected hours, in the same pass.

    ``absorb`` exposes them as ``touched_jumps``, including when it replays the last update.
    """

    touched_jumps: DataFrame

    def _touched_hours(self) -> DataFrame:
        hours_and_jumps = materialise(
            summarise_hours(
                self.touched_seconds(), self.max_speed_kmh, jumps_apart=True
            )
        )
        hours, self.touched_jumps = split_hours_and_jumps(hours_and_jumps)
        return hours


class DistanceStore(TrackStore):
    """Track store that maintains per-vessel ``totals`` incrementally by adding each update's delta."""

    def __init__(
        self, spark: SparkSession, location: str, max_speed_kmh: float = MAX_SPEED_KMH
    ):
        super().__init__(spark, location, max_speed_kmh)
        self.totals = _open_vessel_table(spark, f"{location}/totals", _TOTALS_SCHEMA)

    def absorb(self, positions: DataFrame, update_id: UpdateId) -> None:
        super().absorb(positions, update_id)
        signs = F.explode(
            F.expr("array_compact(array(if(before, -1, NULL), if(after, 1, NULL)))")
        )
        signed_hours = self.touched_tracks().withColumn("sign", signs)
        deltas = vessel_totals_from_hours(
            signed_hours, self.max_speed_kmh, keys=("mmsi", "sign")
        ).withColumns(
            {
                "new_reports": F.expr("sign * reports"),
                "total_km": F.expr("sign * total_km"),
            }
        )
        merged = (
            deltas.drop("reports")
            .unionByName(
                self.totals.read().drop("new_reports"), allowMissingColumns=True
            )
            .groupBy("mmsi")
            .agg(
                F.sum(F.coalesce("new_reports", "reports")).alias("reports"),
                F.max("last_s").alias("last_s"),
                F.sum("total_km").alias("total_km"),
                F.sum("new_reports").alias("new_reports"),
            )
        )
        self.totals.upsert(merged.filter("new_reports > 0"), update_id)

    def touched_totals(self) -> DataFrame:
        return self.totals.last_written().drop("new_reports")


class DailyDistanceTotals:
    """A table of distance per vessel, updated incrementally from daily deliveries."""

    def __init__(
        self, spark: SparkSession, location: str, max_speed_kmh: float = MAX_SPEED_KMH
    ):
        schema = (
            "file_day date, mmsi string, action string, reports bigint, total_km double"
        )
        self.tracks = DistanceStore(spark, f"{location}/tracks", max_speed_kmh)
        self.totals = VersionedTable(
            spark, f"{location}/totals", schema, keys=VESSEL_KEYS
        )

    def apply(self, reports: DataFrame) -> None:
        """Apply each unprocessed ``file_day`` in ``reports``, in date order."""
        # Every day is pending in a new table, so skip the scan for pending days.
        if self.totals.has_updates():
            pending_days = [
                day
                for day in collect_distinct_days(reports, "file_day")
                if not self.totals.has(_make_delivery_update(day))
            ]
            if not pending_days:
                return
            reports = reports.filter(
                F.col("file_day").isin([date_literal(day) for day in pending_days])
            )
        positions = valid_positions(reports)
        deliveries = split_by_day(
            positions.select("mmsi", "epoch_s", "lat", "lon", "file_day"), "file_day"
        )
        update_ids = {day: _make_delivery_update(day) for day in deliveries}
        # Finish any delivery that an interrupted run partially applied before starting another.
        for day in sorted(
            deliveries, key=lambda day: not self.tracks.seconds.has(update_ids[day])
        ):
            self.tracks.absorb(deliveries[day], update_ids[day])
            audit_columns = {
                "file_day": date_literal(day),
                "action": F.expr("if(reports = new_reports, 'insert', 'update')"),
            }
            self.totals.upsert(
                self.tracks.totals.last_written().withColumns(audit_columns),
                update_ids[day],
            )


def _open_vessel_table(
    spark: SparkSession, location: str, schema: str
) -> VersionedTable:
    return VersionedTable(
        spark,
        location,
        schema,
        VESSEL_KEYS,
        compact_after=_VERSIONS_PER_VESSEL,
        unique_keys=True,
    )


def _make_delivery_update(day: datetime.date) -> UpdateId:
    return UpdateId(f"delivery {day}")
