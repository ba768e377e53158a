"""Per-vessel streaming jobs. All jobs consume a stream of raw reports and accept arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakelens.functions.times import HOUR_S, period_start
from wakelens.operators.joins import null_safe_join
from wakelens.operators.legs import (
    MAX_SPEED_KMH,
    PREVIOUS_POINT,
    REPORT_ORDER,
    measure_legs,
    pair_periods,
)
from wakelens.operators.positions import VESSEL_KEYS, valid_positions
from wakelens.plans.track_store import HOUR_KEYS, DistanceStore, JumpStore
from wakelens.scratch import materialise
from wakelens.sources.stored import UpdateId
from wakelens.streaming.job import AggregateStreamJob, TableStreamJob


class VesselTotals(TableStreamJob):
    """Sums each vessel's plausible distance. A late report replaces the leg it splits, so a total can decrease."""

    def __init__(
        self, spark: SparkSession, location: str, max_speed_kmh: float = MAX_SPEED_KMH
    ):
        super().__init__(spark, location)
        self.tracks = DistanceStore(spark, self.folder.uri("tracks"), max_speed_kmh)
        self.totals = self.tracks.totals

    def apply(self, batch_df: DataFrame, update_id: UpdateId) -> None:
        self.tracks.absorb(valid_positions(batch_df), update_id)

    def result(self) -> DataFrame:
        return self.totals.read().drop("new_reports")


class OverspeedAlerts(TableStreamJob):
    """Maintains one active alert per leg exceeding ``max_speed_kmh``, retracting it if a late report splits the leg.

    Alerts are keyed by vessel, the hour in which the leg ends, and whether the leg enters or lies within that hour.
    Each batch re-evaluates the legs within the affected hours and the legs that enter or leave them.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_speed_kmh: float = MAX_SPEED_KMH
    ):
        super().__init__(spark, location)
        leg_schema = "start_s bigint, end_s bigint, raw_km double, speed_kmh double"
        schema = f"mmsi string, hour_s bigint, entering boolean, {leg_schema}"
        self.tracks = JumpStore(spark, self.folder.uri("tracks"), max_speed_kmh)
        self.alerts = self.hourly_table("alerts", schema, [*HOUR_KEYS, "entering"])

    def apply(self, batch_df: DataFrame, update_id: UpdateId) -> None:
        self.tracks.absorb(valid_positions(batch_df), update_id)
        updated_hours = self.tracks.hours.last_written().select(
            *HOUR_KEYS, F.lit(True).alias("touched")
        )
        prev_hour_updated = F.lag("touched").over(
            Window.partitionBy("mmsi").orderBy("first_s")
        )
        leg_cols = [*HOUR_KEYS, *REPORT_ORDER, *PREVIOUS_POINT]
        cross_hour_legs = materialise(
            pair_periods(
                null_safe_join(
                    self.tracks.touched_tracks().filter("after"),
                    updated_hours,
                    HOUR_KEYS,
                    "left",
                )
            )
            .withColumn("entering", F.col("touched") | prev_hour_updated)
            .filter("entering")
            .select(*leg_cols, "entering")
        )
        intra_hour_legs = self.tracks.touched_jumps.select(
            *leg_cols, F.lit(False).alias("entering")
        )
        alerts = (
            measure_legs(
                intra_hour_legs.unionByName(cross_hour_legs), self.tracks.max_speed_kmh
            )
            .filter("status = 'overspeed'")
            .withColumnsRenamed({"prev_epoch_s": "start_s", "epoch_s": "end_s"})
        )
        affected_keys = cross_hour_legs.select(*self.alerts.keys).union(
            updated_hours.select(*HOUR_KEYS, F.lit(False))
        )
        self.alerts.upsert(alerts, update_id, replaced=affected_keys)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("hour_s", "entering")


class LatestPositions(AggregateStreamJob):
    """Tracks each vessel's last known position and first report time. The state is one row per vessel."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.groups = self.table(
            "latest",
            "mmsi string, epoch_s bigint, lat float, lon float, first_s bigint",
            VESSEL_KEYS,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            valid_positions(stream_df)
            .groupBy("mmsi")
            .agg(
                F.max(F.struct(*REPORT_ORDER)).alias("latest"),
                F.min("epoch_s").alias("first_s"),
            )
            .select("mmsi", "latest.*", "first_s")
        )


class ReportingSessions(TableStreamJob):
    """Groups each vessel's reports into sessions with no gap longer than ``max_gap_s``.

    Spark's session windows would need a watermark, which drops late reports, and would shuffle all reports for an
    MMSI to one task. Instead, reports are pre-aggregated into tumbling windows of ``max_gap_s``, which cannot contain
    a session gap. Each batch appends its partial sessions without reading existing data, and they are merged on read.
    """

    def __init__(self, spark: SparkSession, location: str, max_gap_s: int = 1800):
        super().__init__(spark, location)
        self.max_gap_s = max_gap_s
        schema = (
            "mmsi string, hour_s bigint, start_s bigint, end_s bigint, reports bigint"
        )
        self.pieces = self.hourly_table("pieces", schema)

    def apply(self, batch_df: DataFrame, update_id: UpdateId) -> None:
        reports = valid_positions(batch_df).selectExpr(
            "mmsi", "epoch_s AS start_s", "epoch_s AS end_s", "1 AS reports"
        )
        partial_sessions = _merge_sessions(
            reports, period_start("start_s", self.max_gap_s)
        )
        self.pieces.append(
            partial_sessions.withColumn("hour_s", period_start("start_s", HOUR_S)),
            update_id,
        )

    def result(self) -> DataFrame:
        vessel_window = Window.partitionBy("mmsi").orderBy("start_s")
        with_session_ids = (
            _merge_sessions(self.pieces.read(), period_start("start_s", self.max_gap_s))
            .withColumn(
                "opens",
                F.col("start_s") - F.lag("end_s").over(vessel_window) > self.max_gap_s,
            )
            .withColumn("session", F.count_if("opens").over(vessel_window))
        )
        return _merge_sessions(with_session_ids, F.col("session"))


def _merge_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    agg_exprs = (
        F.min("start_s").alias("start_s"),
        F.max("end_s").alias("end_s"),
        F.sum("reports").alias("reports"),
    )
    return (
        sessions.groupBy("mmsi", group_key.alias("group")).agg(*agg_exprs).drop("group")
    )
