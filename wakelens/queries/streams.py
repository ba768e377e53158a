"""Queries that replay a table through a streaming job and return the job's final persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakelens.queries.image_folders import READABLE
from wakelens.queries.inputs import restore_csv_feed
from wakelens.scratch import new_scratch_path
from wakelens.sources.ais_csv import FeedWatch
from wakelens.sources.dataset import read_table, table_location
from wakelens.sources.replay import files_per_batch, replay_as_stream, replay_in_order
from wakelens.streaming.feed import HourlyTraffic, LateReportsJob, PositionFeed
from wakelens.streaming.images import ImageBinarisationJob, KeypointMonitorJob
from wakelens.streaming.tracks import (
    LatestPositions,
    OverspeedAlerts,
    ReportingSessions,
    VesselTotals,
)

BATCHES = 3

_LABEL_COLUMNS = ("nav_status", "ship_type")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid reports from incoming CSV files to a position table and return a daily summary."""
    feed_dir = restore_csv_feed(spark, data_dir)
    job = PositionFeed(spark, new_scratch_path(spark, "position-feed"))
    watcher = FeedWatch(
        spark,
        feed_dir,
        job.folder.uri("watch"),
        files_per_batch=files_per_batch(spark, feed_dir, BATCHES),
    )
    watcher.poll()
    return job.catch_up(watcher.stream())


def stream_vessel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each vessel's total plausible distance as reports arrive out of order."""
    return VesselTotals(spark, new_scratch_path(spark, "vessel-totals")).catch_up(
        _replay_table(spark, data_dir)
    )


def stream_overspeed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for implausible position jumps that remain active after all late reports are processed."""
    return OverspeedAlerts(spark, new_scratch_path(spark, "alerts")).catch_up(
        _replay_table(spark, data_dir)
    )


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's last known position."""
    return LatestPositions(spark, new_scratch_path(spark, "latest")).catch_up(
        _replay_table(spark, data_dir)
    )


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reports and active vessels in one-hour windows that slide every 15 minutes."""
    return HourlyTraffic(spark, new_scratch_path(spark, "traffic")).catch_up(
        _replay_table(spark, data_dir)
    )


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vessel's reports into sessions of continuous reception."""
    return ReportingSessions(spark, new_scratch_path(spark, "sessions")).catch_up(
        _replay_table(spark, data_dir)
    )


def stream_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of reports within the two-hour allowed lateness and of those diverted as too late."""
    reports = read_table(spark, data_dir, "ais_reports").drop(*_LABEL_COLUMNS)
    return LateReportsJob(spark, new_scratch_path(spark, "late")).catch_up(
        replay_in_order(reports, "file_day")
    )


def stream_black_and_white(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a binarised copy of each incoming image and return the stored manifest."""
    job = ImageBinarisationJob(
        spark, new_scratch_path(spark, "copies"), new_scratch_path(spark, "filters")
    )
    manifest = job.catch_up(_replay_table(spark, data_dir, "image_files"))
    return manifest.selectExpr("file_name", READABLE, "out_path", "threshold", "digest")


def stream_keypoint_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of unreadable files, blank frames and keypoints for an inspection camera."""
    files = _replay_table(spark, data_dir, "specimen_files")
    return KeypointMonitorJob(spark, new_scratch_path(spark, "monitor")).catch_up(files)


def _replay_table(
    spark: SparkSession, data_dir: str, table: str = "ais_reports"
) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table).drop(*_LABEL_COLUMNS),
        table_location(data_dir, table),
        BATCHES,
    )
