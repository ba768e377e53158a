"""Check that streaming jobs restarted after a mid-batch failure produce the same tables as uninterrupted runs."""

import os
import time

import pytest

from tests.building import MARCH_30, make_sparse_image, stopping_before, write_csv
from tests.comparing import assert_same_rows, run_reference_query
from wakelens.kernels import png
from wakelens.sources.ais_csv import FeedWatch
from wakelens.sources.dataset import read_table, table_location
from wakelens.sources.folders import FolderWatch
from wakelens.sources.replay import replay_as_stream, replay_in_order
from wakelens.streaming.feed import HourlyTraffic, LateReportsJob, PositionFeed
from wakelens.streaming.images import ImageBinarisationJob, KeypointMonitorJob
from wakelens.streaming.tracks import (
    LatestPositions,
    OverspeedAlerts,
    ReportingSessions,
    VesselTotals,
)


def arrivals(spark, tmp_path):
    watcher = FeedWatch(spark, str(tmp_path / "feed"), str(tmp_path / "watch"))
    watcher.poll()
    return watcher.stream()


@pytest.fixture(scope="module")
def deliveries(spark, odd_dir):
    return replay_in_order(
        read_table(spark, odd_dir, "ais_reports"), "file_day", batches=2
    )


@pytest.mark.parametrize(
    ("job_type", "last_table", "statement"),
    [
        (VesselTotals, "totals", "stream_vessel_totals"),
        (OverspeedAlerts, "alerts", "stream_overspeed_alerts"),
        (LatestPositions, "groups", "stream_latest_positions"),
        (ReportingSessions, "pieces", "stream_reporting_sessions"),
        (HourlyTraffic, "slides", "stream_hourly_traffic"),
        (LateReportsJob, "counts", "stream_late_reports"),
    ],
)
def test_restart_counts_each_row_exactly_once(
    spark, odd_dir, deliveries, tmp_path, job_type, last_table, statement
):
    job = job_type(spark, str(tmp_path))
    with stopping_before(getattr(job, last_table), writes=1):
        job.catch_up(deliveries)
    result_df = job_type(spark, str(tmp_path)).catch_up(deliveries)
    assert_same_rows(result_df, run_reference_query(statement, odd_dir))
    if job_type is LateReportsJob:
        assert job.late.read().count() == result_df.groupBy().sum("late").first()[0] > 0


def test_multi_file_table_is_replayed_in_place(spark, odd_dir, tmp_path):
    location = str(tmp_path / "reports")
    reports_df = read_table(spark, odd_dir, "ais_reports")
    reports_df.write.partitionBy("file_day").parquet(location)
    job = LatestPositions(spark, str(tmp_path / "job"))
    query = job.start(
        replay_as_stream(spark.read.parquet(location), location, batches=2),
        availableNow=True,
    )
    query.awaitTermination()
    assert [
        location in progress.sources[0].description for progress in query.recentProgress
    ] == [True, True]
    assert_same_rows(
        job.result(), run_reference_query("stream_latest_positions", odd_dir)
    )


def test_late_report_retracts_alerts_for_split_legs(spark, tmp_path):
    def refresh_alerts():
        alerts_df = OverspeedAlerts(spark, str(tmp_path / "job")).catch_up(
            arrivals(spark, tmp_path)
        )
        return sorted(
            (alert.start_s - MARCH_30, alert.end_s - MARCH_30)
            for alert in alerts_df.collect()
        )

    write_csv(
        tmp_path / "feed" / "1.csv",
        ("1", 0, 0, 0),
        ("1", 60, 0, 1),
        ("1", 36000, 0, 40),
    )
    assert refresh_alerts() == [(0, 60), (60, 36000)]
    write_csv(tmp_path / "feed" / "2.csv", ("1", 30, 0, 0), ("1", 18000, 0, 2))
    assert refresh_alerts() == [(30, 60), (18000, 36000)]


def test_position_ingest_processes_each_file_once(spark, tmp_path):
    for n_files in (1, 2):
        write_csv(
            tmp_path / "feed" / f"{n_files}.csv", ("1", n_files, 0, 0), ("2", 0, 91, 0)
        )
        daily_df = PositionFeed(spark, str(tmp_path / "job")).catch_up(
            arrivals(spark, tmp_path)
        )
        assert_same_rows(
            daily_df.drop("report_day"),
            [(n_files, 1, n_files, MARCH_30 + 1, MARCH_30 + n_files)],
        )


def test_old_hidden_and_headerless_files_are_each_ingested_once(spark, tmp_path):
    def run_ingest():
        job = PositionFeed(spark, str(tmp_path / "job"))
        job.catch_up(arrivals(spark, tmp_path))
        return sorted(row.file_name for row in job.positions().collect())

    feed_dir = tmp_path / "feed"
    write_csv(feed_dir / "new.csv", ("1", 0, 0, 0))
    assert run_ingest() == ["new.csv"]
    os.utime(
        write_csv(feed_dir / "old.csv", ("1", 1, 0, 0)), (0, time.time() - 31 * 86400)
    )
    write_csv(feed_dir / "_hidden.csv", ("1", 2, 0, 0))
    (feed_dir / "blank.csv").write_text("\n30/03/2024 00:00:03,Class A,1,0,0\n")
    assert (
        run_ingest()
        == run_ingest()
        == ["_hidden.csv", "blank.csv", "new.csv", "old.csv"]
    )


def test_keypoint_monitor_resumes_after_failure(spark, odd_dir, tmp_path):
    stream_df = replay_as_stream(
        read_table(spark, odd_dir, "specimen_files"),
        table_location(odd_dir, "specimen_files"),
    )
    job = KeypointMonitorJob(spark, str(tmp_path / "stopped"))
    with stopping_before(job.counts, writes=1):
        job.catch_up(stream_df)
    resumed_df, expected_df = (
        KeypointMonitorJob(spark, str(tmp_path / name)).catch_up(stream_df)
        for name in ("stopped", "whole")
    )
    assert_same_rows(resumed_df, expected_df)


def test_folder_watcher_handles_special_file_names_and_skips_processed_files(
    spark, tmp_path
):
    def write_and_process(name: str, content: bytes, settle_s: float = 0):
        (tmp_path / "in" / name).write_bytes(content)
        watcher = FolderWatch(
            spark, str(tmp_path / "in"), str(tmp_path / "arrivals"), settle_s
        )
        watcher.poll()
        job = ImageBinarisationJob(spark, str(tmp_path / "job"), str(tmp_path))
        return job.catch_up(watcher.stream()).select("file_name", "error")

    (tmp_path / "in").mkdir()
    name = "_first 1+1%.png"
    content = png.encode(make_sparse_image({(1, 1): 9}))
    assert write_and_process(name, content[:20], settle_s=600).isEmpty()
    write_and_process(name, content)
    original_mtime_ns = (tmp_path / "black_and_white" / name).stat().st_mtime_ns
    assert_same_rows(
        write_and_process(".empty", b""), [(name, None), (".empty", "file is empty")]
    )
    assert (tmp_path / "black_and_white" / name).stat().st_mtime_ns == original_mtime_ns
