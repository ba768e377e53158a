"""Test the CSV and incremental load jobs on real files, including reruns and failure recovery."""

import datetime
import gzip
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    CSV_HEADER,
    MARCH_30,
    create_dataframe,
    positions,
    stopping_before,
    format_report_time,
    make_random_track,
    write_csv,
)
from tests.building import KM_PER_EQUATOR_DEGREE as DEGREE
from tests.comparing import assert_same_rows
from tests.measuring import counting
from wakelens.operators.distances import vessel_totals
from wakelens.operators.legs import timed_legs
from wakelens.operators.positions import valid_positions
from wakelens.plans.ingest import PositionWarehouse
from wakelens.plans.routes import upsert_file_winners
from wakelens.plans.track_store import DailyDistanceTotals, DistanceStore
from wakelens.sources.ais_csv import read_reports
from wakelens.sources.archive import restore_csv_files
from wakelens.sources.stored import VersionedTable, UpdateId
from wakelens.streaming.feed import HourlyTraffic
from wakelens.streaming.tracks import OverspeedAlerts, ReportingSessions, VesselTotals


def test_csv_columns_map_by_position_and_only_first_line_is_header(spark, tmp_path):
    name = "day 1+2%.csv"
    lines = [
        CSV_HEADER,
        "t,Class A,007,90.000001, 1e1 ,more,fields,follow",
        "",
        CSV_HEADER,
    ]
    lines += ['t,"a,""b""",,"5,5",0x1p3', "t"]
    (tmp_path / name).write_text("\r\n".join(lines))
    expected = [
        (name, "t", "Class A", "007", 90, 10),
        (name, "# when", "kind", "id", None, None),
        (name, "t", 'a,"b"', None, None, None),
        (name, "t", None, None, None, None),
    ]
    assert_same_rows(read_reports(spark, str(tmp_path)), expected)


def test_special_file_names_and_blank_first_lines_do_not_drop_reports(spark, tmp_path):
    body = "t,Class A,1,1f\t,2.\t\nu,Class A,1,-.5e1,1d\n"
    files = {
        "_x 1+%41.csv": f"{CSV_HEADER}\n{body}",
        "blank.csv": f" \r\n\n{body}",
        ".both.csv.gz": f"\n{body}",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / ".next.csv.Xy12zQ").write_text("an unfinished transfer\nis no delivery")
    reports = [("t", "Class A", "1", None, 2), ("u", "Class A", "1", -5, None)]
    assert_same_rows(
        read_reports(spark, str(tmp_path)),
        [(name, *report) for name in files for report in reports],
    )
    assert read_reports(spark, str(tmp_path / "*.csv")).count() == 4


def test_large_file_is_restored_in_parts_under_one_name(spark):
    rows = [
        (name, n, f"line {n}") for name in ("_a.csv", "b/c:d") for n in range(1, 11)
    ]
    lines_df = create_dataframe(
        spark, "file_name string, line_no bigint, line_text string", rows
    )
    folder = restore_csv_files(lines_df, lines_per_part=3)
    expected = [(name, text) for name, n, text in rows if n > 1]
    assert_same_rows(
        read_reports(spark, folder).select("file_name", "ts_text"), expected
    )


def test_rerun_updates_or_deletes_longest_routes_only_for_its_input_files(
    spark, tmp_path
):
    feed_dir = tmp_path / "feed"
    table_path = str(tmp_path / "winners")
    for name in "abc":
        write_csv(
            feed_dir / f"{name}.csv", ("1", 0, 0, 0), ("1", 7200, 0, 1), ("2", 0, 5, 5)
        )
    upsert_file_winners(spark, str(feed_dir), table_path)
    rerun_paths = [
        write_csv(feed_dir / "a.csv", ("3", 0, 0, 0)),
        write_csv(feed_dir / "b.csv"),
    ]
    assert_same_rows(
        upsert_file_winners(spark, rerun_paths, table_path),
        [("a.csv", "3", 0, 1), ("c.csv", "1", DEGREE, 2)],
    )


def test_reloading_file_replaces_its_rows_across_all_days(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    warehouse = PositionWarehouse(spark, str(tmp_path / "warehouse"))
    write_csv(feed_dir / "first.csv", ("1", 0, 0, 0), ("1", 1, 91, 0))
    second_path = write_csv(
        feed_dir / "second.csv",
        ("2", 86400, 0, 0),
        ("late", 5, 0, 0),
        ("2", 86401, 0, 181),
    )
    warehouse.load(str(feed_dir))
    initial_summary = warehouse.summary().toArrow()
    warehouse.load(second_path)
    assert_same_rows(warehouse.summary(), initial_summary)

    warehouse.load(write_csv(feed_dir / "second.csv", ("2", 86400, 1, 1)))
    stored_df = warehouse.positions().selectExpr(
        "file_name", "mmsi", "lat", "day(report_day)"
    )
    assert_same_rows(stored_df, [("first.csv", "1", 0, 30), ("second.csv", "2", 1, 31)])
    assert_same_rows(
        warehouse.quarantine().select("file_name", "reason", "lat"),
        [("first.csv", "bad_lat", 91)],
    )


def test_daily_totals_resume_after_failure_and_can_decrease(spark, tmp_path):
    day1 = datetime.date(2024, 3, 30)
    day2 = datetime.date(2024, 3, 31)
    reports = [
        ("1", 0, 0, 0, day1),
        ("1", 7200, 0, 1, day1),
        ("1", 3600, 50, 0, day2),
        (None, 0, 0, 0, day2),
    ]
    rows = [
        (format_report_time(MARCH_30 + offset_s), mmsi, *rest)
        for mmsi, offset_s, *rest in reports
    ]
    reports_df = create_dataframe(
        spark, "ts_text string, mmsi string, lat float, lon float, file_day date", rows
    )
    job = DailyDistanceTotals(spark, str(tmp_path))
    with stopping_before(job.totals, writes=1):
        job.apply(reports_df)

    job = DailyDistanceTotals(spark, str(tmp_path))
    job.apply(reports_df)
    paths_before = set(tmp_path.rglob("*"))
    job.apply(reports_df)
    assert paths_before == set(tmp_path.rglob("*"))
    latest_totals = [(day2, "1", "update", 3, 0), (day2, None, "insert", 1, 0)]
    assert_same_rows(job.totals.read(), latest_totals)
    assert_same_rows(
        job.totals.history(), [(day1, "1", "insert", 2, DEGREE), *latest_totals]
    )


def create_delivered_reports(spark, reports):
    """Build test reports from ``(mmsi, seconds after 30 March or None, lat, lon, delivery day in April or None)``."""
    rows = [
        (
            None if offset_s is None else format_report_time(MARCH_30 + offset_s),
            mmsi,
            lat,
            lon,
            day and datetime.date(2024, 4, day),
        )
        for mmsi, offset_s, lat, lon, day in reports
    ]
    return create_dataframe(
        spark, "ts_text string, mmsi string, lat float, lon float, file_day date", rows
    )


def test_on_time_report_is_read_once_each_from_feed_batch_and_store(spark, tmp_path):
    reports = [
        ("1", 86400 * day + offset_s, 55, 12, day)
        for day in (1, 2, 3)
        for offset_s in range(1000)
    ]
    create_delivered_reports(spark, reports).write.parquet(str(tmp_path / "feed"))
    with counting(spark) as metrics:
        DailyDistanceTotals(spark, str(tmp_path / "job")).apply(
            spark.read.parquet(str(tmp_path / "feed"))
        )
    assert metrics["rows_read"] < 3.1 * len(reports)


def test_daily_totals_count_late_duplicates_and_skip_invalid_rows(spark, tmp_path):
    initial_rows = [
        (None, 0, 0, 0, 1),
        (None, 0, 0, 0, 1),
        (None, 1800, 0, 0.25, 1),
        ("", 5, 0, 0, 1),
    ]
    invalid_rows = [("1", None, 0, 0, 2), ("1", 0, None, 0, 2), ("1", 0, 0, 0, None)]
    late_rows = [(None, 0, 0, 0, 3), (None, 0, 0, 0.125, 3), (None, 1800, 0, 0.25, 3)]
    job = DailyDistanceTotals(spark, str(tmp_path))
    for reports in (
        [],
        invalid_rows,
        initial_rows + invalid_rows,
        initial_rows + invalid_rows + late_rows,
    ):
        job.apply(create_delivered_reports(spark, reports))
    expected = [
        (1, None, "insert", 3, DEGREE / 4),
        (1, "", "insert", 1, 0),
        (3, None, "update", 6, DEGREE / 8),
    ]
    assert_same_rows(
        job.totals.history().withColumn("file_day", F.day("file_day")), expected
    )


def get_overspeed_legs(reports_df, max_speed_kmh):
    legs_df = timed_legs(
        valid_positions(reports_df), max_speed_kmh, measure_jumps=True
    ).filter("status = 'overspeed'")
    return legs_df.selectExpr(
        "mmsi", "prev_epoch_s AS start_s", "epoch_s AS end_s", "raw_km", "speed_kmh"
    )


def test_alerts_and_hourly_summaries_share_one_scan_of_per_second_table(
    spark, tmp_path
):
    job = OverspeedAlerts(spark, str(tmp_path))
    job.apply(
        create_delivered_reports(spark, [("1", 2 * n, 55, 12, 1) for n in range(1500)]),
        UpdateId("stream", 0),
    )
    with counting(spark) as metrics:
        job.apply(
            create_delivered_reports(spark, [("1", 9, 56, 12, 1)]),
            UpdateId("stream", 1),
        )
    assert metrics["rows_read"] < 1.1 * 1500
    assert sorted(alert.start_s - MARCH_30 for alert in job.result().collect()) == [
        8,
        9,
    ]


@pytest.mark.parametrize("max_speed_kmh", [0, 107, 900])
def test_alerts_match_overspeed_legs_with_nulls_duplicates_and_empty_batches(
    spark, tmp_path, max_speed_kmh
):
    track = [
        (epoch_s - MARCH_30, lat, lon)
        for epoch_s, lat, lon in make_random_track(
            1, 90, 55, 179.9, step_s=120, spike_share=0.1
        )
    ]
    track += [
        *track[:5],
        (121, -55, -0.1),
        (200, 90, 0),
        (None, 0, 0),
        (7, None, 0),
        (8, 91, 0),
    ]
    reports = [(mmsi, *point, 1) for mmsi in ("1", None) for point in track]
    job = OverspeedAlerts(spark, str(tmp_path), max_speed_kmh)
    for batch_id, batch in enumerate([[], reports[::2], reports[1::2]]):
        job.apply(create_delivered_reports(spark, batch), UpdateId("stream", batch_id))
    assert_same_rows(
        job.result(),
        get_overspeed_legs(create_delivered_reports(spark, reports), max_speed_kmh),
    )


def test_alert_triggers_just_above_speed_limit(spark, tmp_path):
    reports_df = create_delivered_reports(
        spark, [("1", 0, 0, 0, 1), ("1", 3500, 0, 2.5, 1)]
    )
    speed_kmh = get_overspeed_legs(reports_df, 0).first().speed_kmh
    for n_alerts, limit in enumerate([speed_kmh, math.nextafter(speed_kmh, 0)]):
        job = OverspeedAlerts(spark, str(tmp_path / str(n_alerts)), limit)
        job.apply(reports_df, UpdateId("stream", 0))
        assert job.result().count() == n_alerts


def test_stored_tracks_remain_correct_after_compaction(spark, tmp_path):
    store = DistanceStore(spark, str(tmp_path))
    track = make_random_track(1, 300, 55, 12, step_s=600, spike_share=0.05)
    store.seconds.compact_after = store.hours.compact_after = 2
    for batch_id in range(3):
        store.absorb(
            positions(spark, {None: track[batch_id::3] + track[:5]}),
            UpdateId("feed", batch_id),
        )
    assert_same_rows(
        store.touched_totals(),
        vessel_totals(positions(spark, {None: track + 3 * track[:5]})),
    )


def test_totals_handle_out_of_order_days_with_long_gaps(spark, tmp_path):
    def make_tracks(days: list[int]) -> dict:
        track = [
            (MARCH_30 + 86400 * day + 5000 * n, 50 + day % 7, day + n / 10)
            for day in days
            for n in range(3)
        ]
        return {
            "1": track,
            None: [(2 * MARCH_30 - epoch_s, lat, lon) for epoch_s, lat, lon in track],
        }

    store = DistanceStore(spark, str(tmp_path))
    loaded_days = []
    for batch_id, days in enumerate(
        [[0, 10, 20, 30, 40], [60], [], [5, 70], [65, -9, 10]]
    ):
        store.absorb(positions(spark, make_tracks(days)), UpdateId("feed", batch_id))
        loaded_days += days
    assert_same_rows(
        store.touched_totals(),
        vessel_totals(positions(spark, make_tracks(loaded_days))),
    )


@pytest.mark.parametrize(
    "job_type", [VesselTotals, OverspeedAlerts, ReportingSessions, HourlyTraffic]
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, job_type
):
    def make_reports(offsets_s: range):
        rows = [
            (
                format_report_time(MARCH_30 + offset_s),
                "Class A",
                mmsi,
                55,
                offset_s % 11,
            )
            for offset_s in offsets_s
            for mmsi in "123"
        ]
        return create_dataframe(
            spark,
            "ts_text string, mobile_type string, mmsi string, lat float, lon float",
            rows,
        )

    def count_rows_read(n_days: int) -> int:
        job = job_type(spark, str(tmp_path / str(n_days)))
        scans = []
        original_scan = VersionedTable._scan
        job.apply(make_reports(range(-86400 * n_days, 0, 7200)), UpdateId("stream", 0))
        with monkeypatch.context() as patch:
            patch.setattr(
                VersionedTable,
                "_scan",
                lambda *args: scans.append(original_scan(*args)) or scans[-1],
            )
            job.apply(make_reports(range(-3000, 9000, 600)), UpdateId("stream", 1))
        return sum(
            pq.read_metadata(path).num_rows for df in scans for path in df.inputFiles()
        )

    assert count_rows_read(30) == count_rows_read(3)
