"""Test report, leg and track processing with hand-written cases and brute-force reference implementations."""

import itertools

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import KM_PER_EQUATOR_DEGREE as DEGREE
from tests.building import MARCH_30, create_dataframe, positions, make_random_track
from tests.comparing import assert_same_rows, run_reference_query
from wakelens.kernels.ellipsoid import geodesic_km
from wakelens.kernels.tracks import douglas_peucker_mask
from wakelens.operators.distances import longest_routes, vessel_totals
from wakelens.operators.encounters import find_close_encounters
from wakelens.operators.grids import estimate_vessels_per_cell
from wakelens.operators.legs import classify_supplied_legs, report_legs
from wakelens.operators.positions import parse_times, valid_positions
from wakelens.operators.repair import repair_tracks
from wakelens.operators.reshaping import simplify_tracks
from wakelens.queries.tracks import approx_speed_quantiles, approx_vessels_per_cell

REPORT_SCHEMA = "ts_text string, mmsi string, lat float, lon float"


def km(start: tuple, end: tuple) -> float:
    return geodesic_km([start[1]], [start[2]], [end[1]], [end[2]])[0]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    expected = {
        "04/05/2024 00:00:00": 1714780800,
        "31/03/2024 02:30:00": 1711852200,
        "29/02/2024 23:59:59": 1709251199,
        "31/12/1969 23:59:59": -1,
        "31/12/9999 23:59:59": 253402300799,
    }
    malformed = [
        "29/02/2023 00:00:00",
        "4/5/2024 0:00:00",
        "04/05/2024 00:00:00\n",
        "04/13/2024 00:00:00",
        "bad",
        None,
    ]
    expected |= dict.fromkeys(
        [*malformed, "00/05/2024 00:00:00", "04/05/2024 00:00", "٠٤/05/2024 00:00:00"]
    )
    assert_same_rows(
        parse_times(create_dataframe(spark, "ts_text string", zip(expected))),
        list(expected.items()),
    )


def test_strict_validation_error_includes_invalid_timestamp(spark):
    with pytest.raises(PySparkException, match="unusable report time: soon"):
        valid_positions(
            create_dataframe(spark, REPORT_SCHEMA, [("soon", "1", 0, 0)]), strict=True
        ).collect()


def test_strict_leg_validation_fails_only_on_reversed_timestamps(spark):
    schema = (
        "start_s bigint, end_s bigint, lat1 float, lon1 float, lat2 float, lon2 float"
    )
    legs_df = classify_supplied_legs(
        create_dataframe(spark, schema, [(5, 5, 0, 0, 0, 1), (9, 5, None, 0, 0, 1)]),
        strict=True,
    )
    assert [leg.status for leg in legs_df.collect()] == ["zero_dt", "missing"]
    with pytest.raises(PySparkException, match="times are out of order"):
        classify_supplied_legs(
            create_dataframe(spark, schema, [(10, 5, 0, 0, 0, 1)]), strict=True
        ).count()


def test_totals_follow_plausibility_rules(spark):
    cases = {
        "single report": ([(0, 0, 0)], 0),
        "plain leg": ([(0, 0, 0), (7200, 0, 1)], DEGREE),
        "just over the limit": ([(0, 0, 0), (3745, 0, 1)], 0),
        "just under the limit": ([(0, 0, 0), (3746, 0, 1)], DEGREE),
        "just over, within an hour": ([(0, 0, 0), (1872, 0, 0.5)], 0),
        "just under, within an hour": ([(0, 0, 0), (1873, 0, 0.5)], DEGREE / 2),
        "spike is not bridged": (
            [(0, 0, 0), (7200, 80, 0), (14400, 0, 1), (21600, 0, 2)],
            DEGREE,
        ),
        "leg between spikes": (
            [(0, 0, 0), (7200, 55, 12), (14400, 55, 13), (21600, 0, 0)],
            63.9935843,
        ),
        "same second": ([(0, 0, 1), (0, 0, 0), (14400, 0, 2)], DEGREE),
    }
    totals_df = vessel_totals(
        positions(spark, {name: track for name, (track, _) in cases.items()})
    )
    assert_same_rows(
        totals_df.select("mmsi", "total_km"),
        [(name, total) for name, (_, total) in cases.items()],
    )


def test_heavily_duplicated_reports_produce_one_leg_each(spark):
    skewed_df = spark.range(140_000).selectExpr(
        "'1' mmsi", "least(id, 1) * 7200 epoch_s", "0F lat", "float(sign(id)) lon"
    )
    summary_df = (
        report_legs(skewed_df)
        .groupBy("status")
        .agg(F.count_distinct("seq"), F.max("seq"), F.sum("km"))
    )
    assert_same_rows(
        summary_df,
        [("first", 1, 1, 0), ("ok", 1, 2, DEGREE), ("zero_dt", 139_998, 140_000, 0)],
    )


def test_route_skips_out_of_range_report(spark):
    reports = [
        (f"04/05/2024 0{hour}:00:00", "1", lat, lon)
        for hour, lat, lon in [(0, 0, 0), (1, 91, 0), (2, 0, 1)]
    ]
    assert_same_rows(
        longest_routes(
            valid_positions(create_dataframe(spark, REPORT_SCHEMA, reports))
        ),
        [("1", DEGREE)],
    )


def test_long_jumps_are_measured_exactly_without_speed_limit(spark):
    jump_df = positions(spark, {"1": [(0, 0, 0), (1, 0, 90)]})
    assert_same_rows(
        longest_routes(jump_df, max_speed_kmh=float("inf")), [("1", 90 * DEGREE)]
    )


def test_totals_are_bit_identical_regardless_of_duplicates_and_row_order(
    spark, many_partitions
):
    track = make_random_track(3, 900, 56, 11, spike_share=0.02)
    fleet_df = positions(
        spark, {"plain": track, "shuffled": track[::-2] + track[::2], None: track * 3}
    )
    assert (
        len({row.total_km for row in vessel_totals(fleet_df.repartition(7)).collect()})
        == 1
    )


@pytest.mark.parametrize("fixes_per_block", [100_000, 100])
def test_repair_matches_sequential_reference(spark, fixes_per_block):
    tracks = {
        "spiky": make_random_track(1, 400, 55, 179.9, spike_share=0.2),
        "bad start": [(MARCH_30 - 60, 53, 12), *make_random_track(2, 400, 55, 12)],
        None: sorted(
            make_random_track(3, 200, 55, 12) + make_random_track(34, 200, 55, 13)
        ),
        "far but slow": [(0, 0, 0), (674_000, 0.5, 179.7), (674_001, 0, 0)],
        "lone": [(0, 1, 1)],
    }
    expected = []
    for mmsi, track in tracks.items():
        valid_fixes = track[:1]
        for fix in track[1:]:
            if km(valid_fixes[-1], fix) <= 107 * (fix[0] - valid_fixes[-1][0]) / 3600:
                valid_fixes.append(fix)
        expected.append(
            (
                mmsi,
                len(valid_fixes),
                len(track) - len(valid_fixes),
                sum(map(km, valid_fixes, valid_fixes[1:])),
            )
        )
    assert_same_rows(
        repair_tracks(positions(spark, tracks), fixes_per_block=fixes_per_block),
        expected,
    )


def interpolation_errors_km(track: list[tuple]) -> np.ndarray:
    """Return each interior fix's distance in km from its time-interpolated position between the track endpoints."""
    (time, lat, lon), (first, last) = np.array(track).T, (track[0], track[-1])
    fraction = (time - first[0]) / (last[0] - first[0])
    delta_lon = (last[2] - first[2] + 180) % 360 - 180
    return geodesic_km(
        lat,
        lon,
        first[1] + fraction * (last[1] - first[1]),
        first[2] + fraction * delta_lon,
    )[1:-1]


def douglas_peucker_size(track: list[tuple]) -> int:
    if len(track) < 3 or interpolation_errors_km(track).max() <= 0.1:
        return min(len(track), 2)
    split_index = interpolation_errors_km(track).argmax() + 1
    return (
        douglas_peucker_size(track[: split_index + 1])
        + douglas_peucker_size(track[split_index:])
        - 1
    )


@pytest.mark.parametrize(("period_s", "allowance"), [(7 * 86400, 1), (200 * 60, 1.25)])
def test_simplification_keeps_few_fixes_and_stays_within_tolerance(
    spark, period_s, allowance
):
    tracks = {
        "date line": make_random_track(1, 600, 60, 179.95, spike_share=0.01),
        None: make_random_track(2, 600, 88, 0),
        "moored": [(epoch_s, 55, 12) for epoch_s in range(0, 9000, 100)],
        "lone": [(0, 1, 1)],
    }
    result_rows = (
        simplify_tracks(positions(spark, tracks), period_s=period_s)
        .sort("epoch_s")
        .collect()
    )
    for mmsi, track in tracks.items():
        rows = [row for row in result_rows if row.mmsi == mmsi]
        kept_indices = [index for index, row in enumerate(rows) if row.kept]
        assert (
            [tuple(row[1:4]) for row in rows] == track
            and rows[0].kept
            and rows[-1].kept
        )
        assert all(
            (interpolation_errors_km(track[start : end + 1]) <= 0.1).all()
            for start, end in zip(kept_indices, kept_indices[1:])
        )
    assert sum(row.kept for row in result_rows) <= allowance * sum(
        map(douglas_peucker_size, tracks.values())
    )


@pytest.mark.parametrize(
    ("swing", "fixes_per_swing"), [(0.002, 3), (0.05, 11), (0.001, 7)]
)
def test_simplification_stays_close_to_douglas_peucker_at_any_depth(
    swing, fixes_per_swing
):
    steps = np.arange(120 * fixes_per_swing)
    lat = 55 + swing * np.cos(steps * np.pi / fixes_per_swing) * (
        2 - steps / len(steps)
    )
    keep_mask = douglas_peucker_mask(steps, lat, 12 + 0 * steps, np.array([0]), 0.1)
    assert (
        100
        < keep_mask.sum()
        <= 1.2
        * douglas_peucker_size(
            [(epoch_s, fix_lat, 12) for epoch_s, fix_lat in zip(steps, lat)]
        )
    )


def test_simplifying_long_zigzag_does_not_take_quadratic_time():
    steps = np.arange(60_000)
    assert douglas_peucker_mask(
        steps, 55 + steps % 2, 12 + 0 * steps, np.array([0]), 0.1
    ).all()


def test_splitting_dense_region_into_blocks_preserves_all_pairs(spark, many_partitions):
    points = (
        (np.random.default_rng(0).normal(0, 0.004, (70, 2)) + [55, 12])
        .astype(np.float32)
        .tolist()
    )
    fleet = {f"{i:02}": [(5, *point)] for i, point in enumerate(points)}
    distances = {
        (a, b): km(fleet[a][0], fleet[b][0])
        for a, b in itertools.combinations(fleet, 2)
    }
    expected = [
        (*pair, 1, 0, 0, distance)
        for pair, distance in distances.items()
        if distance <= 0.5
    ]
    assert_same_rows(
        find_close_encounters(positions(spark, fleet), block_size=8), expected
    )


def test_vessel_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    fleet_df = spark.range(60_000).select(
        F.expr("string(id % 20000) AS mmsi"),
        F.expr("id % 2 * 86400 AS epoch_s"),
        F.expr("-0.5F lat"),
        F.expr("3F lon"),
    )
    rows = (
        estimate_vessels_per_cell(fleet_df)
        .sort(F.asc_nulls_last("report_day"))
        .collect()
    )
    assert [(row.cell_y, row.cell_x, row.reports) for row in rows] == [
        (-1, 3, 30000),
        (-1, 3, 30000),
        (-1, 3, 60000),
    ]
    assert [row.vessels for row in rows] == pytest.approx(
        [10000, 10000, 20000], rel=0.03
    )


def test_vessel_estimates_are_exact_for_low_cardinality_cells(spark, odd_dir):
    valid_pdf = (
        run_reference_query("valid_positions", odd_dir)
        .to_pandas()
        .dropna(subset="mmsi")
    )
    valid_pdf = valid_pdf.assign(
        y=np.floor(valid_pdf.lat).astype(int),
        x=np.floor(valid_pdf.lon).astype(int),
        day=valid_pdf.epoch_s // 86400,
    )
    expected = [
        (*key, len(mmsis), mmsis.nunique())
        for key, mmsis in valid_pdf.groupby(["y", "x", "day"]).mmsi
    ]
    expected += [
        (*key, None, len(mmsis), mmsis.nunique())
        for key, mmsis in valid_pdf.groupby(["y", "x"]).mmsi
    ]
    estimates_df = approx_vessels_per_cell(spark, odd_dir)
    assert_same_rows(
        estimates_df.withColumn("report_day", F.unix_date("report_day")), expected
    )


def test_speed_quantiles_are_within_rank_error_bound(spark, odd_dir):
    legs_pdf = (
        run_reference_query("vessel_legs", odd_dir)
        .to_pandas()
        .dropna(subset="speed_kmh")
    )
    speeds_by_day = {
        day: np.sort(speeds)
        for day, speeds in legs_pdf.groupby(legs_pdf.epoch_s // 86400).speed_kmh
    }
    rows = (
        approx_speed_quantiles(spark, odd_dir)
        .withColumn("day", F.unix_date("report_day"))
        .collect()
    )
    assert len(rows) == 6 * len(speeds_by_day)
    for row in rows:
        ranks = [
            np.floor((row.percent - 0.1) * row.legs / 100),
            np.ceil((row.percent + 0.1) * row.legs / 100),
        ]
        low, high = speeds_by_day[row.day][np.clip(ranks, 1, row.legs).astype(int) - 1]
        assert row.legs == len(speeds_by_day[row.day]) and low * (
            1 - 1e-6
        ) <= row.speed_kmh <= high * (1 + 1e-6)
