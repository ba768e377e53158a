import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import MARCH_30, positions, make_random_track
from wakelens.kernels import transmitters
from wakelens.kernels.ellipsoid import cartesian_km, geodesic_km
from wakelens.operators.identities import assign_tracks, split_shared_identifiers
from wakelens.queries.inputs import read_positions

TRANSMITTER_TRACKS = [
    make_random_track(1, 500, 55, 12),
    make_random_track(2, 500, 55.01, 12.02),
    make_random_track(3, 250, 55.02, 11.99, step_s=120),
    make_random_track(4, 500, -10, 179.9),
    [(MARCH_30 + 60 * minute + 1, 55.5, 12.5) for minute in range(500)],
]


def length_km(track: list[tuple]) -> float:
    _, lat, lon = np.array(track).T
    return geodesic_km(lat[:-1], lon[:-1], lat[1:], lon[1:]).sum()


def test_tracks_are_recovered_across_region_and_period_boundaries(
    spark, many_partitions
):
    mixed_df = positions(
        spark, {None: [fix for track in TRANSMITTER_TRACKS for fix in track]}
    )
    track_groups = (
        assign_tracks(mixed_df, period_s=2400)
        .sort("epoch_s")
        .toPandas()
        .groupby("track_id")
    )
    recovered = [
        list(rows[["epoch_s", "lat", "lon"]].itertuples(index=False, name=None))
        for _, rows in track_groups
    ]
    assert sorted(recovered) == sorted(TRANSMITTER_TRACKS)


def test_splits_only_shared_identifiers_and_preserves_report_count(spark):
    spike = (MARCH_30 + 5000, 0, 0)
    shared_fixes = (
        [fix for track in TRANSMITTER_TRACKS for fix in track]
        + TRANSMITTER_TRACKS[0][:10]
        + [spike]
    )
    aircraft_fixes = [
        (MARCH_30 + 5 * n, lat, lon)
        for n, (_, lat, lon) in enumerate(TRANSMITTER_TRACKS[0])
    ]
    positions_df = positions(
        spark,
        {
            "shared": shared_fixes,
            "own": make_random_track(9, 500, 57, 9, spike_share=0.02),
            "aircraft": aircraft_fixes,
        },
    )
    tracks = split_shared_identifiers(positions_df).sort("track").collect()
    assert [(track.mmsi, track.track) for track in tracks] == [
        ("shared", number) for number in range(1, 7)
    ]
    assert sum(track.reports for track in tracks) == len(shared_fixes)
    assert [track.total_km for track in tracks] == pytest.approx(
        [*map(length_km, sorted(TRANSMITTER_TRACKS)), 0]
    )


def test_separates_tracks_when_all_vessels_share_one_identifier(spark, data_root):
    join_keys = ["epoch_s", "lat", "lon"]
    positions_df = (
        read_positions(spark, str(data_root / "sf0.01"))
        .where("length(mmsi) = 9")
        .dropDuplicates(join_keys)
    )
    assigned_df = assign_tracks(positions_df.withColumn("mmsi", F.lit("shared"))).drop(
        "mmsi"
    )
    rows = (
        assigned_df.join(positions_df, join_keys).sort("track_id", "epoch_s").toPandas()
    )
    is_same_track = rows.track_id == rows.track_id.shift()
    assert len(rows) == positions_df.count() and is_same_track.mean() > 0.9
    assert (rows.mmsi == rows.mmsi.shift())[is_same_track].mean() > 0.99
    assert (
        (rows.km / rows.epoch_s.diff() * 3600)[is_same_track].between(0, 107.001).all()
    )

    # A spike is expected to form a single-point segment, and a reporting gap over an hour may start a new segment.
    ships = rows[
        (rows.mmsi != "799999999")
        & ~rows.mmsi.isin(rows.mmsi[rows.mobile_type == "Aircraft"])
    ]
    segment_counts = (
        (ships.groupby(["mmsi", "track_id"]).size() > 1).groupby("mmsi").sum()
    )
    session_counts = (
        ships.sort_values("epoch_s")
        .groupby("mmsi")
        .epoch_s.agg(lambda times: 1 + (times.diff() > 3600).sum())
    )
    assert segment_counts.sum() <= 2 * session_counts.sum()


def test_track_association_scales_about_linearly_with_transmitter_count():
    def measure_cpu_seconds(n_transmitters: int) -> float:
        origins = np.random.default_rng(0).uniform(0, 0.8, (n_transmitters, 2)) + [
            55,
            12,
        ]
        fixes = [
            (timestamp - n + n % 60, *point)
            for n, origin in enumerate(origins)
            for timestamp, *point in make_random_track(n, 20, *origin)
        ]
        epoch_s, lat, lon = np.array(sorted(fixes)).T
        start_time = time.process_time()
        transmitters.associate_tracks(
            epoch_s.astype(int), cartesian_km(lat, lon), np.array([0]), 900, 107
        )
        return time.process_time() - start_time

    assert measure_cpu_seconds(1600) < 6 * measure_cpu_seconds(400)
