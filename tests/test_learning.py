"""Evaluate models on held-out data and on synthetic fleets with known ground truth."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import slow_images as slow
from tests.building import (
    MARCH_30,
    create_dataframe,
    positions,
    rasters,
    make_random_image,
    make_random_track,
)
from tests.comparing import assert_same_rows, run_reference_query
from wakelens.learning.anomalies import UNSCORED_REASON, score_tracks
from wakelens.learning.classifiers import evaluate, build_random_forest, predict_labels
from wakelens.learning.forecast import forecast_positions
from wakelens.learning.routes import summarise_voyages_by_status, find_common_routes
from wakelens.learning.tones import cluster_by_tone
from wakelens.queries import learning
from wakelens.queries.inputs import read_positions

EXAMPLE_SCHEMA = "id bigint, size double, label string, held_out boolean"


def get_held_out_rows(predictions_df, split_key: str):
    rows = predictions_df.toPandas()
    assert rows.predicted.notna().all()
    assert list(rows.held_out) == [
        hashlib.md5(value.encode()).hexdigest()[0] in "0123"
        for value in rows[split_key]
    ]
    return rows[rows.held_out & rows.label.notna()]


def test_specimen_variety_classifier_accuracy(spark, data_root):
    rows = get_held_out_rows(
        learning.specimen_variety_classifier(spark, str(data_root / "sf0.1")),
        "file_name",
    )
    assert len(rows) >= 100 and (rows.predicted == rows.label).mean() >= 0.85


def test_ship_type_classifier_accuracy(spark, data_root):
    rows = get_held_out_rows(
        learning.ship_type_classifier(spark, str(data_root / "sf0.1")), "mmsi"
    )
    assert len(rows) >= 100 and (rows.predicted == rows.label).mean() >= 0.7


def test_fishing_activity_detection_f1_score(spark, data_root):
    rows = get_held_out_rows(
        learning.fishing_activity_detection(spark, str(data_root / "sf0.1")), "mmsi"
    )
    label = rows.label.astype(bool)
    assert (
        label.sum() >= 100
        and 2 * (label & rows.predicted).sum() / (label.sum() + rows.predicted.sum())
        >= 0.8
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    training_rows = [(n, n, "small" if n < 10 else "large", False) for n in range(20)]
    conflicting_rows = [
        (100 + n, n % 20, "large" if n % 20 < 10 else "unseen", True)
        for n in range(200)
    ]
    predictions_df = predict_labels(
        create_dataframe(spark, EXAMPLE_SCHEMA, training_rows + conflicting_rows),
        ["size"],
        build_random_forest(),
    )
    assert predictions_df.where(
        "predicted != if(id % 20 < 10, 'small', 'large')"
    ).isEmpty()
    evaluation = evaluate(predictions_df, "sizes")
    assert (evaluation.score, evaluation.n_held_out) == (0, 200)


@pytest.mark.parametrize("only_label", [None, "small"])
def test_predicts_constant_with_fewer_than_two_training_classes(spark, only_label):
    examples_df = create_dataframe(
        spark, EXAMPLE_SCHEMA, [(1, 1, only_label, False), (2, None, "large", True)]
    )
    assert_same_rows(
        predict_labels(examples_df, ["size"], build_random_forest()).select(
            "predicted"
        ),
        [(only_label,)] * 2,
    )


def test_forecast_covers_last_day_and_beats_stationary_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    forecasts_df = learning.position_forecast(spark, data_dir)
    legs = run_reference_query("vessel_legs", data_dir).to_pandas()
    eligible_legs = legs[
        (legs.epoch_s >= MARCH_30 + 3 * 86400) & legs.dt_s.between(1, 600)
    ]
    assert_same_rows(
        forecasts_df.select("mmsi", "epoch_s"),
        list(zip(eligible_legs.mmsi, eligible_legs.epoch_s)),
    )
    moving = forecasts_df.where("baseline_km BETWEEN 0.1 AND 10").toPandas()
    assert (
        len(moving) >= 1000
        and moving.error_km.median() <= 0.15 * moving.baseline_km.median()
    )


def test_forecast_has_no_target_leakage(spark):
    track = make_random_track(1, 200, 70, 179.9)
    perturbed_track = [*track[:-1], (track[-1][0], 0.0, 0.0)]
    forecasts_df = forecast_positions(
        positions(spark, {"true": track, "moved": perturbed_track}), track[150][0]
    )
    assert (
        forecasts_df.select("epoch_s", "pred_lat", "pred_lon").distinct().count() == 50
    )


def test_tone_clusters_are_nearly_optimal(spark, data_root):
    rows = (
        pq.read_table(data_root / "sf0.1" / "image_rasters.parquet")
        .sort_by("image_id")
        .to_pylist()
    )
    grey_images = [
        slow.grey(image)
        for row in rows
        if (image := slow.unpack(row["image"])) is not None
    ]
    histograms = np.array(
        [
            np.bincount(grey.ravel() // 16, minlength=16) / grey.size
            for grey in grey_images
        ]
    )
    assignments = (
        learning.image_tone_clusters(spark, str(data_root / "sf0.1"))
        .sort("image_id")
        .toPandas()
    )

    def compute_sq_distances(labels: np.ndarray) -> np.ndarray:
        centroids = [histograms[labels == n].mean(axis=0) for n in np.unique(labels)]
        return np.array(
            [((histograms - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    def compute_kmeans_cost(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(8, size=len(histograms))
        for _ in range(100):
            labels = compute_sq_distances(labels).argmin(axis=0)
        return compute_sq_distances(labels).min(axis=0).sum()

    sq_distances = compute_sq_distances(assignments.cluster.to_numpy())
    assert sorted(set(assignments.cluster)) == list(range(8))
    np.testing.assert_allclose(
        assignments.sq_distance,
        sq_distances[assignments.cluster, np.arange(len(assignments))],
        atol=1e-12,
    )
    assert (sq_distances.argmin(axis=0) == assignments.cluster).mean() >= 0.97
    assert assignments.sq_distance.sum() <= 1.1 * min(
        map(compute_kmeans_cost, range(10))
    )


@pytest.mark.parametrize("n_profiles", [1, 3, 8, 9])
def test_one_cluster_per_distinct_histogram_up_to_eight(spark, n_profiles):
    seeds = [0] * 200 + list(range(n_profiles))
    images_df = rasters(
        spark,
        [
            (n, str(seed), 0, make_random_image(9, 9, seed=seed))
            for n, seed in enumerate(seeds)
        ],
    )
    assignments = cluster_by_tone(images_df).drop("image_id").distinct().collect()
    assert len(assignments) == n_profiles and {
        row.cluster for row in assignments
    } == set(range(min(n_profiles, 8)))
    assert sum(row.sq_distance > 1e-20 for row in assignments) == (
        2 if n_profiles > 8 else 0
    )


def test_edge_case_rows_get_expected_label_and_a_prediction(spark, odd_dir):
    statuses_by_vessel_hour = defaultdict(list)
    type_counts_by_mmsi = defaultdict(Counter)
    for row in read_positions(spark, odd_dir).dropna(subset="mmsi").collect():
        statuses_by_vessel_hour[row.mmsi, row.epoch_s // 3600 * 3600] += (
            [] if row.nav_status is None else [row.nav_status]
        )
        type_counts_by_mmsi[row.mmsi].update({row.ship_type} - {None})
    hours_df = learning.fishing_activity_detection(spark, odd_dir).where(
        "predicted IS NOT NULL"
    )
    expected_fishing = [
        (*key, 2 * statuses.count("Fishing") > len(statuses) if statuses else None)
        for key, statuses in statuses_by_vessel_hour.items()
    ]
    assert_same_rows(hours_df.select("mmsi", "hour_start_s", "label"), expected_fishing)
    vessels_df = learning.ship_type_classifier(spark, odd_dir).where(
        "predicted IS NOT NULL"
    )
    most_common_types = [
        (mmsi, max(sorted(counts), key=counts.get, default=None))
        for mmsi, counts in type_counts_by_mmsi.items()
    ]
    assert_same_rows(vessels_df.select("mmsi", "label"), most_common_types)

    labels_by_file = (
        pq.read_table(f"{odd_dir}/specimen_labels.parquet")
        .to_pandas()
        .dropna()
        .groupby("file_name")
        .variety
    )
    unanimous_labels = {
        name: labels.iloc[0] for name, labels in labels_by_file if labels.nunique() == 1
    }
    specimens = learning.specimen_variety_classifier(spark, odd_dir).collect()
    assert all(
        row.predicted and row.label == unanimous_labels.get(row.file_name)
        for row in specimens
    )


def test_every_vessel_has_anomaly_score_or_unscored_reason(spark, odd_dir):
    scores = learning.track_anomaly_scores(spark, odd_dir).collect()
    expected_mmsis = (
        run_reference_query("valid_positions", odd_dir)["mmsi"].unique().to_pylist()
    )
    assert Counter(row.mmsi for row in scores) == Counter(expected_mmsis)
    assert all(
        (
            0 <= row.score <= 100
            if row.steps
            else (row.score, row.reason) == (None, UNSCORED_REASON)
        )
        for row in scores
    )
    assert "lone" in {row.mmsi for row in scores if not row.steps}


def make_voyage(voyage_index: int, *waypoints: tuple) -> list[tuple]:
    """Build a track that stays an hour at the first waypoint, sails for four hours, and stays an hour at the last."""
    times = np.arange(0, 6 * 3600 + 1, 300)
    lat, lon = (
        np.interp(times, np.linspace(3600, 5 * 3600, len(waypoints)), axis)
        for axis in zip(*waypoints)
    )
    return list(
        zip(MARCH_30 + 80000 + times, lat + voyage_index / 500, (lon + 180) % 360 - 180)
    )


def test_routes_are_distinguished_by_ports_direction_and_path(spark):
    west = (10, 179.5)
    east = (10, 180.5)
    north = (10.4, 180)
    south = (9.6, 180)
    paths = (
        [(west, north, east)] * 4
        + [(west, south, east)] * 3
        + [(east, north, west)] * 2
        + [(west, south)]
    )
    positions_df = positions(
        spark,
        {
            str(n) if n else None: make_voyage(n, *waypoints)
            for n, waypoints in enumerate(paths)
        },
    )
    routes = find_common_routes(positions_df).toPandas()
    assert sorted(zip(routes.route, routes.waypoint)) == [
        (route, n) for route in (1, 2, 3) for n in range(9)
    ]
    midpoints = routes[routes.waypoint == 4].sort_values("route")
    assert list(midpoints.voyages) == list(midpoints.vessels) == [4, 3, 2]
    assert list(midpoints.lat) == pytest.approx([10.4, 9.6, 10.4], abs=0.02)
    assert list(midpoints.lon.abs()) == pytest.approx([180] * 3, abs=0.02)


def test_long_voyages_are_clustered_and_others_are_reported_by_status(spark):
    def make_eastbound_voyage(
        steps: int, step_s: int, lat: float, end_lon: float
    ) -> list[tuple]:
        fixes = [
            (MARCH_30 + step_s * n, lat, end_lon * n / steps) for n in range(steps + 1)
        ]
        return [(MARCH_30 - 1800, lat, 0), *fixes, (fixes[-1][0] + 1800, lat, end_lon)]

    tracks = {
        "a": make_eastbound_voyage(61 * 24, 3600, 0, 90),
        "b": make_eastbound_voyage(62 * 24, 3600, 0, 90),
        "once": make_eastbound_voyage(9, 3600, 9, 1),
    }
    tracks |= {
        "short": make_eastbound_voyage(3, 600, 20, 0.02),
        "silent": make_eastbound_voyage(1, 9000, 30, 1),
        "jump": make_eastbound_voyage(1, 1, 40, 1),
    }
    report = summarise_voyages_by_status(positions(spark, tracks)).collect()
    counts = {row.status: row.voyages for row in report}
    assert counts == {
        "on_route": 2,
        "rare_route": 1,
        "too_short": 2,
        "mostly_unseen": 1,
    }
    assert sorted(row.lon for row in report if row.route) == pytest.approx(
        np.linspace(0, 90, 9), abs=1e-4
    )


def test_anomalous_movement_below_speed_limit_scores_highest(spark):
    tracks = {f"ordinary {n}": make_random_track(n, 200, 55, 12) for n in range(20)}
    tracks["zigzag"] = [
        (MARCH_30 + 60 * n, 55 + n % 2 * 0.003, 12) for n in range(5000)
    ]
    tracks["racing"] = [
        (MARCH_30 + 15 * n, lat, lon)
        for n, (_, lat, lon) in enumerate(make_random_track(3, 200, 55, 12))
    ]
    scores_df = score_tracks(
        positions(spark, tracks).withColumn("ship_type", F.lit("Cargo"))
    )
    first, second, third = scores_df.sort(F.desc("score")).take(3)
    assert {(first.mmsi, first.reason), (second.mmsi, second.reason)} == {
        ("zigzag", "turn"),
        ("racing", "speed"),
    }
    assert second.score > 3 * third.score
