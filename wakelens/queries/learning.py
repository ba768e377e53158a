"""Queries that train a model on a table and apply it to the full table. Classifiers log their held-out score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelens.functions.times import DAY_S
from wakelens.learning import anomalies, forecast, routes, specimens, tones, vessels
from wakelens.queries.inputs import read_positions, read_rasters, read_specimens
from wakelens.sources.dataset import read_table


def specimen_variety_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted variety and the grader's label for each specimen image."""
    labels = read_table(spark, data_dir, "specimen_labels")
    return specimens.classify_varieties(
        read_specimens(spark, data_dir), labels
    ).predictions


def image_tone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group images into eight clusters by grey level, so that filter settings can be chosen per cluster."""
    return tones.cluster_by_tone(read_rasters(spark, data_dir))


def ship_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's ship type from its movement, including vessels with no declared type."""
    return vessels.classify_ship_types(read_positions(spark, data_dir)).predictions


def fishing_activity_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fishing activity per vessel and hour, including hours with no reported status."""
    return vessels.detect_fishing(read_positions(spark, data_dir)).predictions


def position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the fixes of the last delivery day with a model trained only on earlier days."""
    (last_day,) = (
        read_table(spark, data_dir, "ais_reports")
        .agg(F.unix_date(F.max("file_day")))
        .first()
    )
    return forecast.forecast_positions(
        read_positions(spark, data_dir), (last_day or 0) * DAY_S
    )


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return representative waypoints for routes sailed more than once, and counts of all other voyages."""
    return routes.summarise_voyages_by_status(read_positions(spark, data_dir))


def track_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vessel's movement against its peers to find faulty or spoofed tracks that pass the speed check."""
    return anomalies.score_tracks(read_positions(spark, data_dir))
