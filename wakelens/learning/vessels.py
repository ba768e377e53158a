"""Classify ship type and fishing activity from motion features. The train/test split is grouped by vessel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakelens.functions.times import HOUR_S, period_start
from wakelens.learning.classifiers import (
    ClassificationResult,
    evaluate,
    build_random_forest,
    is_held_out,
    predict_labels,
)
from wakelens.learning.motion import motion, motion_features
from wakelens.operators.positions import most_frequent_per_vessel

_CONTEXT_FEATURES = ("moving_share", "mean_speed", "mean_turn", "above_11", "above_14")


def classify_ship_types(positions: DataFrame) -> ClassificationResult:
    """Predict a ship type for every vessel with an MMSI. Its ``label`` is its most frequently reported type."""
    identified = positions.filter("mmsi IS NOT NULL")
    features = motion_features()
    labels = most_frequent_per_vessel(identified, "ship_type").withColumnRenamed(
        "ship_type", "label"
    )
    examples = (
        motion(identified)
        .groupBy("mmsi")
        .agg(*features.values())
        .join(labels, "mmsi", "left")
    )
    predictions = predict_labels(
        examples.withColumn("held_out", is_held_out("mmsi")),
        list(features),
        build_random_forest(),
    )
    return evaluate(predictions, "ship types")


def detect_fishing(positions: DataFrame) -> ClassificationResult:
    """Predict whether each vessel with an MMSI was fishing in each hour.

    An hour's ``label`` is true if most of its reported statuses are "Fishing". Features cover that hour's motion plus
    rolling and per-vessel averages, which distinguish a trawler from a yacht at the same speed.
    """
    identified = positions.filter("mmsi IS NOT NULL")
    features = motion_features()
    labels = identified.groupBy(
        "mmsi", period_start("epoch_s", HOUR_S).alias("hour_s")
    ).agg(F.expr("avg(int(nav_status = 'Fishing')) > 0.5").alias("label"))
    vessel_window = Window.partitionBy("mmsi")
    windows = {
        "usual": vessel_window,
        "nearby": vessel_window.orderBy("hour_s").rangeBetween(-HOUR_S, HOUR_S),
    }
    context = {
        f"{prefix}_{name}": F.avg(name).over(w)
        for prefix, w in windows.items()
        for name in _CONTEXT_FEATURES
    }
    examples = (
        motion(identified)
        .groupBy("mmsi", "hour_s")
        .agg(*features.values())
        .withColumns(context)
        .join(labels, ["mmsi", "hour_s"], "left")
        .withColumn("held_out", is_held_out("mmsi"))
        .withColumnRenamed("hour_s", "hour_start_s")
    )
    predictions = predict_labels(
        examples, [*features, *context], build_random_forest(max_depth=6)
    )
    return evaluate(predictions.fillna({"predicted": False}), "fishing hours", "F1")
