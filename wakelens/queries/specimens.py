"""Queries over the specimen images in ``specimen_files`` and their labels in ``specimen_labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakelens.operators import keypoints, tones
from wakelens.queries.inputs import read_specimens
from wakelens.sources.dataset import read_table


def keypoint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keypoints in every image and return them as rows."""
    return keypoints.detect_keypoints(read_specimens(spark, data_dir))


def keypoint_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corners and keypoints at five detector thresholds to help tune the threshold for the dataset."""
    return keypoints.sweep_thresholds(read_specimens(spark, data_dir))


def strongest_keypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 strongest keypoints per image."""
    return keypoints.top_k_keypoints(read_specimens(spark, data_dir))


def keypoints_after_blur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keypoints in each image that are still detected after a Gaussian blur."""
    return keypoints.measure_blur_repeatability(read_specimens(spark, data_dir))


def pyramid_keypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keypoints at every pyramid level of each image."""
    return keypoints.count_by_scale(read_specimens(spark, data_dir))


def keypoint_density_by_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the spatial distribution and strength of keypoints across varieties."""
    labels = read_table(spark, data_dir, "specimen_labels")
    return keypoints.density_by_label(
        read_specimens(spark, data_dir), labels, "variety"
    )


def specimen_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bright regions in each image, with their areas and bounding boxes."""
    return tones.find_bright_regions(read_specimens(spark, data_dir))
