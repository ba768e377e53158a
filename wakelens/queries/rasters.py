"""Queries over ``image_rasters``, a table of decoded images that may contain multiple loads of the same file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelens.functions.images import raster_digest
from wakelens.kernels import pixels
from wakelens.kernels.corners import Detector
from wakelens.operators import images, keypoints, tones
from wakelens.plans.image_files import export_rasters, report_failures
from wakelens.plans.image_tables import KeypointIndex, store_rasters
from wakelens.queries.inputs import read_rasters
from wakelens.scratch import new_scratch_path
from wakelens.sources.dataset import read_image_table, read_table


def grey_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's grey-level histogram with cumulative counts."""
    return tones.compute_histograms(read_rasters(spark, data_dir))


def median_binarisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarise and store each image, and return its threshold, black pixel count and noise budget."""
    stored = store_rasters(
        tones.binarise_images(read_rasters(spark, data_dir)),
        new_scratch_path(spark, "binary"),
    )
    count_columns = ("pixels", "black_pixels", "noise_budget")
    return stored.filter("error IS NULL").select(
        "image_id", "threshold", *count_columns, raster_digest().alias("digest")
    )


def raster_function_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a chain of transforms (blur, greyscale, binarise) and store the result. Failures are isolated per image."""
    transforms = (pixels.blur, pixels.to_grey, pixels.cut_at_median)
    transformed = images.transform_images(
        read_rasters(spark, data_dir),
        *transforms,
        facts=tones.BINARISATION_STATS_SCHEMA,
    )
    stored = store_rasters(transformed, new_scratch_path(spark, "mapped"))
    ok = F.col("error").isNull().alias("ok")
    return stored.select(
        "image_id", ok, "threshold", "black_pixels", raster_digest().alias("digest")
    )


def collection_median_binarisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count black pixels using a global threshold, so that counts are comparable across images."""
    comparison = tones.compare_global_threshold(read_rasters(spark, data_dir))
    return comparison.select(
        "image_id",
        "shared_threshold",
        "own_threshold",
        "black_pixels",
        "changed_pixels",
    )


def noise_mask_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's randomly sampled noise coordinates for inspection or reuse."""
    return tones.generate_noise_masks(read_rasters(spark, data_dir), "image_id")


def noisy_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ``noise_mask_sample`` masks to the binarised images and count the changed pixels."""
    noisy = tones.speckle_images(read_rasters(spark, data_dir), "image_id").filter(
        "error IS NULL"
    )
    noise_budget = F.col("budget").alias("noise_budget")
    return noisy.select(
        "image_id",
        "black_pixels",
        noise_budget,
        "blackened",
        raster_digest().alias("digest"),
    )


def blurred_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 5x5 Gaussian blur to each image and store the result in colour."""
    stored = store_rasters(
        images.blur_images(read_rasters(spark, data_dir)),
        new_scratch_path(spark, "blurred"),
    )
    blurred = stored.filter("error IS NULL")
    return blurred.select(
        "image_id", "image.width", "image.height", raster_digest().alias("digest")
    )


def sharpness_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank images by sharpness, measured as the difference from a blurred copy."""
    return tones.rank_by_sharpness(read_rasters(spark, data_dir), "image_id")


def corner_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all FAST corners, without non-maximum suppression."""
    return keypoints.detect_keypoints(
        read_rasters(spark, data_dir), Detector(suppress=False)
    )


def keypoint_ring_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keypoints with the two smaller FAST ring patterns, ``7_12`` and ``5_8``."""
    return keypoints.detect_by_pattern(read_rasters(spark, data_dir), ["7_12", "5_8"])


def keypoint_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each image with its keypoints circled in blue, without anti-aliasing."""
    stored = store_rasters(
        keypoints.draw_keypoints(read_rasters(spark, data_dir)),
        new_scratch_path(spark, "overlay"),
    )
    annotated = stored.filter("error IS NULL")
    return annotated.select(
        "image_id", "keypoints", "marked_pixels", raster_digest().alias("digest")
    )


def raster_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest load of each file name as an image file and return the manifest."""
    rasters = read_image_table(spark, data_dir, "image_rasters")
    output_root = new_scratch_path(spark, "export")
    exported = report_failures(export_rasters(rasters, output_root), output_root)
    return exported.select(
        "file_name", "image_id", "out_path", "width", "height", "n_bytes", "digest"
    )


def keypoint_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's loads into a keypoint table and summarise its final state."""
    index = KeypointIndex(spark, new_scratch_path(spark, "keypoint-index"))
    index.apply(read_table(spark, data_dir, "image_rasters"))
    return index.summary()
