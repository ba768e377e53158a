"""Grey-level operators for image collections: histograms, thresholds, noise, sharpness and bright regions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelens.functions.images import RASTER
from wakelens.kernels import pixels
from wakelens.kernels.pixels import ImageError, Noise
from wakelens.operators.images import (
    explode_images,
    map_images,
    measure_images,
    transform_images,
)
from wakelens.operators.ordering import with_global_row_number
from wakelens.scratch import materialise

BINARISATION_STATS_SCHEMA = "threshold int, black_pixels bigint"


def compute_histograms(images: DataFrame) -> DataFrame:
    """Return 256 rows per readable image: each grey ``level``, its pixel count ``n`` and cumulative count ``cum_n``."""

    def compute_histogram(image: np.ndarray) -> dict:
        counts = pixels.histogram(image)
        return {"level": np.arange(256), "n": counts, "cum_n": counts.cumsum()}

    return explode_images(
        images, compute_histogram, "level int, n bigint, cum_n bigint"
    )


def binarise_images(images: DataFrame, noise: Noise = Noise()) -> DataFrame:
    """Threshold each image at its lower median grey level and compute its number of noise pixels, ``noise_budget``."""
    binary = transform_images(
        images, pixels.cut_at_median, facts=BINARISATION_STATS_SCHEMA
    )
    noise_budget = F.floor(F.col("black_pixels") * noise.fraction)
    return binary.withColumns(
        {
            "pixels": F.expr("bigint(image.height) * image.width"),
            "noise_budget": noise_budget,
        }
    )


def compare_global_threshold(images: DataFrame) -> DataFrame:
    """Compare thresholding each image at the collection's global median with thresholding at its own median.

    Pixels are read once. Everything else is derived from the cumulative histograms, which aggregate to 256 values.
    """

    def summarise(image: np.ndarray) -> dict:
        grey = pixels.to_grey(image)
        return {
            "own_threshold": pixels.median_level(grey),
            "at_or_below": pixels.histogram(grey).cumsum(),
        }

    summaries = materialise(
        measure_images(
            images, summarise, "own_threshold int, at_or_below array<bigint>"
        )
    )
    levels = (
        summaries.select(F.posexplode("at_or_below").alias("level", "n"))
        .groupBy("level")
        .sum("n")
    )
    cum_counts = dict(levels.collect())
    global_threshold = min(
        (level for level, n in cum_counts.items() if 2 * n >= cum_counts[255]),
        default=0,
    )
    n_black_global = F.get("at_or_below", global_threshold)
    n_black_per_image = F.get("at_or_below", "own_threshold")
    return summaries.withColumns(
        {
            "shared_threshold": F.lit(global_threshold),
            "black_pixels": n_black_global,
            "changed_pixels": F.abs(n_black_global - n_black_per_image),
        }
    ).drop("at_or_below")


def generate_noise_masks(
    images: DataFrame, key: str, noise: Noise = Noise()
) -> DataFrame:
    """Return the pixel coordinates that the noise filter would sample for each image, one row per ``draw``."""

    def sample_mask(image: np.ndarray, image_key: object) -> dict:
        coords = noise.draw(pixels.binarise(image), image_key)
        return {"draw": np.arange(len(coords["x"])), **coords}

    return explode_images(images, sample_mask, "draw int, x int, y int", [key])


def speckle_images(images: DataFrame, key: str, noise: Noise = Noise()) -> DataFrame:
    """Binarise images and add the same noise as ``generate_noise_masks``, sampling and applying it in one stage."""

    def add_noise(image: np.ndarray, image_key: object) -> dict:
        noisy, stats = noise.apply(image, image_key)
        return {"image": noisy, **stats}

    return map_images(
        images,
        add_noise,
        f"image {RASTER}, {BINARISATION_STATS_SCHEMA}, budget bigint, blackened bigint",
        [key],
    )


def apply_noise_masks(images: DataFrame, masks: DataFrame, key: str) -> DataFrame:
    """Set the pixels listed in ``masks`` to black. Each mask must fit within its image's bounds."""

    def apply_mask(image: np.ndarray, coords: list | None) -> dict:
        x, y = np.array(coords or [], dtype=int).reshape(-1, 2).T
        if ((x < 0) | (y < 0) | (x >= image.shape[1]) | (y >= image.shape[0])).any():
            raise ImageError("mask does not fit the image")
        noisy = pixels.set_pixels_black(image, x, y)
        return {
            "image": noisy,
            "blackened": np.atleast_3d(noisy != image).any(axis=2).sum(),
        }

    mask_coords = masks.groupBy(key).agg(
        F.flatten(F.collect_set(F.array("x", "y"))).alias("specks")
    )
    joined = images.join(mask_coords.hint("merge"), key, "left")
    return map_images(
        joined, apply_mask, f"image {RASTER}, blackened bigint", ["specks"]
    ).drop("specks")


def rank_by_sharpness(images: DataFrame, key: str) -> DataFrame:
    """Rank images by mean absolute channel difference from a blurred copy. Flat or out-of-focus images rank last."""

    def measure_sharpness(image: np.ndarray) -> dict:
        abs_diff = np.abs(image.astype(np.int16) - pixels.blur(image))
        diff_sum = int(abs_diff.sum()) * (3 if image.ndim == 2 else 1)
        sharpness = diff_sum / (3 * image.shape[0] * image.shape[1])
        return {
            "change_sum": diff_sum,
            "max_change": abs_diff.max(),
            "sharpness": sharpness,
        }

    scores = measure_images(
        images, measure_sharpness, "change_sum bigint, max_change int, sharpness double"
    )
    return with_global_row_number(
        materialise(scores), [F.desc("sharpness"), F.asc(key)]
    )


def find_bright_regions(images: DataFrame) -> DataFrame:
    """Return the area and bounding box of each connected component of pixels above the image's median."""
    schema = "region_id bigint, area bigint, min_x int, min_y int, max_x int, max_y int"
    return explode_images(
        images, lambda image: pixels.find_white_regions(pixels.binarise(image)), schema
    )
