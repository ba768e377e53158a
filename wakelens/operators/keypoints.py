"""FAST keypoints of a collection, as tables. ``x`` is the column and ``y`` the row, from 0 at the top left."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelens.functions.images import RASTER
from wakelens.kernels import pixels
from wakelens.kernels.corners import (
    BORDER,
    Detector,
    blend_colour,
    get_ring_offsets,
    render_keypoint_mask,
)
from wakelens.operators.images import explode_images, map_images, measure_images

KEYPOINT_SCHEMA = "x int, y int, score int"


def detect_keypoints(images: DataFrame, detector: Detector = Detector()) -> DataFrame:
    """One row per keypoint of each readable image."""
    return explode_images(images, detector.keypoints, KEYPOINT_SCHEMA)


def with_keypoints(images: DataFrame, detector: Detector = Detector()) -> DataFrame:
    """One row per readable image, with its ``keypoints`` as an array."""
    schema = f"keypoints array<struct<{KEYPOINT_SCHEMA}>>"
    return measure_images(
        images, lambda image: {"keypoints": detector.keypoints(image)}, schema
    )


def count_keypoints(images: DataFrame, detector: Detector = Detector()) -> DataFrame:
    """One row per image, readable or not, with its number of ``keypoints``."""
    return map_images(
        images,
        lambda image: {"keypoints": len(detector.keypoints(image)["x"])},
        "keypoints bigint",
    )


def detect_by_pattern(
    images: DataFrame, patterns: Sequence[str], detector: Detector = Detector()
) -> DataFrame:
    """The keypoints under each of several ring patterns, from one pass over the pixels."""
    detectors = [replace(detector, pattern=pattern) for pattern in patterns]

    def detect(image: np.ndarray) -> dict:
        grey = pixels.to_grey(image)
        found = [each.keypoints(grey) for each in detectors]
        pattern = np.repeat(
            np.arange(len(found)), [len(keypoints["x"]) for keypoints in found]
        )
        return {
            "pattern": pattern,
            **{
                name: np.concatenate([each[name] for each in found])
                for name in found[0]
            },
        }

    keypoints = explode_images(images, detect, f"pattern int, {KEYPOINT_SCHEMA}")
    return keypoints.withColumn("pattern", F.get(F.lit(list(patterns)), "pattern"))


def draw_keypoints(
    images: DataFrame, detector: Detector = Detector(), smooth: bool = False
) -> DataFrame:
    """Colour rasters with a blue circle round every keypoint."""

    def draw(image: np.ndarray) -> dict:
        found = detector.keypoints(image)
        cover = render_keypoint_mask(image.shape, found["x"], found["y"], smooth)
        return {
            "image": blend_colour(image, cover),
            "keypoints": len(found["x"]),
            "marked_pixels": np.count_nonzero(cover),
        }

    return map_images(
        images, draw, f"image {RASTER}, keypoints bigint, marked_pixels bigint"
    )


def sweep_thresholds(
    images: DataFrame, thresholds: Sequence[int] = (5, 10, 20, 40, 80)
) -> DataFrame:
    """Corners and keypoints per image and threshold.

    Raising the threshold removes only neighbours that a surviving corner outscores anyway, so one detection at
    the lowest threshold answers them all.
    """
    detector = Detector(threshold=min(thresholds))
    levels = np.array(thresholds)

    def count(image: np.ndarray) -> dict:
        found = detector.corners(image)
        passes = found["score"] >= levels[:, None]
        return {
            "threshold": levels,
            "corners": passes.sum(axis=1),
            "keypoints": passes[:, found["peak"]].sum(axis=1),
        }

    return explode_images(
        images, count, "threshold int, corners bigint, keypoints bigint"
    )


def top_k_keypoints(
    images: DataFrame, k: int = 20, detector: Detector = Detector()
) -> DataFrame:
    """Each image's ``k`` best keypoints, by score, then row, then column, with their ``place`` from 1."""

    def select(image: np.ndarray) -> dict:
        found = detector.keypoints(image)
        best = np.lexsort((found["x"], found["y"], -found["score"]))[:k]
        return {
            "place": np.arange(1, len(best) + 1),
            **{name: values[best] for name, values in found.items()},
        }

    return explode_images(images, select, f"place int, {KEYPOINT_SCHEMA}")


def measure_blur_repeatability(
    images: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Keypoints before and after a blur, and the ``survivors`` that reappear within one pixel."""

    def compare(image: np.ndarray) -> dict:
        grey = pixels.to_grey(image)
        before = detector.keypoints(grey)
        after = detector.keypoints(pixels.blur(grey))
        near = np.zeros(grey.shape, dtype=bool)
        for dx, dy in [(0, 0), *get_ring_offsets("5_8")]:
            near[after["y"] + dy, after["x"] + dx] = True
        survivors = near[before["y"], before["x"]].sum()
        return {
            "n_before": len(before["x"]),
            "n_after": len(after["x"]),
            "survivors": survivors,
        }

    return measure_images(
        images, compare, "n_before bigint, n_after bigint, survivors bigint"
    )


def count_by_scale(images: DataFrame, detector: Detector = Detector()) -> DataFrame:
    """Keypoints on every level of each image's Gaussian pyramid that is large enough to have an interior."""

    def descend(image: np.ndarray) -> dict:
        levels, grey = [], pixels.to_grey(image)
        while min(grey.shape) > 2 * BORDER:
            levels.append(
                (
                    len(levels),
                    grey.shape[1],
                    grey.shape[0],
                    len(detector.keypoints(grey)["x"]),
                )
            )
            grey = pixels.pyramid_down(grey)
        return dict(
            zip(
                ("level", "width", "height", "keypoints"),
                np.array(levels, dtype=int).reshape(-1, 4).T,
            )
        )

    return explode_images(
        images, descend, "level int, width int, height int, keypoints bigint"
    )


def get_consistent_labels(labels: DataFrame, label: str) -> DataFrame:
    """One row per ``file_name`` whose non-null labels are all the same."""
    spans = labels.groupBy("file_name").agg(
        F.min(label).alias(label), F.max(label).alias("highest")
    )
    return spans.filter(F.col(label) == F.col("highest")).drop("highest")


def density_by_label(
    images: DataFrame,
    labels: DataFrame,
    label: str,
    cells: int = 8,
    detector: Detector = Detector(),
) -> DataFrame:
    """Where keypoints fall on a ``cells`` by ``cells`` grid over the image, and how strong they are, per label.

    Each image is reduced to its grid before the join. Empty cells take part in the aggregate, so that the number
    of rows in a group is the label's number of images.
    """

    def tally(image: np.ndarray) -> dict:
        found = detector.keypoints(image)
        cell = (
            cells * found["y"] // image.shape[0] * cells
            + cells * found["x"] // image.shape[1]
        )
        score_sum = np.bincount(cell, found["score"], cells**2).astype(np.int64)
        return {
            "grid": {"n": np.bincount(cell, minlength=cells**2), "score_sum": score_sum}
        }

    grids = measure_images(
        images, tally, "grid array<struct<n bigint, score_sum bigint>>"
    )
    return (
        grids.join(get_consistent_labels(labels, label), "file_name", "left")
        .select(label, F.posexplode("grid").alias("cell", "found"))
        .groupBy(label, "cell")
        .agg(
            F.sum("found.n").alias("keypoints"),
            F.sum("found.score_sum").alias("scores"),
            F.count("*").alias("files"),
        )
        .filter("keypoints > 0")
        .selectExpr(
            label,
            f"int(cell DIV {cells}) AS cell_y",
            f"cell % {cells} AS cell_x",
            "keypoints",
            "scores / keypoints AS mean_score",
            "keypoints / files AS per_image",
        )
    )
