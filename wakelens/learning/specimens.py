"""Classify specimen varieties using shape, intensity and keypoint features."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from wakelens.kernels import pixels
from wakelens.kernels.corners import Detector
from wakelens.learning.classifiers import (
    ClassificationResult,
    evaluate,
    is_held_out,
    predict_labels,
)
from wakelens.operators.images import measure_images
from wakelens.operators.keypoints import get_consistent_labels

_FEATURES = (
    "roundness",
    "length",
    "breadth",
    "coverage",
    "brightness",
    "contrast",
    "keypoint_rate",
    "keypoint_score",
)


def classify_varieties(
    images: DataFrame, labels: DataFrame, label_col: str = "variety"
) -> ClassificationResult:
    """Predict the variety of every readable image, assuming a bright specimen on a dark background."""
    examples = (
        measure_images(
            images, _extract_features, ", ".join(f"{name} double" for name in _FEATURES)
        )
        .join(
            get_consistent_labels(labels, label_col).withColumnRenamed(
                label_col, "label"
            ),
            "file_name",
            "left",
        )
        .withColumn("held_out", is_held_out("file_name"))
    )
    model = LogisticRegression(regParam=0.002, maxIter=30, tol=1e-4)
    return evaluate(predict_labels(examples, _FEATURES, model), "specimen varieties")


def _extract_features(image: np.ndarray) -> dict[str, float]:
    """Extract features that are invariant to image resolution and to the specimen's position and rotation."""
    grey = pixels.to_grey(image)
    blurred = pixels.blur(grey)
    background, peak = np.percentile(blurred, [5, 99])
    y, x = np.nonzero(blurred >= background + (peak - background) / 4)
    breadth, length = np.sqrt(
        np.linalg.eigvalsh(np.cov([x, y], bias=True) + np.eye(2) / 12) / grey.size
    )
    scores = Detector().keypoints(grey)["score"]
    shape = (breadth / length, min(length, 0.5), breadth, len(x) / grey.size)
    intensity = (grey[y, x].mean() / 255, grey[y, x].std() / 255)
    texture = (len(scores) / len(x), scores.sum() / max(len(scores), 1) / 255)
    return dict(zip(_FEATURES, (*shape, *intensity, *texture)))
