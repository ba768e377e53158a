"""Training and holdout evaluation shared by all classifiers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import Classifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelens.scratch import materialise

log = logging.getLogger(__name__)

MAX_CLASSES = 1000

_METRICS = {
    "accuracy": "avg(int(predicted <=> label))",
    "F1": "try_divide(2 * count_if(predicted AND label), count_if(predicted) + count_if(label))",
}


@dataclass(frozen=True)
class ClassificationResult:
    """The ``predictions`` for all examples and the ``score`` on the labelled held-out examples, if any."""

    predictions: DataFrame
    metric: str
    score: float | None
    n_held_out: int


def is_held_out(key_col: str) -> Column:
    """Flag a quarter of the keys as held out, using a hash so the split is reproducible across runs and engines."""
    return F.md5(key_col).substr(1, 1).isin("0", "1", "2", "3")


def build_random_forest(max_depth: int = 7) -> RandomForestClassifier:
    """Build a random forest with feature subsampling but no bootstrapping, so row order does not affect the model."""
    return RandomForestClassifier(
        numTrees=24, maxDepth=max_depth, bootstrap=False, minInstancesPerNode=2, seed=7
    )


def predict_labels(
    examples: DataFrame, feature_cols: Sequence[str], classifier: Classifier
) -> DataFrame:
    """Train on rows that have a ``label`` and are not ``held_out``, then replace the features with ``predicted``.

    Null features are imputed as -1. If there are no training rows, ``predicted`` is null.
    """
    feature_array = F.array(
        *[F.coalesce(F.col(name).cast("double"), F.lit(-1.0)) for name in feature_cols]
    )
    examples = materialise(
        examples.withColumn("features", array_to_vector(feature_array)).drop(
            *feature_cols
        )
    )
    training = examples.filter("label IS NOT NULL AND NOT held_out")
    classes = sorted(
        label for (label,) in training.select("label").distinct().take(MAX_CLASSES + 1)
    )
    if len(classes) > MAX_CLASSES:
        raise ValueError(
            f"the labels have more than {MAX_CLASSES} distinct values, so they are not classes"
        )
    if len(classes) < 2:
        constant_label = F.lit(classes[0] if classes else None).cast(
            examples.schema["label"].dataType
        )
        return examples.withColumn("predicted", constant_label).drop("features")

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    label_idx = (F.array_position(F.lit(classes), F.col("label")) - 1.0).alias(
        "label", metadata=label_metadata
    )
    model = classifier.fit(training.select("features", label_idx))
    predicted = F.get(F.lit(classes), F.col("prediction").cast("int")).alias(
        "predicted"
    )
    return (
        model.transform(examples).select(*examples.columns, predicted).drop("features")
    )


def evaluate(
    predictions: DataFrame, task_name: str, metric: str = "accuracy"
) -> ClassificationResult:
    """Score the labelled held-out rows by ``accuracy`` or, for boolean labels, ``F1``, and log the result."""
    predictions = materialise(predictions)
    held_out = predictions.filter("held_out AND label IS NOT NULL")
    score, n_held_out = held_out.selectExpr(_METRICS[metric], "count(*)").first()
    log.info(
        "%s: %s is %s on %d held-out examples", task_name, metric, score, n_held_out
    )
    return ClassificationResult(predictions, metric, score, n_held_out)
