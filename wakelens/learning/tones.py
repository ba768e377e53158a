"""Cluster images by their grey-level histograms."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelens.kernels import pixels
from wakelens.operators.images import measure_images
from wakelens.scratch import materialise

NUM_TONE_BINS = 16

_ROUNDING_TOLERANCE = 1e-24


def cluster_by_tone(images: DataFrame, k: int = 8, restarts: int = 4) -> DataFrame:
    """Assign each readable image a zero-based ``cluster`` and its ``sq_distance`` from the cluster centroid.

    Images are clustered on their normalised 16-bin grey-level histograms. There are ``k`` clusters, unless there are
    fewer distinct histograms. K-means only finds local optima, so the best of ``restarts`` runs is used.
    """

    def compute_histogram(image: np.ndarray) -> dict:
        counts = pixels.histogram(image).reshape(NUM_TONE_BINS, -1).sum(axis=1)
        return {"profile": counts / counts.sum()}

    histograms = materialise(
        measure_images(images, compute_histogram, "profile array<double>")
    )
    if histograms.isEmpty():
        return histograms.withColumns(
            {"cluster": F.lit(0), "sq_distance": F.lit(0.0)}
        ).drop("profile")
    vectors = histograms.withColumn("features", array_to_vector("profile"))
    assignments = (
        _fit_best_model(vectors, k, restarts).transform(vectors).drop("features")
    )
    while True:
        assignments, n_clusters = _compute_centroid_distances(assignments)
        outlier = (
            None
            if n_clusters == k
            else assignments.orderBy(F.desc("sq_distance"), "profile").first()
        )
        if outlier is None or outlier["sq_distance"] < _ROUNDING_TOLERANCE:
            return assignments.drop("profile")
        # K-means can leave a cluster empty; seed a new one with the histogram farthest from its centroid.
        is_outlier = F.col("profile") == F.lit(outlier["profile"])
        assignments = assignments.withColumn(
            "cluster", F.when(is_outlier, n_clusters).otherwise(F.col("cluster"))
        )


def _fit_best_model(vectors: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Return the lowest-cost model. Restarts run concurrently because each is a long series of short Spark jobs."""

    def fit(seed: int) -> KMeansModel:
        # The block solver, which Spark picks for dense data, fails if there are fewer distinct points than k.
        return KMeans(
            k=k, seed=seed, maxIter=30, tol=1e-3, solver="row", predictionCol="cluster"
        ).fit(vectors)

    with ThreadPoolExecutor(restarts) as pool:
        futures = [
            pool.submit(inheritable_thread_target(vectors.sparkSession)(fit), seed)
            for seed in range(restarts)
        ]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )


def _compute_centroid_distances(assignments: DataFrame) -> tuple[DataFrame, int]:
    """Renumber the non-empty clusters from 0 and add each histogram's squared distance from its exact centroid."""
    centroid = F.array(
        *[F.avg(F.col("profile")[bin_index]) for bin_index in range(NUM_TONE_BINS)]
    )
    clusters, centroids = zip(
        *sorted(assignments.groupBy("cluster").agg(centroid).collect())
    )
    cluster = F.array_position(F.lit(list(clusters)), F.col("cluster")).cast("int") - 1
    sq_diffs = F.zip_with(
        "profile",
        F.get(F.lit(list(centroids)), "cluster"),
        lambda x, mean: (x - mean) ** 2,
    )
    sq_distance = F.aggregate(sq_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assignments.withColumn("cluster", cluster).withColumn(
        "sq_distance", sq_distance
    ), len(clusters)
