"""Streaming jobs for incoming images. The input is a collection in any form, with ``file_name`` and ``modified_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelens.functions.times import HOUR_S, period_start
from wakelens.kernels.corners import Detector
from wakelens.operators.keypoints import count_keypoints
from wakelens.plans.image_files import filter_collection
from wakelens.sources.dataset import repartition_if_needed
from wakelens.sources.stored import UpdateId
from wakelens.streaming.job import TableStreamJob


class ImageBinarisationJob(TableStreamJob):
    """Writes a binarised copy of each image under ``output_root`` and upserts one manifest row per file name."""

    def __init__(self, spark: SparkSession, location: str, output_root: str):
        super().__init__(spark, location)
        self.output_root = output_root
        schema = "file_name string, error string, out_path string, threshold int, digest string"
        self.manifest = self.table("manifest", schema, ["file_name"])

    def apply(self, batch_df: DataFrame, update_id: UpdateId) -> None:
        if not self.manifest.has(update_id):
            self.manifest.upsert(
                filter_collection(
                    repartition_if_needed(batch_df),
                    self.output_root,
                    ["black_and_white"],
                ),
                update_id,
            )

    def result(self) -> DataFrame:
        return self.manifest.read()


class KeypointMonitorJob(TableStreamJob):
    """Computes hourly health metrics for an inspection camera.

    Each batch appends its own partial counts, so late files are never dropped.
    """

    def __init__(
        self, spark: SparkSession, location: str, detector: Detector = Detector()
    ):
        super().__init__(spark, location)
        self.detector = detector
        counts_schema = "files bigint, unreadable bigint, blank bigint, keypoints bigint, max_keypoints bigint"
        self.counts = self.table("counts", f"hour_start_s bigint, {counts_schema}")

    def apply(self, batch_df: DataFrame, update_id: UpdateId) -> None:
        if self.counts.has(update_id):
            return
        n_keypoints = F.coalesce("keypoints", F.lit(0))
        counts = (
            count_keypoints(repartition_if_needed(batch_df), self.detector)
            .groupBy(
                period_start(F.unix_seconds("modified_at"), HOUR_S).alias(
                    "hour_start_s"
                )
            )
            .agg(
                F.count("*").alias("files"),
                F.count("error").alias("unreadable"),
                F.count_if(F.col("keypoints") == 0).alias("blank"),
                F.sum(n_keypoints).alias("keypoints"),
                F.max(n_keypoints).alias("max_keypoints"),
            )
        )
        self.counts.append(counts, update_id)

    def result(self) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("files", "unreadable", "blank", "keypoints")
        ]
        return (
            self.counts.read()
            .groupBy("hour_start_s")
            .agg(*sums, F.max("max_keypoints").alias("max_keypoints"))
        )
