"""Jobs that write rasters and keypoints to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelens.functions.times import DAY_S, date_literal, utc_day
from wakelens.kernels.corners import Detector
from wakelens.operators.keypoints import KEYPOINT_SCHEMA, with_keypoints
from wakelens.operators.loads import get_latest_loads
from wakelens.scratch import materialise
from wakelens.sources.dataset import (
    collect_distinct_days,
    split_by_day,
    repartition_if_needed,
)
from wakelens.sources.storage import Folder
from wakelens.sources.stored import VersionedTable, UpdateId


def store_rasters(rasters: DataFrame, location: str) -> DataFrame:
    """Write ``rasters``, including failed rows, to a new Parquet table at ``location`` and read it back.

    Raises an error if the table already exists, to avoid overwriting it or appending duplicate pixel data.
    """
    location = Folder(location).location
    rasters.write.parquet(location)
    return rasters.sparkSession.read.schema(rasters.schema).parquet(location)


class KeypointIndex:
    """Incremental index of the ``keypoints`` in each file's latest load, with that load's metadata in ``files``."""

    def __init__(
        self, spark: SparkSession, location: str, detector: Detector = Detector()
    ):
        files_schema = (
            "file_name string, image_id bigint, loaded_at timestamp, loads bigint"
        )
        self.detector = detector
        self.files = VersionedTable(
            spark, f"{location}/files", files_schema, ["file_name"], compact_after=32
        )
        self.keypoints = VersionedTable(
            spark,
            f"{location}/keypoints",
            f"file_name string, {KEYPOINT_SCHEMA}",
            ["file_name"],
            compact_after=32,
        )

    def apply(self, rasters: DataFrame) -> None:
        """Apply each UTC day of ``loaded_at`` that has not been applied yet.

        Days may arrive in any order, but each must be complete because it is never reprocessed.
        """
        load_day = utc_day(F.unix_seconds("loaded_at"))
        pending_days = [
            date
            for date in collect_distinct_days(rasters, load_day)
            if not self.files.has(UpdateId(f"loads of {date}"))
        ]
        if not pending_days:
            return
        # The range predicate is pushed down to the scan, skipping pixel data for earlier days. The rest is read once.
        start_ts = F.timestamp_seconds(
            F.unix_date(date_literal(pending_days[0])).cast("long") * DAY_S
        )
        loads = rasters.filter(
            (F.col("loaded_at") >= start_ts)
            & load_day.isin([date_literal(date) for date in pending_days])
        )
        detections = with_keypoints(
            repartition_if_needed(
                loads.select("file_name", "image_id", "loaded_at", "image")
            ),
            self.detector,
        )
        for date, new_loads in split_by_day(detections, load_day).items():
            self._apply_loads(new_loads, UpdateId(f"loads of {date}"))

    def summary(self) -> DataFrame:
        """Return each file's latest load with the count and total score of its stored keypoints."""
        counts = (
            self.keypoints.read()
            .groupBy("file_name")
            .agg(F.count("*").alias("keypoints"), F.sum("score").alias("score_sum"))
        )
        files = self.files.read().drop("loaded_at")
        return files.join(counts, "file_name", "left").fillna(
            0, ["keypoints", "score_sum"]
        )

    def _apply_loads(self, new_loads: DataFrame, update_id: UpdateId) -> None:
        """Upsert each file's latest load, deduplicating after detection to avoid shuffling pixels by file name.

        ``files`` is written last, so an update interrupted between the two writes is reapplied on the next run.
        """
        existing = self.files.read().join(
            new_loads.select("file_name").distinct(), "file_name", "semi"
        )
        combined = new_loads.withColumn("loads", F.lit(1)).unionByName(
            existing, allowMissingColumns=True
        )
        latest = materialise(get_latest_loads(combined, "keypoints"))
        updated = latest.filter("keypoints IS NOT NULL")
        self.keypoints.upsert(
            updated.select("file_name", F.inline("keypoints")), replaced=updated
        )
        self.files.upsert(latest, update_id)
