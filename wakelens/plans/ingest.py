"""Ingest daily CSV files into a position table, quarantining rows that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakelens.functions.times import utc_day
from wakelens.operators.positions import with_rejection_reason
from wakelens.sources.ais_csv import Paths, list_delivery_files, read_reports
from wakelens.sources.stored import VersionedTable

POSITIONS_SCHEMA = "file_name string, mmsi string, epoch_s bigint, lat float, lon float, mobile_type string, report_day date"


class PositionWarehouse:
    """A position table partitioned by UTC report day and a quarantine table. Each input row is in exactly one.

    They are the ``area=positions`` and ``area=quarantine`` partitions of one store. A load therefore parses its files
    once, needs no shuffle, and updates both tables atomically.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = f"{POSITIONS_SCHEMA}, ts_text string, reason string, area string"
        self.store = VersionedTable(
            spark,
            location,
            schema,
            keys=["file_name"],
            partition_by=["area", "report_day"],
        )

    def load(self, paths: Paths) -> None:
        """Load CSV files. Reloading a file name replaces only that file's rows, across all partitions."""
        spark = self.store.spark
        is_valid = F.col("reason").isNull()
        reports = with_rejection_reason(read_reports(spark, paths)).withColumns(
            {
                "area": F.when(is_valid, "positions").otherwise("quarantine"),
                "report_day": F.when(is_valid, utc_day("epoch_s")),
                "ts_text": F.when(~is_valid, F.col("ts_text")),
            }
        )
        self.store.upsert(reports, replaced=list_delivery_files(spark, paths))

    def positions(self) -> DataFrame:
        return (
            self.store.read()
            .filter("area = 'positions'")
            .select(*StructType.fromDDL(POSITIONS_SCHEMA).names)
        )

    def quarantine(self) -> DataFrame:
        rejected = self.store.read().filter("area = 'quarantine'")
        return rejected.select(
            "file_name", "reason", "ts_text", "mobile_type", "mmsi", "lat", "lon"
        )

    def summary(self) -> DataFrame:
        """Count stored rows and distinct vessels per file and outcome."""
        return (
            self.store.read()
            .groupBy(
                "file_name", F.coalesce("reason", F.lit("stored")).alias("outcome")
            )
            .agg(
                F.count("*").alias("n_lines"), F.count_distinct("mmsi").alias("vessels")
            )
        )
