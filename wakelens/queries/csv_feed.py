"""Queries over the daily CSV files archived in the ``ais_csv_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakelens.plans.ingest import PositionWarehouse
from wakelens.plans.routes import find_longest_route, upsert_file_winners
from wakelens.queries.inputs import restore_csv_feed
from wakelens.scratch import new_scratch_path
from wakelens.sources.ais_csv import read_reports


def longest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vessel that travelled furthest across all files, excluding overspeed legs."""
    return find_longest_route(spark, restore_csv_feed(spark, data_dir))


def longest_route_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the longest route in each daily file and return the resulting table."""
    return upsert_file_winners(
        spark, restore_csv_feed(spark, data_dir), new_scratch_path(spark, "winners")
    )


def ais_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every CSV line into five typed fields, without validation."""
    return read_reports(spark, restore_csv_feed(spark, data_dir))


def ais_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into position and quarantine tables, and return row counts per file and outcome."""
    warehouse = PositionWarehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load(restore_csv_feed(spark, data_dir))
    return warehouse.summary()
