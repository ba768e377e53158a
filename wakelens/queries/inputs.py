"""Readers that prepare the tables in a data folder as inputs for operators and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakelens.operators.positions import valid_positions
from wakelens.sources.archive import restore_csv_files, restore_folder
from wakelens.sources.dataset import read_image_table, read_table


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_positions(read_table(spark, data_dir, "ais_reports"))


def read_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_image_table(spark, data_dir, "image_rasters").select(
        "image_id", "image"
    )


def read_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_image_table(spark, data_dir, "specimen_files").select(
        "file_name", "content"
    )


def restore_csv_feed(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV files archived in ``ais_csv_lines`` to a folder and return its path."""
    return restore_csv_files(read_table(spark, data_dir, "ais_csv_lines"))


def restore_image_files(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Restore the files archived in ``table_name`` to a folder and return its file listing."""
    return restore_folder(read_table(spark, data_dir, table_name))
