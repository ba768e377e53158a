"""Schemas, readers and partitioning helpers for a data directory of named Parquet tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from wakelens.functions.columns import ColumnOrName, column
from wakelens.functions.images import RASTER
from wakelens.scratch import new_scratch_path
from wakelens.sources.storage import Folder

_SPLIT_DAY_COLUMN = "split_day"
_FILES_SCHEMA = "file_name string, modified_at timestamp, content binary"

TABLE_SCHEMAS = {
    "ais_reports": (
        "ts_text string, mobile_type string, mmsi string, lat float, lon float,"
        " nav_status string, ship_type string, file_day date"
    ),
    "ais_csv_lines": "file_name string, line_no bigint, line_text string",
    "supplied_legs": "leg_id bigint, start_s bigint, end_s bigint, lat1 float, lon1 float, lat2 float, lon2 float",
    "image_files": _FILES_SCHEMA,
    "photo_files": _FILES_SCHEMA,
    "camera_files": _FILES_SCHEMA,
    "specimen_files": _FILES_SCHEMA,
    "specimen_labels": "file_name string, variety string",
    "image_rasters": f"image_id bigint, file_name string, loaded_at timestamp, image {RASTER}",
}


def table_location(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_location(data_dir, table_name)
    )


def read_image_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an image table with enough partitions to process images on all cores."""
    return repartition_if_needed(read_table(spark, data_dir, table_name))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions; otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def collect_distinct_days(df: DataFrame, date_col: ColumnOrName) -> list[datetime.date]:
    """Collect the sorted, distinct non-null dates. The result size is bounded by the date range, not the row count."""
    return sorted(
        date for (date,) in df.select(date_col).distinct().collect() if date is not None
    )


def split_by_day(
    df: DataFrame, date_col: ColumnOrName
) -> dict[datetime.date, DataFrame]:
    """Return one DataFrame per date, in date order. The input is computed once into a date-partitioned copy."""
    folder = Folder(new_scratch_path(df.sparkSession, "days"))
    dated_df = df.withColumn(_SPLIT_DAY_COLUMN, column(date_col))
    dated_df.dropna(subset=_SPLIT_DAY_COLUMN).write.partitionBy(
        _SPLIT_DAY_COLUMN
    ).parquet(folder.location)
    reader = df.sparkSession.read.schema(df.schema)
    return {
        date: reader.parquet(folder.uri(f"{_SPLIT_DAY_COLUMN}={date}"))
        for date in list_partition_days(folder)
    }


def list_partition_days(folder: Folder) -> list[datetime.date]:
    """Return the sorted partition dates of a table partitioned by a single date column."""
    partition_values = (name.partition("=")[2] for name in folder.subfolder_names())
    return sorted(
        datetime.date.fromisoformat(value) for value in partition_values if value
    )
