"""Replay Parquet tables as file streams to backfill a streaming job from historical data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from wakelens.scratch import new_scratch_path
from wakelens.sources.dataset import split_by_day
from wakelens.sources.folders import build_file_stream_reader
from wakelens.sources.storage import Folder


def replay_as_stream(df: DataFrame, location: str, batches: int = 3) -> DataFrame:
    """Replay ``df``, which was read from ``location``, as an unordered stream of about ``batches`` micro-batches.

    The table is streamed in place if it has enough files. Otherwise it is first copied to a scratch path as
    smaller files.
    """
    if _count_files(df.sparkSession, location) < batches:
        location = new_scratch_path(df.sparkSession, "replay")
        n_files = batches * max(1, df.rdd.getNumPartitions())
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            location
        )
    return _stream_files(df, location, batches)


def replay_in_order(
    df: DataFrame, date_col: str, batches: int | None = None
) -> DataFrame:
    """Replay ``df`` as a stream in ascending order of ``date_col``.

    The file source orders files by modification time, so the days are written sequentially. ``batches`` defaults
    to the number of days.
    """
    location = new_scratch_path(df.sparkSession, "replay")
    dfs_by_day = split_by_day(df, date_col)
    Folder(location).create()
    for day_df in dfs_by_day.values():
        day_df.write.mode("append").parquet(location)
    return _stream_files(df, location, batches or max(1, len(dfs_by_day)))


def files_per_batch(spark: SparkSession, location: str, batches: int) -> int:
    """Return the number of files per trigger needed to read ``location`` in about ``batches`` micro-batches."""
    return max(1, math.ceil(_count_files(spark, location) / batches))


def _count_files(spark: SparkSession, location: str) -> int:
    return spark.read.format("binaryFile").load(location).count()


def _stream_files(df: DataFrame, location: str, batches: int) -> DataFrame:
    spark = df.sparkSession
    return (
        build_file_stream_reader(spark, files_per_batch(spark, location, batches))
        .schema(df.schema)
        .parquet(location)
    )
