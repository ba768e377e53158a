"""File metadata, format detection and new-file discovery for flat folders."""

from __future__ import annotations

import time
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wakelens.functions.images import (
    get_file_extension,
    detect_format_from_content,
    detect_format_from_extension,
)
from wakelens.kernels.pixels import ImageError
from wakelens.operators.batches import map_batches
from wakelens.scratch import materialise
from wakelens.session import get_shuffle_partitions
from wakelens.sources.listing import list_folder
from wakelens.sources.storage import Folder

_ARRIVALS_SCHEMA = (
    "folder string, file_name string, modified_at timestamp, format string"
)
_FILE_METADATA_SCHEMA = pa.schema(
    {
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "head": pa.binary(),
    }
)
_SIGNATURE_LENGTH = 8
_MAX_FILE_AGE = "3650000d"


def build_folder_inventory(listing: DataFrame) -> DataFrame:
    """Return each file's size, format (from magic bytes) and whether its extension matches, without decoding it."""
    metadata_df = _with_file_metadata(listing.select("folder", "file_name"))
    return metadata_df.select(
        "file_name",
        "_details.n_bytes",
        get_file_extension().alias("extension"),
        "format",
    ).withColumn(
        "name_matches",
        F.col("format").eqNullSafe(detect_format_from_extension("extension")),
    )


def with_formats(listing: DataFrame) -> DataFrame:
    """Add a ``format`` column detected from each file's magic bytes."""
    return _with_file_metadata(listing).drop("_details")


def read_file_bytes(entry: dict, n_bytes: int | None = None) -> bytes:
    """Read a listed file, raising ``ImageError`` if it is missing or access is denied.

    Other I/O errors may be transient, so they fail the task and let Spark retry it.
    """
    try:
        return _open_folder(entry["folder"]).read(entry["file_name"], n_bytes)
    except (FileNotFoundError, PermissionError) as error:
        raise ImageError("file cannot be opened") from error


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader for files of any age. By default, Spark ignores files over a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class FolderWatch:
    """Stream the files that arrive in a folder, including hidden files, emitting each file name once.

    ``poll`` appends new file names to a Parquet arrivals table under ``state_location``, and ``stream`` reads
    from that table. A file is considered ready once it has not been modified for ``settle_s`` seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        state_location: str,
        settle_s: float = 5,
    ):
        self.spark, self.settle_s = spark, settle_s
        self.folder = Folder(location)
        self.state = Folder(state_location)
        self.arrivals = self.state.child("arrivals")
        self.arrivals.create()

    def poll(self) -> None:
        seen_files = self.spark.read.schema(_ARRIVALS_SCHEMA).parquet(
            self.arrivals.location
        )
        listing = list_folder(
            self.spark, self.folder.location, self.state.uri("listing")
        )
        new_files = _with_file_metadata(
            listing.join(seen_files, "file_name", "anti")
        ).select("*", "_details.modified_at")
        if self.settle_s:
            new_files = new_files.filter(
                F.col("modified_at")
                <= F.timestamp_seconds(F.lit(time.time() - self.settle_s))
            )
        ready_files = materialise(new_files.select(*seen_files.columns))
        if not ready_files.isEmpty():
            self.receive(ready_files)

    def receive(self, ready_files: DataFrame) -> None:
        ready_files.write.mode("append").parquet(self.arrivals.location)

    def stream(self) -> DataFrame:
        """Return a streaming file listing with ``modified_at``, repartitioned for parallelism despite its small size."""
        arrivals = (
            build_file_stream_reader(self.spark)
            .schema(_ARRIVALS_SCHEMA)
            .parquet(self.arrivals.location)
        )
        return arrivals.repartition(get_shuffle_partitions(self.spark), "file_name")


@lru_cache(maxsize=64)
def _open_folder(location: str) -> Folder:
    return Folder(location)


def _with_file_metadata(listing: DataFrame) -> DataFrame:
    """Add ``format`` and a ``_details`` struct whose ``n_bytes`` and ``modified_at`` are null for unreadable files."""

    def read_metadata(entry: dict) -> dict:
        try:
            signature = read_file_bytes(entry, _SIGNATURE_LENGTH)
            info = _open_folder(entry["folder"]).describe(entry["file_name"])
        except ImageError:
            return {}
        return {"n_bytes": info.size, "modified_at": info.mtime, "head": signature}

    def append_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = [
                read_metadata(entry)
                for entry in batch.select(["folder", "file_name"]).to_pylist()
            ]
            yield batch.append_column(
                "_details", pa.array(metadata, pa.struct(_FILE_METADATA_SCHEMA))
            )

    metadata_schema = StructType.fromDDL(
        "_details struct<n_bytes bigint, modified_at timestamp, head binary>"
    )
    metadata_df = map_batches(
        listing,
        append_metadata,
        StructType(listing.schema.fields + metadata_schema.fields),
    )
    return metadata_df.withColumn("format", detect_format_from_content("_details.head"))
