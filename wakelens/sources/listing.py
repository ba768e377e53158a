"""File listings as DataFrames, paginated so that no process holds a full listing in memory.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and keep every name in
driver memory. A flat folder can only be listed sequentially; the files are read afterwards, in parallel.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakelens.scratch import new_scratch_path
from wakelens.session import get_shuffle_partitions
from wakelens.sources.storage import PARTIAL_PREFIX, Folder, resolve_hadoop_path

NAMES_PER_PAGE = 100_000

_LISTING_SCHEMA = "folder string, file_name string"


def list_folder(
    spark: SparkSession, location: str, staging_location: str | None = None
) -> DataFrame:
    """List a folder's files non-recursively as ``folder`` and ``file_name``, spread across the shuffle partitions.

    Listing pages are written to shared scratch storage. Callers that poll can reuse one ``staging_location``.
    """
    folder = Folder(location)
    if not folder.exists():
        raise FileNotFoundError(f"no such folder: {location}")
    return _materialize_listing(
        spark, _iter_folder_entries(spark, folder), staging_location
    )


def list_matching_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """List files matching the paths or globs, and files in matching folders, with the same schema as ``list_folder``."""
    return _materialize_listing(
        spark,
        (entry for pattern in patterns for entry in _iter_glob_entries(spark, pattern)),
    )


def iter_remote_file_names(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the file names in a folder using Hadoop's paginated iterator for HDFS and object stores."""
    fs, path = resolve_hadoop_path(spark.sparkContext, location)
    statuses = fs.listStatusIterator(path)
    while statuses.hasNext():
        if (status := statuses.next()).isFile():
            yield status.getPath().getName()


def _iter_folder_entries(
    spark: SparkSession, folder: Folder
) -> Iterator[tuple[str, str]]:
    if folder.mounted_path:
        # Bypass Hadoop's local file system, which hides checksum files and fails on names containing colons.
        entries = os.scandir(folder.mounted_path.encode())
        names = (
            entry.name.decode(errors="replace") for entry in entries if entry.is_file()
        )
    else:
        names = iter_remote_file_names(spark, folder.location)
    return (
        (folder.location, name) for name in names if not name.startswith(PARTIAL_PREFIX)
    )


def _iter_glob_entries(spark: SparkSession, pattern: str) -> Iterator[tuple[str, str]]:
    fs, path = resolve_hadoop_path(spark.sparkContext, Folder(pattern).location)
    if not (statuses := fs.globStatus(path)):
        raise FileNotFoundError(f"no such file or folder: {pattern}")
    for status in statuses:
        uri = status.getPath().toString()
        yield from (
            _iter_folder_entries(spark, Folder(uri))
            if status.isDirectory()
            else [tuple(uri.rsplit("/", 1))]
        )


def _materialize_listing(
    spark: SparkSession, entries: Iterable[tuple[str, str]], location: str | None = None
) -> DataFrame:
    staging_dir = Folder(location or new_scratch_path(spark, "listing"))
    page_paths = []
    staging_dir.create()
    for page_number, page in enumerate(batched(entries, NAMES_PER_PAGE)):
        pq.write_table(
            pa.table(list(zip(*page)), names=["folder", "file_name"]),
            buffer := io.BytesIO(),
        )
        staging_dir.write(f"page-{page_number}.parquet", buffer.getvalue())
        page_paths.append(staging_dir.uri(f"page-{page_number}.parquet"))
    return (
        spark.read.schema(_LISTING_SCHEMA)
        .parquet(*page_paths)
        .repartition(get_shuffle_partitions(spark), "folder", "file_name")
    )
