"""Decode JPEG photos in the JVM using Spark's image data source.

That source cannot read arbitrary file names and silently decodes truncated photos as if they were complete. Each
file is therefore validated first, and complete photos are staged in shared scratch storage under safe names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakelens.functions.images import detect_format_from_content
from wakelens.kernels import jpeg
from wakelens.kernels.pixels import ImageError
from wakelens.operators.batches import map_batches
from wakelens.operators.joins import MAX_BROADCAST_ROWS
from wakelens.scratch import materialise, new_scratch_path
from wakelens.sources.folders import read_file_bytes, with_formats
from wakelens.sources.storage import Folder

PHOTOS_PER_PAGE = 200_000

_STAGING_SCHEMA = pa.schema(
    {
        "_shelf": pa.string(),
        "_staged": pa.string(),
        "_orientation": pa.int32(),
        "_fault": pa.string(),
    }
)


def split_jpeg_files(files: DataFrame) -> tuple[DataFrame, Iterator[DataFrame]]:
    """Split a file listing or table of file contents into non-JPEG files and batches of decoded JPEGs.

    In each batch, ``folder`` or ``content`` is replaced by a ``photo`` struct with the decoded ``image``, its Exif
    ``orientation`` and a ``fault`` error message for incomplete files. The driver lists only one batch at a time.
    """
    if "content" in files.columns:
        payload, is_jpeg = "content", detect_format_from_content() == "jpeg"
    else:
        payload, is_jpeg = "folder", F.col("format") == "jpeg"
        files = files if "format" in files.columns else materialise(with_formats(files))
    non_jpeg_files, photos = (
        files.filter(condition) for condition in (~is_jpeg, is_jpeg)
    )
    if payload == "folder":
        non_jpeg_files = non_jpeg_files.drop("format")
        photos = photos.drop("format")
    return non_jpeg_files, _iter_photo_batches(photos, payload)


def _iter_photo_batches(photos: DataFrame, payload: str) -> Iterator[DataFrame]:
    if not photos.count():
        return
    spark = photos.sparkSession
    staging_dir = Folder(new_scratch_path(spark, "photos"))
    staged_df = materialise(_stage_photos(photos, payload, staging_dir))
    subdir_counts = staged_df.groupBy("_shelf").count().collect()
    batch_ids = (
        (running_total - 1) // PHOTOS_PER_PAGE
        for running_total in accumulate(n for _, n in subdir_counts)
    )
    for _, batch in groupby(subdir_counts, lambda _: next(batch_ids)):
        subdirs, counts = zip(*batch)
        batch_df = staged_df.filter(F.col("_shelf").isin(*subdirs))
        valid_df = batch_df.filter("_fault IS NULL").hint(
            "broadcast" if sum(counts) <= MAX_BROADCAST_ROWS else "merge"
        )
        images_df = spark.read.format("image").load(
            [staging_dir.uri(subdir) for subdir in subdirs]
        )
        decoded_df = images_df.select(
            F.col("_metadata.file_name").alias("_staged"), "image"
        ).join(valid_df, "_staged")
        photo_struct = F.struct(
            "image",
            F.col("_orientation").alias("orientation"),
            F.col("_fault").alias("fault"),
        )
        combined_df = decoded_df.unionByName(
            batch_df.filter("_fault IS NOT NULL"), allowMissingColumns=True
        )
        yield combined_df.withColumn("photo", photo_struct).drop(
            "image", *_STAGING_SCHEMA.names
        )


def _stage_photos(photos: DataFrame, payload: str, staging_dir: Folder) -> DataFrame:
    """Validate each photo and write the valid ones to the staging directory.

    Each task attempt uses its own subdirectory, so orphaned files from failed or duplicate attempts are never read.
    """
    passthrough_schema = photos.drop(payload).schema

    def stage_photo(subdir: str, row: dict) -> dict:
        try:
            content = row["content"] if payload == "content" else read_file_bytes(row)
            orientation = jpeg.inspect(content)
            staged_name = uuid.uuid4().hex
        except ImageError as error:
            return {"_shelf": subdir, "_fault": str(error)}
        staging_dir.child(subdir).write(staged_name, content)
        return {"_shelf": subdir, "_staged": staged_name, "_orientation": orientation}

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subdir = uuid.uuid4().hex
        staging_dir.child(subdir).create()
        for batch in batches:
            source_rows = batch.select(
                ["content"] if payload == "content" else ["folder", "file_name"]
            ).to_struct_array()
            results = pa.RecordBatch.from_pylist(
                [stage_photo(subdir, row.as_py()) for row in source_rows],
                _STAGING_SCHEMA,
            )
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *results.columns],
                [*passthrough_schema.names, *_STAGING_SCHEMA.names],
            )

    staging_schema = StructType.fromDDL(
        "_shelf string, _staged string, _orientation int, _fault string"
    )
    return map_batches(
        photos,
        stage_partition,
        StructType(passthrough_schema.fields + staging_schema.fields),
    )
