"""Per-image operations on an image collection.

A collection is a DataFrame with one row per image, in any of three forms:

* rasters: an ``image`` struct of decoded pixels;
* archived files: the encoded bytes in ``content``;
* a file listing: ``folder`` and ``file_name``, from which each task reads its own files.

Reading, decoding and processing run in one Arrow stage without a shuffle, and pixels are sent to the JVM only
if a function returns them. JPEG files are the exception: the JVM decodes them for that stage eagerly, one page
of files at a time. For that reason a stream of files must be processed in ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakelens.functions.images import RASTER, RASTER_MODES, is_valid_raster
from wakelens.kernels import jpeg, pixels
from wakelens.kernels.formats import decode_image
from wakelens.kernels.pixels import ImageError
from wakelens.operators.batches import map_batches
from wakelens.scratch import materialise
from wakelens.sources.folders import read_file_bytes
from wakelens.sources.photos import split_jpeg_files

ImageFunction = Callable[[np.ndarray], np.ndarray | tuple[np.ndarray, dict]]

_BYTES_PER_OUTPUT_BATCH = 32 * 2**20


def map_images(
    images: DataFrame,
    function: Callable[..., Mapping[str, Any]],
    schema: str,
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace each image with the fields returned by ``function``, as declared in ``schema``.

    ``function`` receives an ``H x W`` greyscale or ``H x W x 3`` BGR array, then the row's ``arg_cols`` values.
    It returns such an array for a raster field, a NumPy array for an array field, and a dict of NumPy arrays for
    an array of structs. If the image cannot be loaded or the function raises ``ImageError``, the row is kept, with
    null fields and the reason in ``error``.
    """
    if "image" in images.columns:
        return _map_loaded(images, "image", function, schema, arg_cols)
    payload_col = next(
        (name for name in ("content", "folder") if name in images.columns), None
    )
    if payload_col is None:
        raise ValueError("a collection needs an image, a content or a folder column")
    non_jpeg_files, jpeg_pages = split_jpeg_files(images)
    jpeg_results = [
        materialise(_map_loaded(page, "photo", function, schema, arg_cols))
        for page in jpeg_pages
    ]
    return reduce(
        DataFrame.unionByName,
        jpeg_results,
        _map_loaded(non_jpeg_files, payload_col, function, schema, arg_cols),
    )


def measure_images(
    images: DataFrame,
    function: Callable[..., Mapping[str, Any]],
    schema: str,
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``map_images`` and drop rows with an error, such as unreadable images."""
    return (
        map_images(images, function, schema, arg_cols)
        .where("error IS NULL")
        .drop("error")
    )


def explode_images(
    images: DataFrame,
    function: Callable[..., Mapping[str, Any]],
    schema: str,
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode each readable image into rows; ``function`` returns equal-length arrays, one per ``schema`` field."""
    nested = measure_images(
        images,
        lambda *args: {"_rows": function(*args)},
        f"_rows array<struct<{schema}>>",
        arg_cols,
    )
    return nested.select("*", F.inline("_rows")).drop("_rows")


def transform_images(
    images: DataFrame, *functions: ImageFunction, facts: str | None = None
) -> DataFrame:
    """Apply ``functions`` to each image in order and return the resulting rasters in ``image``.

    Each function returns an image, or a tuple of an image and a dict of metrics whose columns are declared in the
    ``facts`` DDL schema. Any exception it raises is recorded in that row's ``error`` and does not affect other rows.
    """
    schema = f"image {RASTER}, {facts}" if facts else f"image {RASTER}"
    output_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def apply_transforms(image: np.ndarray) -> dict:
        metrics = {}
        for function in functions:
            name = getattr(function, "__name__", repr(function))
            try:
                result = function(image.copy())
                image, step_metrics = (
                    result if isinstance(result, tuple) else (result, {})
                )
                image, metrics = np.asarray(image), {**metrics, **step_metrics}
                if step_metrics:
                    pa.array([step_metrics], output_type).validate()
            except Exception as error:
                raise ImageError(f"{name} raised {error!r}") from error
            if (
                image.dtype != np.uint8
                or not image.size
                or not (image.ndim == 2 or image.shape[2:] == (3,))
            ):
                raise ImageError(f"{name} did not return a grey or BGR image")
        return {**metrics, "image": image}

    return map_images(images, apply_transforms, schema)


def blur_images(images: DataFrame) -> DataFrame:
    """Apply a 5x5 Gaussian blur and return three-channel rasters."""
    return transform_images(images, pixels.blur, pixels.to_colour)


def grey_images(images: DataFrame) -> DataFrame:
    """Convert images to single-channel rasters, with their minimum, maximum and total intensity."""

    def convert_to_grey(image: np.ndarray) -> dict:
        grey = pixels.to_grey(image)
        return {
            "image": grey,
            "min_level": grey.min(),
            "max_level": grey.max(),
            "level_sum": grey.sum(),
        }

    return map_images(
        images,
        convert_to_grey,
        f"image {RASTER}, min_level int, max_level int, level_sum bigint",
    )


def colour_images(images: DataFrame) -> DataFrame:
    """Convert images to three-channel rasters with per-channel sums, dropping alpha and replicating greyscale."""

    def convert_to_colour(image: np.ndarray) -> dict:
        colour = pixels.to_colour(image)
        return {
            "image": colour,
            **{
                f"sum_{name}": colour[..., channel].sum()
                for channel, name in enumerate("bgr")
            },
        }

    return map_images(
        images,
        convert_to_colour,
        f"image {RASTER}, sum_b bigint, sum_g bigint, sum_r bigint",
    )


def _map_loaded(
    images: DataFrame,
    payload_col: str,
    function: Callable[..., Mapping[str, Any]],
    schema: str,
    arg_cols: Sequence[str],
) -> DataFrame:
    source, load_image = _resolve_pixel_source(payload_col)
    result_schema = StructType.fromDDL(f"error string, {schema}")
    passthrough_cols = [
        name
        for name in images.columns
        if name != payload_col and name not in result_schema.names
    ]
    arrow_schema = to_arrow_schema(result_schema)

    def process_row(
        batch: pa.RecordBatch, row_idx: int
    ) -> tuple[Mapping[str, Any], int]:
        try:
            image = load_image(batch.column("_source")[row_idx].as_py())
            return (
                function(
                    image, *(batch.column(name)[row_idx].as_py() for name in arg_cols)
                ),
                image.nbytes,
            )
        except ImageError as error:
            return {"error": str(error)}, 0

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, n_bytes = [], 0
            for row_idx in range(batch.num_rows):
                result, image_bytes = process_row(batch, row_idx)
                results.append(result)
                n_bytes += image_bytes
                if n_bytes >= _BYTES_PER_OUTPUT_BATCH or row_idx + 1 == batch.num_rows:
                    passthrough_arrays = batch.select(passthrough_cols)[
                        row_idx + 1 - len(results) : row_idx + 1
                    ].columns
                    result_arrays = [
                        _to_arrow(
                            [record.get(field.name) for record in results], field.type
                        )
                        for field in arrow_schema
                    ]
                    yield pa.record_batch(
                        passthrough_arrays + result_arrays,
                        names=passthrough_cols + arrow_schema.names,
                    )
                    results, n_bytes = [], 0

    output_schema = StructType(
        [images.schema[name] for name in passthrough_cols] + result_schema.fields
    )
    return map_batches(
        images.select(*passthrough_cols, source.alias("_source")),
        process_batches,
        output_schema,
    )


def _resolve_pixel_source(
    payload_col: str,
) -> tuple[Column, Callable[[Any], np.ndarray]]:
    """Return the source expression to send to tasks for ``payload_col``, and the function that loads its pixels."""
    if payload_col == "image":
        return _usable_raster("image"), _load_raster
    if payload_col == "photo":
        return (
            F.col("photo").withField("image", _usable_raster("photo.image")),
            _load_photo,
        )
    if payload_col == "content":
        return F.coalesce("content", F.lit(b"")), decode_image
    return F.struct("folder", "file_name"), lambda entry: decode_image(
        read_file_bytes(entry)
    )


def _usable_raster(name: str) -> Column:
    return F.when(
        is_valid_raster(name),
        F.struct(*[F.col(name)[key].alias(key) for key in ("height", "width", "data")]),
    )


def _load_raster(raster: dict | None) -> np.ndarray:
    if raster is None:
        raise ImageError("raster is missing, or its size does not match its data")
    image = np.frombuffer(raster["data"], np.uint8).reshape(
        raster["height"], raster["width"], -1
    )
    return image[..., 0] if image.shape[2] == 1 else image[..., :3]


def _load_photo(photo: dict) -> np.ndarray:
    if photo["image"] is None:
        raise ImageError(photo["fault"] or "JPEG file is damaged")
    return jpeg.apply_exif_orientation(
        _load_raster(photo["image"]), photo["orientation"]
    )


def _to_arrow(values: list, data_type: pa.DataType) -> pa.Array:
    if pa.types.is_struct(data_type):
        return pa.array(
            [
                _to_raster(value) if isinstance(value, np.ndarray) else value
                for value in values
            ],
            data_type,
        )
    non_null_values = [value for value in values if value is not None]
    if not (
        pa.types.is_list(data_type)
        and non_null_values
        and isinstance(non_null_values[0], Mapping)
    ):
        return pa.array(values, data_type)
    fields = list(data_type.value_type)
    columns = [
        pa.array(
            np.concatenate([value[field.name] for value in non_null_values]), field.type
        )
        for field in fields
    ]
    offsets = np.cumsum(
        [0, *(0 if value is None else len(value[fields[0].name]) for value in values)]
    )
    null_mask = pa.array([value is None for value in values])
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(columns, fields=fields),
        data_type,
        mask=null_mask,
    )


def _to_raster(image: np.ndarray) -> dict:
    height, width, channels = np.atleast_3d(image).shape
    dimensions = {"height": height, "width": width, "nchannels": channels}
    return {
        "origin": "",
        **dimensions,
        "mode": RASTER_MODES[channels],
        "data": image.tobytes(),
    }
