"""Jobs that write an image collection to files.

Each task decodes an image once, applies every requested renderer and writes the files directly. Jobs return a
manifest with one row per written file, and one row with an ``error`` for each unreadable image. The manifest is
checkpointed, so later actions on it do not rewrite the files.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelens.functions.images import (
    get_file_extension,
    detect_format_from_extension,
    is_valid_raster,
)
from wakelens.kernels import pixels
from wakelens.kernels.corners import Detector, blend_colour, render_keypoint_mask
from wakelens.kernels.formats import ALL_FORMATS, encode_image
from wakelens.kernels.pixels import ImageError, Noise
from wakelens.operators.images import map_images, measure_images
from wakelens.operators.joins import broadcast_if_small
from wakelens.operators.loads import get_latest_loads
from wakelens.scratch import materialise
from wakelens.sources.listing import list_folder
from wakelens.sources.storage import Folder, is_valid_file_name
from wakelens.sources.stored import VersionedTable

log = logging.getLogger(__name__)

FILTERS = ("black_and_white", "blur", "noise")
FAILURES = "skipped-images"

Renderer = Callable[[np.ndarray, str], tuple[np.ndarray, dict]]

# Columns on the first line are set for every written file; the rest are null unless the operation computes them.
_MANIFEST_SCHEMA = (
    "operation string, out_path string, width int, height int, n_bytes bigint, pixel_sum bigint, digest string,"
    " threshold int, black_pixels bigint, budget bigint, blackened bigint,"
    " keypoints bigint, offset_sum bigint"
)


def filter_collection(
    images: DataFrame,
    output_root: str,
    operations: Sequence[str] = FILTERS,
    noise: Noise = Noise(),
    formats: Sequence[str] = ALL_FORMATS,
) -> DataFrame:
    """Write ``output_root/<operation>/<file_name>`` for each readable image and each requested filter in ``FILTERS``.

    ``black_and_white`` thresholds at the image's median grey level, ``blur`` is a 5x5 Gaussian in colour, and
    ``noise`` adds pepper noise to the binarised image.
    """
    renderers = {
        "black_and_white": _render_black_and_white,
        "blur": _render_blurred,
        "noise": noise.apply,
    }
    if unknown := sorted(set(operations) - set(renderers)):
        raise ValueError(
            f"unknown operations {unknown}; choose from {', '.join(FILTERS)}"
        )
    return materialise(
        write_renderings(
            images, output_root, {name: renderers[name] for name in operations}, formats
        )
    )


def annotate_collection(
    images: DataFrame,
    output_root: str,
    detector: Detector = Detector(),
    smooth: bool = True,
    formats: Sequence[str] = ALL_FORMATS,
) -> DataFrame:
    """Write each readable image to ``output_root/<file_name>`` in colour, with its keypoints circled in blue."""
    return materialise(
        write_renderings(
            images,
            output_root,
            {"": partial(_render_annotated, detector, smooth)},
            formats,
        )
    )


def resume_filters(
    images: DataFrame,
    output_root: str,
    operations: Sequence[str] = FILTERS,
    noise: Noise = Noise(),
) -> DataFrame:
    """Resume an interrupted ``filter_collection`` run. The manifest's ``action`` is ``kept`` or ``written``.

    An existing output is kept only if it decodes completely, in which case its input is not read. For both actions,
    ``digest`` is computed from the pixels in the output file.
    """
    return reduce(
        DataFrame.unionByName,
        [
            _resume_rendering(images, output_root, operation, noise)
            for operation in operations
        ],
    )


def export_rasters(rasters: DataFrame, output_root: str) -> DataFrame:
    """Write the latest valid load of each file name to ``output_root/export/``, in the format of its extension.

    Deduplication uses only ids and timestamps, so pixel data is not shuffled by file name. The manifest also has an
    ``error`` row for every invalid raster. Its ``digest`` is computed from the colour raster, which every format
    except JPEG preserves exactly.
    """
    latest_ids = broadcast_if_small(
        get_latest_loads(rasters.filter(is_valid_raster())).select(
            "image_id", F.lit(True).alias("wins")
        )
    )
    latest_or_invalid = (
        rasters.join(latest_ids, "image_id", "left")
        .filter(F.col("wins") | ~is_valid_raster())
        .drop("wins")
    )
    return materialise(
        write_renderings(latest_or_invalid, output_root, {"export": _render_unchanged})
    )


def failures_table(spark: SparkSession, output_root: str) -> VersionedTable:
    """Open the table of images skipped by the last run into ``output_root``. ``image_id`` is null if unavailable."""
    return VersionedTable(
        spark,
        Folder(output_root).uri(FAILURES),
        "file_name string, image_id bigint, error string",
    )


def report_failures(manifest: DataFrame, output_root: str) -> DataFrame:
    """Overwrite ``failures_table`` with the manifest's failed rows and return the successful rows."""
    table = failures_table(manifest.sparkSession, output_root)
    failures = manifest.filter("error IS NOT NULL")
    table.overwrite(
        failures
        if "image_id" in failures.columns
        else failures.withColumn("image_id", F.lit(None))
    )
    if n_failures := failures.count():
        log.warning(
            "%d images were skipped; they are named in %s",
            n_failures,
            table.folder.location,
        )
    return manifest.filter("error IS NULL")


def write_renderings(
    images: DataFrame,
    output_root: str,
    renderers: Mapping[str, Renderer],
    formats: Sequence[str] = ALL_FORMATS,
) -> DataFrame:
    """Return a lazy manifest that, when evaluated, writes ``renderer(pixels, file_name)`` to a subfolder per renderer.

    The format is inferred from the extension, falling back to the first of ``formats`` if none matches. Files are
    replaced atomically and renderers are deterministic, so task failures, retries and speculative execution are safe.
    """
    folders = {
        operation: Folder(output_root).child(operation) for operation in renderers
    }
    for folder in folders.values():
        folder.create()

    def write_outputs(image: np.ndarray, file_name: str) -> dict:
        if not is_valid_file_name(file_name):
            raise ImageError("name cannot be used for a file")
        outputs = []
        for operation, render in renderers.items():
            result, stats = render(image, file_name)
            content = encode_image(result, file_name, formats)
            folders[operation].write(file_name, content)
            destination = {
                "operation": operation or None,
                "out_path": posixpath.join(operation, file_name),
            }
            size = {
                "width": result.shape[1],
                "height": result.shape[0],
                "n_bytes": len(content),
            }
            outputs.append(
                {
                    **destination,
                    **size,
                    "pixel_sum": result.sum(),
                    "digest": pixels.digest(result),
                    **stats,
                }
            )
        return {"outputs": outputs}

    manifest = map_images(
        images,
        write_outputs,
        f"outputs array<struct<{_MANIFEST_SCHEMA}>>",
        ["file_name"],
    )
    return manifest.select("*", F.inline_outer("outputs")).drop("outputs")


def _resume_rendering(
    images: DataFrame, output_root: str, operation: str, noise: Noise
) -> DataFrame:
    folder = Folder(output_root).child(operation)
    folder.create()
    completed = _compute_digests(list_folder(images.sparkSession, folder.location))
    written = filter_collection(
        images.join(completed, "file_name", "anti"), output_root, [operation], noise
    )
    is_lossy = F.col("error").isNull() & detect_format_from_extension(
        get_file_extension()
    ).eqNullSafe("jpeg")
    jpeg_outputs = _compute_digests(
        written.filter(is_lossy).withColumns(
            {"folder": F.lit(folder.location), "format": F.lit("jpeg")}
        )
    )
    written = written.filter(~is_lossy).unionByName(
        jpeg_outputs, allowMissingColumns=True
    )
    existing = completed.join(images, "file_name", "semi").withColumns(
        {
            "operation": F.lit(operation),
            "out_path": F.concat(F.lit(f"{operation}/"), "file_name"),
        }
    )
    written = written.withColumn("action", F.when(F.col("error").isNull(), "written"))
    return written.unionByName(
        existing.withColumn("action", F.lit("kept")), allowMissingColumns=True
    )


def _compute_digests(files: DataFrame) -> DataFrame:
    return materialise(
        measure_images(
            files, lambda image: {"digest": pixels.digest(image)}, "digest string"
        )
    )


def _render_black_and_white(
    image: np.ndarray, file_name: str
) -> tuple[np.ndarray, dict]:
    return pixels.cut_at_median(image)


def _render_blurred(image: np.ndarray, file_name: str) -> tuple[np.ndarray, dict]:
    return pixels.to_colour(pixels.blur(image)), {}


def _render_annotated(
    detector: Detector, smooth: bool, image: np.ndarray, file_name: str
) -> tuple[np.ndarray, dict]:
    keypoints = detector.keypoints(image)
    stats = {
        "keypoints": len(keypoints["x"]),
        "offset_sum": (keypoints["y"] * image.shape[1] + keypoints["x"]).sum(),
    }
    return (
        blend_colour(
            image,
            render_keypoint_mask(image.shape, keypoints["x"], keypoints["y"], smooth),
        ),
        stats,
    )


def _render_unchanged(image: np.ndarray, file_name: str) -> tuple[np.ndarray, dict]:
    return image, (
        {"digest": pixels.digest(pixels.to_colour(image))} if image.ndim == 2 else {}
    )
