"""Column expressions that inspect image files and rasters without decoding them."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakelens.functions.columns import ColumnOrName, column
from wakelens.kernels.formats import FORMAT_BY_EXTENSION, FORMATS

# Schema of Spark's image data source: row-major bytes, greyscale or interleaved BGR(A).
RASTER = "struct<origin: string, height: int, width: int, nchannels: int, mode: int, data: binary>"
# OpenCV type codes for 8-bit pixels, keyed by channel count.
RASTER_MODES = {1: 0, 3: 16, 4: 24}


def is_valid_raster(raster: ColumnOrName = "image") -> Column:
    """Check that a raster has positive dimensions, a supported channel count and a matching data length."""
    height, width, channels, data = (
        column(raster)[field] for field in ("height", "width", "nchannels", "data")
    )
    length_matches = F.length(data) == height.cast("double") * width * channels
    return F.coalesce(
        (height > 0) & (width > 0) & channels.isin(*RASTER_MODES) & length_matches,
        F.lit(False),
    )


def raster_digest(raster: ColumnOrName = "image") -> Column:
    return F.sha2(column(raster)["data"], 256)


def get_file_extension(file_name: ColumnOrName = "file_name") -> Column:
    """Return the ASCII-lowercased text after the last dot, or null if there is no dot after the first character."""
    extension = F.translate(
        F.substring_index(file_name, ".", -1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return F.when(F.locate(".", file_name, 2) > 0, extension)


def detect_format_from_extension(extension: ColumnOrName) -> Column:
    format_map = F.create_map(
        *[F.lit(text) for pair in FORMAT_BY_EXTENSION.items() for text in pair]
    )
    return F.try_element_at(format_map, column(extension))


def detect_format_from_content(content: ColumnOrName = "content") -> Column:
    """Detect the format from the magic bytes, falling back to ``empty`` or ``other``."""
    format_expr = F.when(F.length(content) == 0, "empty")
    for name, codec in FORMATS.items():
        format_expr = format_expr.when(
            F.substring(content, 1, len(codec.SIGNATURE)) == F.lit(codec.SIGNATURE),
            name,
        )
    return format_expr.otherwise("other")
