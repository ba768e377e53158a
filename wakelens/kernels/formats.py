"""Image codec selection: by magic bytes when decoding, by file extension when encoding."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from wakelens.kernels import bmp, jpeg, png
from wakelens.kernels.pixels import ImageError

FORMATS = {"png": png, "jpeg": jpeg, "bmp": bmp}
FORMAT_BY_EXTENSION = {"png": "png", "jpg": "jpeg", "jpeg": "jpeg", "bmp": "bmp"}
ALL_FORMATS = ("png", "bmp", "jpeg")
LOSSLESS_FORMATS = ("png", "bmp")


def decode_image(content: bytes) -> np.ndarray:
    """Decode a complete PNG or BMP file to greyscale or BGR pixels. Palettes are resolved and alpha is dropped."""
    for name in LOSSLESS_FORMATS:
        if content.startswith(FORMATS[name].SIGNATURE):
            try:
                return FORMATS[name].decode(content)
            except ImageError:
                raise
            except (
                ValueError,
                LookupError,
                ArithmeticError,
                struct.error,
                zlib.error,
            ) as error:
                raise ImageError(f"{name.upper()} file is damaged") from error
    raise ImageError("not a PNG, JPEG or BMP file" if content else "file is empty")


def encode_image(
    image: np.ndarray, file_name: str, formats: Sequence[str] = ALL_FORMATS
) -> bytes:
    """Encode the image in its file extension's format if that is in ``formats``, otherwise in ``formats[0]``."""
    stem, _, extension = file_name.rpartition(".")
    requested_format = FORMAT_BY_EXTENSION.get(extension.lower()) if stem else None
    return FORMATS[
        requested_format if requested_format in formats else formats[0]
    ].encode(image)
