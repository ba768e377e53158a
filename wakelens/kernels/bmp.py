"""Encode and decode uncompressed BMP files."""

from __future__ import annotations

import struct

import numpy as np

from wakelens.kernels.pixels import ImageError, check_size, to_colour
from wakelens.kernels.png import unpack_samples

SIGNATURE = b"BM"

# Signature, file size, pixel offset; then header size, width, height, planes, depth, compression, palette size.
_HEADER = struct.Struct("<2sI4xIIiiHHI12xI4x")
_BGR_MASKS = struct.pack("<III", 0xFF0000, 0xFF00, 0xFF)


def decode(content: bytes) -> np.ndarray:
    _, _, offset, header_size, width, height, _, depth, compression, n_colours = (
        _HEADER.unpack_from(content)
    )
    is_raw = compression == 0 or (
        compression == 3
        and depth == 32
        and content.startswith(_BGR_MASKS, _HEADER.size)
    )
    if header_size < 40 or depth not in (1, 4, 8, 24, 32) or not is_raw:
        raise ImageError("unsupported kind of BMP")
    check_size(abs(height), width)
    row_stride = (width * depth + 31) // 32 * 4
    if offset + abs(height) * row_stride > len(content):
        raise ImageError("BMP file is cut off")
    rows = np.frombuffer(content, np.uint8, abs(height) * row_stride, offset).reshape(
        -1, row_stride
    )
    rows = rows[::-1] if height > 0 else rows
    if depth >= 24:
        return rows[:, : width * depth // 8].reshape(len(rows), width, -1)[..., :3]
    palette = np.frombuffer(
        content, np.uint8, 4 * (n_colours or 2**depth), 14 + header_size
    ).reshape(-1, 4)
    return palette[unpack_samples(rows, depth)[:, :width], :3]


def encode(image: np.ndarray) -> bytes:
    height, width = image.shape[:2]
    rows = np.pad(
        to_colour(image)[::-1].reshape(height, -1), ((0, 0), (0, -3 * width % 4))
    )
    header = _HEADER.pack(
        SIGNATURE,
        _HEADER.size + rows.size,
        _HEADER.size,
        40,
        width,
        height,
        1,
        24,
        0,
        0,
    )
    return header + rows.tobytes()
