"""PNG encoding and decoding for pixel arrays."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from functools import cache

import numpy as np

from wakelens.kernels.pixels import ImageError, check_size

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel by colour type: grey, RGB, palette, grey with alpha, RGBA.
_SAMPLES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_TYPE = 3
# The seven interlace passes as (first x, first y, x step, y step).
_ADAM7 = (
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
)
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)


def decode(content: bytes) -> np.ndarray:
    chunks = _parse_chunks(content)
    width, height, depth, colour_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    check_size(height, width)
    channels = _SAMPLES_PER_PIXEL[colour_type]
    decompressor = zlib.decompressobj()
    raw = decompressor.decompress(chunks[b"IDAT"], 2 * height * (width * channels + 8))
    # The header dimensions are untrusted, so validate the data length before allocating the image.
    if (
        not decompressor.eof
        or not depth
        or 8 * len(raw) < height * width * channels * depth
    ):
        raise ImageError("PNG pixel data is incomplete")

    image = np.empty((height, width, channels), dtype=np.uint8)
    offset = 0
    for x, y, x_step, y_step in _ADAM7 if interlaced else [(0, 0, 1, 1)]:
        target = image[y::y_step, x::x_step]
        if target.size:
            row_bytes = 1 + (target[0].size * depth + 7) // 8
            scanlines = np.frombuffer(
                raw, np.uint8, len(target) * row_bytes, offset
            ).reshape(-1, row_bytes)
            rows = unpack_samples(
                _unfilter(scanlines, max(1, channels * depth // 8)), depth
            )
            target[:], offset = (
                rows[:, : target[0].size].reshape(target.shape),
                offset + scanlines.size,
            )
    if colour_type == _PALETTE_TYPE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
            image[..., 0], ::-1
        ]
    return (
        image[..., 2::-1]
        if channels >= 3
        else image[..., 0] * np.uint8(255 // (2 ** min(depth, 8) - 1))
    )


def encode(image: np.ndarray) -> bytes:
    height, width = image.shape[:2]
    samples = image if image.ndim == 2 else image[..., ::-1]
    scanlines = np.full((height, 1 + image[0].size), _SUB, dtype=np.uint8)
    scanlines[:, 1:] = np.diff(samples, axis=1, prepend=np.uint8(0)).reshape(height, -1)
    header = struct.pack(
        ">IIBBBBB", width, height, 8, 0 if image.ndim == 2 else 2, 0, 0, 0
    )
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines, 1), b"IEND")
    return SIGNATURE + b"".join(
        (len(body) - 4).to_bytes(4) + body + zlib.crc32(body).to_bytes(4)
        for body in chunks
    )


def unpack_samples(rows: np.ndarray, depth: int) -> np.ndarray:
    """Unpack rows to one byte per sample. 16-bit samples keep their high byte; narrower ones are not rescaled."""
    if depth >= 8:
        return rows[:, :: depth // 8]
    shifts = np.arange(8 - depth, -1, -depth).astype(np.uint8)
    return ((rows[..., None] >> shifts) & (2**depth - 1)).reshape(len(rows), -1)


def _parse_chunks(content: bytes) -> dict[bytes, bytearray]:
    """Return the concatenated data for each chunk type, verifying the CRC of critical chunks."""
    chunks = defaultdict(bytearray)
    offset = len(SIGNATURE)
    while b"IEND" not in chunks:
        end = offset + 8 + int.from_bytes(content[offset : offset + 4])
        if end + 4 > len(content):
            raise ImageError("PNG file is cut off")
        chunk_type = content[offset + 4 : offset + 8]
        if chunk_type[:1].isupper() and zlib.crc32(
            content[offset + 4 : end]
        ) != int.from_bytes(content[end : end + 4]):
            raise ImageError("PNG checksum does not match")
        chunks[chunk_type] += content[offset + 8 : end]
        offset = end + 4
    return chunks


def _unfilter(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    """Reverse the scanline filters, vectorised by diagonal since a pixel depends on its left and upper neighbours."""
    filters = scanlines[:, 0]
    data = scanlines[:, 1:].reshape(len(scanlines), -1, bytes_per_pixel).copy()
    height, width = data.shape[:2]
    if filters.max() > _PAETH:
        raise ImageError("unknown PNG row filter")
    if filters.max() <= _UP:
        data[filters == _SUB] = data[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
        for y in np.flatnonzero(filters[1:] == _UP):
            data[y + 1] += data[y]
        return data.reshape(height, -1)

    data[filters == _NONE] = np.diff(
        data[filters == _NONE], axis=1, prepend=np.uint8(0)
    )
    predictors = _build_predictor_table()
    flat = data.reshape(-1, bytes_per_pixel)
    base_idx = (np.maximum(filters, _SUB).astype(np.intp) - _SUB) * 511**2 + 255 * 512
    base_idx = base_idx.repeat(bytes_per_pixel).reshape(height, bytes_per_pixel)
    prev2_diag, prev_diag = np.zeros((2, height + 1, bytes_per_pixel), dtype=np.intp)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        end = min(height, diagonal + 1)
        pixels = flat[diagonal + top * (width - 1) :: max(1, width - 1)][: end - top]
        up_left = prev2_diag[top:end]
        lookup_idx = (
            (prev_diag[top + 1 : end + 1] - up_left) * 511
            + (prev_diag[top:end] - up_left)
            + base_idx[top:end]
        )
        pixels += predictors.take(lookup_idx) + up_left.astype(np.uint8)
        prev2_diag[top + 1 : end + 1] = pixels
        prev2_diag, prev_diag = prev_diag, prev2_diag
    return data.reshape(height, -1)


@cache
def _build_predictor_table() -> np.ndarray:
    """Build a lookup table of the four filters' predictions by (left, up), all relative to the upper-left pixel."""
    left, up = np.mgrid[-255:256, -255:256]
    nearest = np.where(abs(up) <= abs(left), left, up)
    paeth = np.where(np.minimum(abs(left), abs(up)) <= abs(left + up), nearest, 0)
    return np.stack([left, up, (left + up) >> 1, paeth]).astype(np.uint8).ravel()
