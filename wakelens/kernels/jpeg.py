"""JPEG (ITU-T T.81) completeness validation, Exif orientation handling and baseline encoding.

Decoding runs in the JVM; see ``sources.photos``.
"""

from __future__ import annotations

import re
import struct

import numpy as np

from wakelens.kernels.pixels import ImageError, check_size

SIGNATURE = b"\xff\xd8\xff"

# Segment marker codes used by this module.
_FRAME = 0xC0
_EXTENDED_FRAME = 0xC1
_PROGRESSIVE_FRAME = 0xC2
_HUFFMAN = 0xC4
_END = 0xD9
_SCAN = 0xDA
_QUANTISER = 0xDB
_EXIF, _ORIENTATION_TAG = 0xE1, 0x0112
_MARKER = re.compile(rb"\xff([^\x00\xd0-\xd7\xff])")
_JFIF_HEADER = b"\xff\xd8\xff\xe0\x00\x10JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00"

_ROW, _COLUMN = np.divmod(np.arange(64), 8)
_ZIGZAG = np.lexsort((np.where((_ROW + _COLUMN) % 2, _ROW, _COLUMN), _ROW + _COLUMN))
_DCT_BASIS_1D = np.cos(
    np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8
) / np.sqrt([[8]] + [[4]] * 7)
# Row k is the 64-pixel basis function of the k-th coefficient in zigzag order, so the DCT is one matrix product.
_DCT_BASIS_2D = np.kron(_DCT_BASIS_1D, _DCT_BASIS_1D)[_ZIGZAG].astype(np.float32)
# YCbCr to BGR conversion matrix, as defined by JFIF.
_YCBCR_TO_BGR = np.float32([[1, 1.772, 0], [1, -0.344136, -0.714136], [1, 0, 1.402]])
# Quantisation steps increase from 1 to 11 with frequency, roughly equivalent to JPEG quality 95.
_QUANTISATION_TABLE = (1 + 3 * (_ROW + _COLUMN) // 4)[_ZIGZAG]


def inspect(content: bytes) -> int:
    """Validate a JPEG file and return its Exif orientation.

    Raises ``ImageError`` if the file is unsupported, truncated or too small for its declared dimensions.
    """
    segments = _parse_segments(content)
    frames = [
        body
        for marker in (_FRAME, _EXTENDED_FRAME, _PROGRESSIVE_FRAME)
        for body in segments.get(marker, [])
    ]
    if not frames or len(frames[0]) < 6 or _SCAN not in segments:
        raise ImageError("unsupported kind of JPEG")
    height, width = struct.unpack_from(">HH", frames[0], 1)
    check_size(height, width)
    # Every block of 64 pixels takes at least one bit.
    if 8 * len(content) < height * width / 64:
        raise ImageError("JPEG pixel data is incomplete")
    return _orientation(
        next(
            (body[6:] for body in segments.get(_EXIF, []) if body.startswith(b"Exif")),
            b"",
        )
    )


def apply_exif_orientation(image: np.ndarray, orientation: int) -> np.ndarray:
    """Rotate or flip an image according to its Exif orientation, since output files do not preserve the tag."""
    transposed = image.swapaxes(0, 1) if 5 <= orientation <= 8 else image
    return transposed[
        :: -1 if orientation in (3, 4, 7, 8) else 1,
        :: -1 if orientation in (2, 3, 6, 7) else 1,
    ]


def encode(image: np.ndarray) -> bytes:
    height, width, n_components = np.atleast_3d(image).shape
    if max(height, width) > 65535:
        raise ImageError("too large for a JPEG file")
    padded = np.pad(
        np.atleast_3d(image), ((0, -height % 8), (0, -width % 8), (0, 0)), mode="edge"
    )
    tiled = (
        padded.reshape(len(padded) // 8, 8, -1, 8 * n_components)
        .swapaxes(1, 2)
        .reshape(-1, n_components)
    )
    planes = tiled.T - np.float32(128)
    planes = np.linalg.inv(_YCBCR_TO_BGR) @ planes if n_components == 3 else planes
    coefficients = planes.reshape(n_components, -1, 64) @ (
        _DCT_BASIS_2D.T / _QUANTISATION_TABLE.astype(np.float32)
    )
    blocks = (
        np.rint(coefficients, out=coefficients)
        .swapaxes(0, 1)
        .astype(np.int16, order="C")
    )
    blocks[..., 0] = np.diff(blocks[..., 0], axis=0, prepend=0)
    tables, scan = _huffman_encode_blocks(blocks.reshape(-1, 64))

    ids = range(1, n_components + 1)
    segments = {
        _QUANTISER: bytes([0, *_QUANTISATION_TABLE]),
        _FRAME: struct.pack(">BHHB", 8, height, width, n_components)
        + b"".join(bytes([i, 0x11, 0]) for i in ids),
        _HUFFMAN: tables,
        _SCAN: bytes([n_components])
        + b"".join(bytes([i, 0]) for i in ids)
        + bytes([0, 63, 0]),
    }
    header = b"".join(
        struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body
        for marker, body in segments.items()
    )
    return _JFIF_HEADER + header + scan + bytes([0xFF, _END])


def _parse_segments(content: bytes) -> dict[int, list[bytes]]:
    """Group segment bodies by marker, up to the end-of-image (EOI) marker.

    An embedded thumbnail's EOI marker is inside a segment, so it is skipped.
    """
    segments, offset = {}, 2
    while match := _MARKER.search(content, offset):
        marker, start = match[1][0], match.end()
        if marker == _END:
            return segments
        offset = start + int.from_bytes(content[start : start + 2])
        segments.setdefault(marker, []).append(content[start + 2 : offset])
    raise ImageError("JPEG file is cut off")


def _orientation(tiff: bytes) -> int:
    def read_uint(offset: int, size: int = 2) -> int:
        return int.from_bytes(
            tiff[offset : offset + size], "little" if tiff.startswith(b"II") else "big"
        )

    ifd_offset = read_uint(4, size=4)
    entry_offsets = range(ifd_offset + 2, len(tiff), 12)[: read_uint(ifd_offset)]
    return next(
        (
            read_uint(offset + 8)
            for offset in entry_offsets
            if read_uint(offset) == _ORIENTATION_TAG
        ),
        1,
    )


def _huffman_encode_blocks(blocks: np.ndarray) -> tuple[bytes, bytes]:
    """Build Huffman tables from the blocks' symbol frequencies and return them with the encoded scan data."""
    index = np.arange(64, dtype=np.int8)
    prev_nonzero = np.maximum.accumulate((blocks != 0) * index, axis=1)
    last_nonzero = prev_nonzero[:, -1:]
    # Every 16th zero of a run (ZRL) and the first trailing zero (EOB) are encoded as if they were values.
    coded = np.flatnonzero(
        ((index - prev_nonzero) & 15 == 0) & (index <= last_nonzero)
        | (index == last_nonzero + 1)
    )
    values = blocks.ravel()[coded]
    positions = coded & 63
    sizes = np.frexp(np.abs(values))[1]
    symbols = (
        np.where(positions > 0, 256 + 16 * (np.diff(positions, prepend=0) - 1), 0)
        + sizes
    )

    tables, (codes, lengths) = b"", np.zeros((2, 512), dtype=int)
    for table_class, counts in enumerate(
        np.bincount(symbols, minlength=512).reshape(2, 256)
    ):
        used = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        # Shannon code lengths; the two added terms cap them at 16 bits and leave the all-ones code unused.
        weights = counts[used] + counts.sum() / 2**15
        bits = np.ceil(np.log2((weights.sum() + 1) / weights)).astype(int)
        spans = 2 ** (16 - bits)
        codes[256 * table_class + used], lengths[256 * table_class + used] = (
            spans.cumsum() // spans - 1,
            bits,
        )
        tables += bytes([16 * table_class, *np.bincount(bits, minlength=17)[1:], *used])

    # Pad the last byte with ones. Each code is shifted into position and may span two 32-bit words.
    widths = np.append(lengths[symbols] + sizes, 7)
    codewords = np.append(
        codes[symbols] << sizes | (values - (values < 0)) & ((1 << sizes) - 1), 127
    )
    last_bit = widths.cumsum() - 1
    shifted = codewords << (31 - (last_bit & 31))
    bitstream = np.bincount(last_bit >> 5, shifted & 0xFFFFFFFF)
    bitstream[:-1] += np.bincount(last_bit >> 5, shifted >> 32)[1:]
    return tables, bitstream.astype(">u4").tobytes()[: widths.sum() // 8].replace(
        b"\xff", b"\xff\x00"
    )
