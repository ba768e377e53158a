"""Test the image codecs against Java's ImageIO and on deliberately corrupted files."""

import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import slow_images as slow
from tests.building import create_dataframe, make_random_image
from wakelens.kernels import jpeg, pixels, png
from wakelens.kernels.formats import (
    ALL_FORMATS,
    FORMATS,
    LOSSLESS_FORMATS,
    decode_image,
    encode_image,
)
from wakelens.kernels.pixels import ImageError
from wakelens.operators.images import colour_images

SAMPLE_IMAGE = pixels.blur(make_random_image(21, 30, 3))


def mean_absolute_error(left: np.ndarray, right: np.ndarray) -> float:
    assert left.shape[:2] == right.shape[:2]
    return np.abs(slow.to_bgr(left).astype(int) - slow.to_bgr(right)).mean()


@pytest.fixture
def load(spark):
    """Return a function that decodes file contents to pixel arrays in a Spark job, with None for unreadable files."""

    def load_images(*contents: bytes) -> list[np.ndarray | None]:
        decoded_df = colour_images(
            create_dataframe(spark, "number int, content binary", enumerate(contents))
        )
        return [
            slow.unpack(image)
            for image in decoded_df.toArrow().sort_by("number")["image"].to_pylist()
        ]

    return load_images


@pytest.mark.parametrize("table", ["image_files", "specimen_files", "photo_files"])
def test_archived_file_decoding_matches_java(load, java_images, data_root, table):
    contents = pq.read_table(data_root / "sf0.01" / f"{table}.parquet")[
        "content"
    ].to_pylist()
    for actual, expected in zip(
        load(*contents), map(java_images.decode, contents), strict=True
    ):
        assert (
            actual is None
            if expected is None
            else mean_absolute_error(actual, expected) == 0
        )


def test_decodes_camera_photos_unless_truncated(load, java_images, data_root):
    contents = pq.read_table(data_root / "sf0.01" / "camera_files.parquet")[
        "content"
    ].to_pylist()
    for actual, content in zip(load(*contents), contents, strict=True):
        expected = java_images.decode(content[: content.rfind(b"\xff\xd9") + 2])
        assert (
            actual is None
            if expected is None
            else np.array_equal(np.sort(actual, None), np.sort(expected, None))
        )


@pytest.mark.parametrize(
    ("format_name", "image_type", "progressive"),
    [
        ("png", "3BYTE_BGR", True),
        ("png", "4BYTE_ABGR", False),
        ("png", "BYTE_INDEXED", True),
        ("png", "BYTE_BINARY", True),
        ("png", "USHORT_GRAY", False),
        ("bmp", "BYTE_INDEXED", False),
        ("bmp", "BYTE_BINARY", False),
        ("jpeg", "3BYTE_BGR", False),
        ("jpeg", "BYTE_GRAY", False),
        ("jpeg", "3BYTE_BGR", True),
    ],
)
def test_decodes_format_variants_written_by_java(
    load, java_images, format_name, image_type, progressive
):
    content = java_images.recode(
        encode_image(SAMPLE_IMAGE, "a.png"), format_name, image_type, progressive
    )
    assert mean_absolute_error(load(content)[0], java_images.decode(content)) == 0


@pytest.mark.parametrize(
    "shape", [(1, 1), (1, 9, 3), (17, 2, 3), (33, 47), (40, 41, 3)]
)
@pytest.mark.parametrize(
    ("name", "tolerance"), [("a.png", 0), ("a.BMP", 0), ("a.jpeg", 3)]
)
def test_encoded_images_are_readable_by_java(java_images, shape, name, tolerance):
    for image in (
        make_random_image(*shape),
        make_random_image(*shape) // 128 * 255,
        np.zeros(shape, dtype=np.uint8),
    ):
        content = encode_image(image, name)
        assert mean_absolute_error(java_images.decode(content), image) <= tolerance
        assert tolerance or mean_absolute_error(decode_image(content), image) == 0


@pytest.mark.parametrize(
    ("name", "formats", "expected"),
    [
        ("a.JPG", ALL_FORMATS, "jpeg"),
        (".bmp", ALL_FORMATS, "png"),
        ("a", ALL_FORMATS, "png"),
        ("a.jpg", LOSSLESS_FORMATS, "png"),
        ("a.b.bmp", LOSSLESS_FORMATS, "bmp"),
        ("a.txt", ["jpeg"], "jpeg"),
    ],
)
def test_infers_output_format_from_file_extension(name, formats, expected):
    assert encode_image(SAMPLE_IMAGE, name, formats).startswith(
        FORMATS[expected].SIGNATURE
    )


@pytest.mark.parametrize(
    ("name", "read"),
    [("a.png", decode_image), ("a.bmp", decode_image), ("a.jpg", jpeg.inspect)],
)
def test_rejects_truncated_files(name, read):
    content = encode_image(make_random_image(8, 8, 3), name)
    for length in range(len(content)):
        pytest.raises(ImageError, read, content[:length])


@pytest.mark.parametrize(("mark", "order"), [(b"II", "<"), (b"MM", ">")])
def test_applies_exif_orientation(load, mark, order):
    def make_jpeg_with_orientation(orientation: int) -> bytes:
        content = encode_image(SAMPLE_IMAGE, "a.jpg")
        exif = (
            b"Exif\0\0"
            + mark
            + struct.pack(f"{order}HIHHHIH6x", 42, 8, 1, 0x0112, 3, 1, orientation)
        )
        return (
            content[:2] + b"\xff\xe1" + (len(exif) + 2).to_bytes(2) + exif + content[2:]
        )

    original, *actual = load(*map(make_jpeg_with_orientation, range(9)))
    transposed = original.swapaxes(0, 1)
    expected = [
        original,
        np.fliplr(original),
        np.rot90(original, 2),
        np.flipud(original),
    ]
    expected += [
        transposed,
        np.rot90(original, -1),
        np.rot90(transposed, 2),
        np.rot90(original),
    ]
    assert all(map(np.array_equal, actual, expected))


def test_jpeg_decoding_continues_past_restart_markers(load):
    strip = encode_image(SAMPLE_IMAGE[:8, :24], "a.jpg")
    height_offset = strip.index(b"\xff\xc0") + 5
    scan_offset = strip.index(b"\xff\xda")
    restart_interval_segment = b"\xff\xdd\x00\x04\x00\x03"
    scan_data = strip[scan_offset + 14 :]
    header = (
        strip[:height_offset]
        + (16).to_bytes(2)
        + strip[height_offset + 2 : scan_offset]
    )
    two_strips = (
        header
        + restart_interval_segment
        + strip[scan_offset:-2]
        + b"\xff\xd0"
        + scan_data
    )
    doubled, single = load(two_strips, strip)
    assert np.array_equal(doubled, np.vstack([single] * 2))


def test_validates_declared_dimensions_against_data_size():
    def make_png(declared_side: int, n_rows: int) -> bytes:
        header = struct.pack(">IIBBBBB", declared_side, declared_side, 1, 0, 0, 0, 0)
        chunks = (
            b"IHDR" + header,
            b"IDAT" + zlib.compress(bytes(n_rows * (1 + declared_side // 8)), 1),
            b"IEND",
        )
        return png.SIGNATURE + b"".join(
            (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
        )

    assert decode_image(make_png(16_400, 16_400)).size > 2**28
    pytest.raises(ImageError, decode_image, make_png(2**20, 3))
    photo = encode_image(SAMPLE_IMAGE, "a.jpg")
    height_offset = photo.index(b"\xff\xc0") + 5
    pytest.raises(
        ImageError,
        jpeg.inspect,
        photo[:height_offset] + b"\xf0\x00\xf0\x00" + photo[height_offset + 4 :],
    )


def test_corrupt_photos_do_not_fail_the_batch(load):
    rng = np.random.default_rng(0)
    original = np.frombuffer(encode_image(SAMPLE_IMAGE, "a.jpg"), np.uint8)
    corrupted = np.tile(original, (400, 1))
    corrupted[np.arange(400)[:, None], rng.integers(3, 220, (400, 2))] = rng.integers(
        0, 256, (400, 2)
    )
    intact, *decoded = load(original.tobytes(), *(row.tobytes() for row in corrupted))
    assert (
        intact is not None
        and len(decoded) == 400
        and 0 < sum(image is None for image in decoded) < 400
    )


@given(st.sampled_from(["a.png", "a.bmp"]), st.integers(0, 10**6))
def test_corrupt_file_decodes_or_raises_image_error(name, seed):
    rng = np.random.default_rng(seed)
    original = encode_image(SAMPLE_IMAGE, name)
    for _ in range(20):
        corrupted = np.frombuffer(original, np.uint8).copy()
        corrupted[rng.integers(2, 220, 2)] = rng.integers(0, 256, 2)
        try:
            image = decode_image(corrupted.tobytes())
        except ImageError:
            continue
        assert image.dtype == np.uint8 and image.size and image.shape[2:] in ((), (3,))
