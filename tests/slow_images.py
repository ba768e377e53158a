"""Independent reference implementations: naive per-pixel image operations and Java's codecs."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]


class JavaImages:
    """Wrapper around ``javax.imageio`` in the Spark session's JVM."""

    def __init__(self, spark: SparkSession):
        self.java = spark._jvm.java
        self.imageio = spark._jvm.javax.imageio

    def decode(self, content: bytes) -> np.ndarray | None:
        """Return BGR pixels, or None if unreadable. Java tolerates a missing end marker, so that is checked here."""
        end_markers = {
            b"\x89P": b"IEND\xaeB`\x82",
            b"\xff\xd8": b"\xff\xd9",
            b"BM": b"",
        }
        if content[:2] not in end_markers or not content.endswith(
            end_markers[content[:2]]
        ):
            return None
        try:
            image = self.read(content)
        except Py4JError:
            return None
        height = image.getHeight()
        width = image.getWidth()
        colour_model = image.getColorModel()
        if colour_model.getNumColorComponents() == 1:
            intensities = self._integers(
                image.getRaster().getSamples(
                    0, 0, width, height, 0, self._ints(width * height)
                )
            )
            return to_bgr(
                (intensities >> (colour_model.getComponentSize(0) - 8))
                .astype(np.uint8)
                .reshape(height, width)
            )
        argb = self._integers(
            image.getRGB(0, 0, width, height, self._ints(width * height), 0, width)
        )
        return argb.astype("<u4").view(np.uint8).reshape(height, width, 4)[..., :3]

    def read(self, content: bytes):
        return self.imageio.ImageIO.read(self.java.io.ByteArrayInputStream(content))

    def recode(
        self,
        content: bytes,
        format_name: str,
        image_type: str,
        progressive: bool = False,
    ) -> bytes:
        """Convert the image to the given ``BufferedImage`` type and re-encode it with Java."""
        source = self.read(content)
        image_class = self.java.awt.image.BufferedImage
        image = image_class(
            source.getWidth(),
            source.getHeight(),
            getattr(image_class, f"TYPE_{image_type}"),
        )
        bounds = (0, 0, source.getWidth(), source.getHeight())
        image.setRGB(
            *bounds,
            source.getRGB(*bounds, self._ints(bounds[2] * bounds[3]), 0, bounds[2]),
            0,
            bounds[2],
        )
        writer = self.imageio.ImageIO.getImageWritersByFormatName(format_name).next()
        parameters = writer.getDefaultWriteParam()
        output = self.java.io.ByteArrayOutputStream()
        if progressive:
            parameters.setProgressiveMode(self.imageio.ImageWriteParam.MODE_DEFAULT)
        stream = self.imageio.stream.MemoryCacheImageOutputStream(output)
        writer.setOutput(stream)
        writer.write(None, self.imageio.IIOImage(image, None, None), parameters)
        stream.close()
        return bytes(output.toByteArray())

    def _ints(self, n: int):
        return self.java.nio.IntBuffer.allocate(n).array()

    def _integers(self, values) -> np.ndarray:
        buffer = self.java.nio.ByteBuffer.allocate(4 * len(values))
        buffer.asIntBuffer().put(values)
        return np.frombuffer(buffer.array(), ">u4")


def unpack(raster: dict | None) -> np.ndarray | None:
    """Return the BGR pixels of a raster struct, or None if it is null or invalid."""
    if (
        not raster
        or raster["nchannels"] not in (1, 3, 4)
        or min(raster["height"], raster["width"]) <= 0
    ):
        return None
    shape = (raster["height"], raster["width"], raster["nchannels"])
    if len(raster["data"] or b"") != shape[0] * shape[1] * shape[2]:
        return None
    return to_bgr(np.frombuffer(raster["data"], np.uint8).reshape(shape))


def hash_pixels(image: np.ndarray) -> str:
    return hashlib.sha256(image.astype(np.uint8).tobytes()).hexdigest()


def to_bgr(image: np.ndarray) -> np.ndarray:
    image = np.atleast_3d(image)
    return image.repeat(3, axis=2) if image.shape[2] == 1 else image[..., :3]


def grey(image: np.ndarray) -> np.ndarray:
    return (to_bgr(image).astype(int) @ [3735, 19235, 9798] + 16384) // 32768


def median(image: np.ndarray) -> int:
    intensities = sorted(grey(image).ravel().tolist())
    return intensities[(len(intensities) - 1) // 2]


def binarise(image: np.ndarray) -> np.ndarray:
    return np.where(grey(image) > median(image), 255, 0)


def blur(image: np.ndarray) -> np.ndarray:
    def reflect_index(index: int, size: int) -> int:
        while size > 1 and not 0 <= index < size:
            index = -index if index < 0 else 2 * (size - 1) - index
        return index if size > 1 else 0

    total, (height, width) = np.zeros(image.shape, dtype=int), image.shape[:2]
    taps = {-2: 1, -1: 4, 0: 6, 1: 4, 2: 1}
    for dy, dx in itertools.product(taps, taps):
        rows = [reflect_index(y + dy, height) for y in range(height)]
        columns = [reflect_index(x + dx, width) for x in range(width)]
        total += taps[dy] * taps[dx] * image[np.ix_(rows, columns)].astype(int)
    return (total + 128) // 256


def get_ring_offsets(pattern: str) -> list[tuple[int, int]]:
    """Return the pixel offsets whose distance rounds to the pattern's radius (3, 2 or 1), sorted by angle."""
    radius = {"9_16": 3, "7_12": 2, "5_8": 1}[pattern]
    candidates = itertools.product(range(-3, 4), repeat=2)
    return sorted(
        (offset for offset in candidates if round(math.hypot(*offset)) == radius),
        key=lambda offset: math.atan2(*offset),
    )


def corners(
    image: np.ndarray, threshold: int = 10, pattern: str = "9_16"
) -> dict[tuple[int, int], int]:
    intensities = grey(image).tolist()
    arc_length = int(pattern.split("_")[0])
    offsets = get_ring_offsets(pattern)
    scores = {}
    for y, x in itertools.product(
        range(3, len(intensities) - 3), range(3, len(intensities[0]) - 3)
    ):
        differences = [
            intensities[y + dy][x + dx] - intensities[y][x] for dx, dy in offsets
        ]
        if sum(abs(difference) > threshold for difference in differences) >= arc_length:
            arcs = [
                (differences * 2)[start : start + arc_length]
                for start in range(len(offsets))
            ]
            margin = max(max(min(arc), -max(arc)) for arc in arcs)
            if margin > threshold:
                scores[x, y] = margin - 1
    return scores


def keypoints(
    image: np.ndarray, threshold: int = 10, pattern: str = "9_16"
) -> dict[tuple[int, int], int]:
    scores = corners(image, threshold, pattern)
    return {
        (x, y): score
        for (x, y), score in scores.items()
        if all(score > scores.get((x + dx, y + dy), 0) for dx, dy in NEIGHBOUR_OFFSETS)
    }


def find_connected_components(mask: np.ndarray) -> list[tuple]:
    """Return (first offset, area, min x, min y, max x, max y) for each connected component, using flood fill."""
    unvisited = {(int(x), int(y)) for y, x in np.argwhere(mask)}
    components = []
    while unvisited:
        region = [unvisited.pop()]
        for x, y in region:
            neighbours = unvisited & {(x + dx, y + dy) for dx, dy in NEIGHBOUR_OFFSETS}
            unvisited -= neighbours
            region += neighbours
        xs, ys = zip(*region)
        components.append(
            (
                min(y * mask.shape[1] + x for x, y in region),
                len(region),
                min(xs),
                min(ys),
                max(xs),
                max(ys),
            )
        )
    return sorted(components)
