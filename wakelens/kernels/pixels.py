"""Exact integer operations on a single image: an ``H x W`` greyscale or ``H x W x 3`` BGR uint8 array."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from wakelens.kernels.graphs import label_connected_components

# BT.601 luma weights for blue, green and red, scaled by 32768.
LUMA_WEIGHTS = (3735, 19235, 9798)
# 5-tap binomial approximation of a Gaussian kernel, scaled by 16.
BLUR_TAPS = (1, 4, 6, 4, 1)

BLACK, WHITE = 0, 255


class ImageError(ValueError):
    """Raised when an image cannot be processed. Jobs record the error with the image's key and continue."""


@dataclass(frozen=True)
class Noise:
    """Pepper noise sampled with replacement over the whole image, with ``fraction`` samples per black pixel.

    The RNG is seeded only from the seed and the image's key, so a retried task produces the same image.
    """

    fraction: float = 0.1
    seed: int = 42

    def budget(self, black_pixels: int) -> int:
        return int(self.fraction * black_pixels)

    def draw(self, binary: np.ndarray, key: object) -> dict[str, np.ndarray]:
        """Sample the ``x`` and ``y`` coordinates of the noise pixels."""
        rng = np.random.default_rng(
            int.from_bytes(hashlib.sha256(f"{self.seed}:{key}".encode()).digest())
        )
        y, x = np.divmod(
            rng.integers(binary.size, size=self.budget(count_black_pixels(binary))),
            binary.shape[1],
        )
        return {"x": x, "y": y}

    def apply(self, image: np.ndarray, key: object) -> tuple[np.ndarray, dict]:
        """Run ``cut_at_median`` and add noise. Stats include ``budget`` (samples) and ``blackened`` (pixels flipped)."""
        binary, stats = cut_at_median(image)
        coords = self.draw(binary, key)
        noisy = set_pixels_black(binary, **coords)
        return noisy, {
            **stats,
            "budget": len(coords["x"]),
            "blackened": count_black_pixels(noisy) - stats["black_pixels"],
        }


def check_size(height: int, width: int) -> None:
    if min(height, width) <= 0:
        raise ImageError(f"unusable size {width}x{height}")


def digest(image: np.ndarray) -> str:
    """Return the SHA-256 hex digest of the pixels, in row-major order with interleaved channels."""
    return hashlib.sha256(np.ascontiguousarray(image)).hexdigest()


def to_grey(image: np.ndarray) -> np.ndarray:
    if image.ndim == 2:
        return image
    luma = sum(
        image[..., channel] * np.int32(weight)
        for channel, weight in enumerate(LUMA_WEIGHTS)
    )
    return ((luma + 16384) >> 15).astype(np.uint8)


def to_colour(image: np.ndarray) -> np.ndarray:
    return image if image.ndim == 3 else np.stack([image] * 3, axis=-1)


def histogram(image: np.ndarray) -> np.ndarray:
    """Count the pixels at each of the 256 grey levels."""
    return np.bincount(to_grey(image).ravel(), minlength=256)


def median_level(image: np.ndarray) -> int:
    """Return the lowest grey level with at least half of the pixels at or below it."""
    cumulative_counts = histogram(image).cumsum()
    return int(np.searchsorted(2 * cumulative_counts, cumulative_counts[-1]))


def binarise(image: np.ndarray, threshold: int | None = None) -> np.ndarray:
    """Map grey levels strictly above ``threshold`` (default: the image's median) to white and the rest to black."""
    grey = to_grey(image)
    return (grey > (median_level(grey) if threshold is None else threshold)) * np.uint8(
        WHITE
    )


def cut_at_median(image: np.ndarray) -> tuple[np.ndarray, dict]:
    """Binarise the image at its median grey level, and return it with ``threshold`` and ``black_pixels`` stats."""
    grey = to_grey(image)
    threshold = median_level(grey)
    binary = binarise(grey, threshold)
    return binary, {"threshold": threshold, "black_pixels": count_black_pixels(binary)}


def count_black_pixels(image: np.ndarray) -> int:
    return image.size - np.count_nonzero(image)


def set_pixels_black(image: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    result = image.copy()
    result[y, x] = BLACK
    return result


def blur(image: np.ndarray) -> np.ndarray:
    """Apply a 5x5 Gaussian blur per channel, rounding once. Borders are reflected without repeating the edge pixel."""
    height, width = image.shape[:2]
    padded = (
        image.take(_reflect_indices(height), axis=0)
        .take(_reflect_indices(width), axis=1)
        .astype(np.uint16)
    )
    vertical_pass = sum(
        tap * padded[shift : shift + height] for shift, tap in enumerate(BLUR_TAPS)
    )
    blurred = sum(
        tap * vertical_pass[:, shift : shift + width]
        for shift, tap in enumerate(BLUR_TAPS)
    )
    return ((blurred + 128) >> 8).astype(np.uint8)


def pyramid_down(image: np.ndarray) -> np.ndarray:
    """Blur and downsample the image to the next level of a Gaussian pyramid."""
    return blur(image)[::2, ::2]


def find_white_regions(binary: np.ndarray) -> dict[str, np.ndarray]:
    """Return the area and bounding box of each 8-connected non-zero region, with its first pixel's offset as its ID."""
    width = binary.shape[1]
    stride = width + 2
    run_start, run_end = (
        np.flatnonzero(np.diff(np.pad(binary > 0, ((0, 0), (1, 1))).ravel()))
        .reshape(-1, 2)
        .T
    )
    # A run's adjacent runs in the next row form a contiguous index range.
    first = np.searchsorted(run_end, run_start + stride)
    stop = np.searchsorted(run_start, run_end + stride, side="right")
    upper_run = np.repeat(np.arange(len(run_start)), stop - first)
    lower_run = (
        first[upper_run]
        + np.arange(len(upper_run))
        - np.searchsorted(upper_run, upper_run)
    )
    roots, labels = np.unique(
        label_connected_components(len(run_start), upper_run, lower_run),
        return_inverse=True,
    )

    y, x = np.divmod(run_start, stride)

    def reduce_by_region(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        result = values[roots]
        ufunc.at(result, labels, values)
        return result

    return {
        "region_id": (y * width + x)[roots],
        "area": np.bincount(labels, run_end - run_start, len(roots)).astype(np.int64),
        "min_x": reduce_by_region(np.minimum, x),
        "min_y": y[roots],
        "max_x": reduce_by_region(np.maximum, x + run_end - run_start - 1),
        "max_y": reduce_by_region(np.maximum, y),
    }


def _reflect_indices(size: int) -> np.ndarray:
    """Return the indices -2 to ``size + 1``, reflected at the borders until they are in bounds."""
    period = max(2 * size - 2, 1)
    wrapped = np.arange(-2, size + 2) % period
    return np.minimum(wrapped, period - wrapped)
