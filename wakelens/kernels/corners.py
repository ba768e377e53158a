"""FAST corner detection (Rosten and Drummond 2006) and keypoint rendering for a single image."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wakelens.kernels.pixels import to_colour, to_grey

# Per pattern: the required arc length, and half of the ring as (dx, dy) offsets. The other half is its negation.
RING_PATTERNS = {
    "9_16": (9, ((0, 3), (1, 3), (2, 2), (3, 1), (3, 0), (3, -1), (2, -2), (1, -3))),
    "7_12": (7, ((0, 2), (1, 2), (2, 1), (2, 0), (2, -1), (1, -2))),
    "5_8": (5, ((0, 1), (1, 1), (1, 0), (1, -1))),
}
BORDER = 3
MARK_RADIUS = 3
BLUE = (255, 0, 0)

_PIXELS_PER_BAND = 16384


@dataclass(frozen=True)
class Detector:
    """FAST corner detector with optional non-maximum suppression.

    A corner has an arc of ring pixels that are all brighter, or all darker, by more than ``threshold``.
    Its score is the largest threshold that it would still pass. With ``suppress``, a corner is a keypoint only
    if its score is strictly greater than those of its eight neighbours.
    """

    threshold: int = 10
    suppress: bool = True
    pattern: str = "9_16"

    def __post_init__(self):
        if self.pattern not in RING_PATTERNS:
            raise ValueError(f"pattern must be one of {', '.join(RING_PATTERNS)}")
        if not 0 <= self.threshold <= 255:
            raise ValueError("threshold must be between 0 and 255")

    def corners(self, image: np.ndarray) -> dict[str, np.ndarray]:
        """Return ``x``, ``y`` and ``score`` for all corners, with a ``peak`` flag for local maxima."""
        scores = _compute_corner_scores(to_grey(image), self.pattern)
        y, x = np.nonzero(scores >= self.threshold)
        max_neighbour_score = np.max(
            [scores[y + dy, x + dx] for dx, dy in get_ring_offsets("5_8")],
            axis=0,
            initial=0,
        )
        return {
            "x": x,
            "y": y,
            "score": scores[y, x],
            "peak": scores[y, x] > max_neighbour_score,
        }

    def keypoints(self, image: np.ndarray) -> dict[str, np.ndarray]:
        """Return ``x``, ``y`` and ``score`` for each keypoint."""
        corners = self.corners(image)
        is_peak = corners.pop("peak")
        return (
            {name: values[is_peak] for name, values in corners.items()}
            if self.suppress
            else corners
        )


def get_ring_offsets(pattern: str) -> list[tuple[int, int]]:
    half_ring = RING_PATTERNS[pattern][1]
    return [*half_ring, *((-dx, -dy) for dx, dy in half_ring)]


def render_keypoint_mask(
    shape: tuple[int, ...], x: np.ndarray, y: np.ndarray, smooth: bool
) -> np.ndarray:
    """Render an alpha mask (0 to 255) with a circle around each keypoint.

    With ``smooth``, circles are anti-aliased by distance from the ideal circle. Otherwise the 16-pixel detector
    ring is drawn.
    """
    if smooth:
        dy, dx = np.mgrid[
            -MARK_RADIUS : MARK_RADIUS + 1, -MARK_RADIUS : MARK_RADIUS + 1
        ].reshape(2, -1)
        alpha = np.rint(
            255 * np.clip(1 - np.abs(np.hypot(dx, dy) - MARK_RADIUS), 0, 1)
        ).astype(np.uint8)
    else:
        dx, dy = np.array(get_ring_offsets("9_16")).T
        alpha = np.full(len(dx), 255, dtype=np.uint8)
    mask = np.zeros(shape[0] * shape[1], dtype=np.uint8)
    np.maximum.at(
        mask,
        ((y[:, None] + dy) * shape[1] + x[:, None] + dx).ravel(),
        np.tile(alpha, len(x)),
    )
    return mask.reshape(shape[:2])


def blend_colour(
    image: np.ndarray, mask: np.ndarray, colour: tuple[int, int, int] = BLUE
) -> np.ndarray:
    """Alpha-blend ``colour`` onto a BGR copy of the image, using ``mask`` as the per-pixel opacity."""
    blended = to_colour(image).copy()
    indices = np.nonzero(mask)
    alpha = mask[indices].astype(np.int32)[:, None]
    blended[indices] = (
        blended[indices] * (255 - alpha) + np.array(colour) * alpha + 127
    ) // 255
    return blended


def _compute_corner_scores(grey: np.ndarray, pattern: str) -> np.ndarray:
    """Compute each pixel's score (negative on the border), in row bands so the working set fits in the CPU cache."""
    height, width = grey.shape
    scores = np.full(grey.shape, -1, dtype=np.int16)
    if min(height, width) <= 2 * BORDER:
        return scores
    arc_length = RING_PATTERNS[pattern][0]
    offsets = get_ring_offsets(pattern)
    unrolled = offsets + offsets[: arc_length - 1]
    band_rows = max(1, _PIXELS_PER_BAND // width)
    for top in range(BORDER, height - BORDER, band_rows):
        bottom = min(top + band_rows, height - BORDER)
        ring = np.stack(
            [
                grey[top + dy : bottom + dy, BORDER + dx : width - BORDER + dx]
                for dx, dy in unrolled
            ]
        )
        centre = grey[top:bottom, BORDER:-BORDER].astype(np.int16)
        bright_contrast = (
            _sliding_window_reduce(np.minimum, ring, arc_length).max(axis=0) - centre
        )
        dark_contrast = centre - _sliding_window_reduce(
            np.maximum, ring, arc_length
        ).min(axis=0)
        scores[top:bottom, BORDER:-BORDER] = (
            np.maximum(bright_contrast, dark_contrast) - 1
        )
    return scores


def _sliding_window_reduce(
    reducer: np.ufunc, planes: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``window_size`` planes by repeatedly doubling the span."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        planes = reducer(planes[:-step], planes[step:])
        span = span + step
    return planes
