"""Sequential algorithms over ordered fixes. Each step depends on earlier results, ruling out window functions."""

from __future__ import annotations

import numpy as np

from wakelens.kernels.ellipsoid import cartesian_km, geodesic_km

_INITIAL_LOOKAHEAD = 64
# Local error maxima within this fraction of a segment's maximum error are treated as ties.
_RELATIVE_TIE_TOLERANCE = 0.001


def flag_reachable_fixes(
    epoch_s: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    track_starts: np.ndarray,
    max_speed_kmh: float,
) -> np.ndarray:
    """Flag the fixes to keep: each track's first, and any reachable from the last kept fix at ``max_speed_kmh``."""
    points = cartesian_km(lat, lon)
    km_per_s = max_speed_kmh / 3600

    def find_next_reachable(anchor: int, end: int) -> int:
        """Search ahead in chunks of doubling size, computing the geodesic only where chord bounds are inconclusive."""
        start, chunk_size = anchor + 1, _INITIAL_LOOKAHEAD
        while start < end:
            rows = np.arange(start, min(start + chunk_size, end))
            max_km = (epoch_s[rows] - epoch_s[anchor]) * km_per_s
            chord_km = np.linalg.norm(points[rows] - points[anchor], axis=1)
            reachable = _geodesic_upper_bound(chord_km) <= max_km
            if (
                ambiguous := (chord_km <= max_km) & ~np.maximum.accumulate(reachable)
            ).any():
                src = np.full(ambiguous.sum(), anchor)
                dst = rows[ambiguous]
                reachable[ambiguous] = (
                    geodesic_km(lat[src], lon[src], lat[dst], lon[dst])
                    <= max_km[ambiguous]
                )
            if reachable.any():
                return start + int(reachable.argmax())
            start = start + chunk_size
            chunk_size = 2 * chunk_size
        return end

    # A run of dropped fixes can only start at a fix that may be unreachable from its predecessor.
    steps_km = _geodesic_upper_bound(np.linalg.norm(np.diff(points, axis=0), axis=1))
    anchors = np.flatnonzero(steps_km > np.diff(epoch_s) * km_per_s)
    track_ends = np.append(track_starts, len(epoch_s))[
        np.searchsorted(track_starts, anchors, side="right")
    ]
    keep_mask = np.ones(len(epoch_s), dtype=bool)
    anchor_idx = 0
    while anchor_idx < len(anchors):
        next_reachable = find_next_reachable(
            anchors[anchor_idx], track_ends[anchor_idx]
        )
        keep_mask[anchors[anchor_idx] + 1 : next_reachable] = False
        anchor_idx = np.searchsorted(anchors, next_reachable)
    return keep_mask


def douglas_peucker_mask(
    epoch_s: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    track_starts: np.ndarray,
    tolerance_km: float,
) -> np.ndarray:
    """Return a mask of the fixes retained by Douglas-Peucker simplification with time-synchronised error.

    Each iteration splits all unresolved segments of all tracks at their maximum-error fix. Near-ties go to the most
    central peak: on a zigzag the exact maximum is always next to an endpoint, so splitting there takes quadratic time.
    """
    lat = lat.astype(np.float64)
    lon = lon.astype(np.float64)
    points = cartesian_km(lat, lon)
    keep_mask = np.zeros(len(epoch_s), dtype=bool)
    keep_mask[track_starts] = keep_mask[track_starts - 1] = True
    rows = np.flatnonzero(~keep_mask)
    while len(rows):
        anchors = np.flatnonzero(keep_mask)
        segment = np.searchsorted(anchors, rows)
        start = anchors[segment - 1]
        end = anchors[segment]
        fraction = (epoch_s[rows] - epoch_s[start]) / (epoch_s[end] - epoch_s[start])
        delta_lon = 180 - (180 - (lon[end] - lon[start])) % 360
        interpolated = cartesian_km(
            lat[start] + fraction * (lat[end] - lat[start]),
            lon[start] + fraction * delta_lon,
        )
        error = np.linalg.norm(interpolated - points[rows], axis=1)
        exceeds_tolerance = _geodesic_upper_bound(error) > tolerance_km

        max_error = np.zeros(len(anchors))
        best_score = np.zeros(len(anchors), dtype=int)
        np.maximum.at(max_error, segment, error)
        peak_threshold = np.maximum(np.roll(error, 1), np.roll(error, -1)).clip(
            (1 - _RELATIVE_TIE_TOLERANCE) * max_error[segment], max_error[segment]
        )
        split_score = (exceeds_tolerance & (error >= peak_threshold)) * np.minimum(
            rows - start, end - rows
        )
        np.maximum.at(best_score, segment, split_score)
        candidates = np.flatnonzero(
            exceeds_tolerance & (split_score == best_score[segment])
        )
        keep_mask[rows[candidates[np.diff(segment[candidates], prepend=0) > 0]]] = True
        rows = rows[(best_score[segment] > 0) & ~keep_mask[rows]]
    return keep_mask


def _geodesic_upper_bound(chord_km):
    """Return an upper bound on the geodesic distance that holds globally and is tight for short chords."""
    return chord_km * (1 + 4e-9 * chord_km * chord_km)
