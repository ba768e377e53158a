"""Multi-target tracking of transmitters from their interleaved points, using dead reckoning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The uncertainty of a dead-reckoned position is a fixed jitter plus a drift that grows with time.
# A transmitter observed only once has no velocity estimate, so it uses UNKNOWN_DRIFT_KMH.
JITTER_KM = 0.02
DRIFT_KMH = 1.5
DRIFT_SPEED_RATIO = 0.3
UNKNOWN_DRIFT_KMH = 14.0

# Maximum residuals, as multiples of that uncertainty. Tracking is strict so that vessels sailing together are not merged
# into one zigzag. A sharp turn then splits a track, leaving both ends unmatched for the looser stitching limit to rejoin.
MAX_TRACKING_RESIDUAL = 2.0
MAX_STITCHING_RESIDUAL = 8.0

# Larger than the Earth's diameter, so groups offset by this distance along one axis cannot overlap.
_PIECE_SPACING_KM = 20_000


def associate_tracks(
    epoch_s: np.ndarray,
    points: np.ndarray,
    group_starts: np.ndarray,
    max_gap_s: int,
    max_speed_kmh: float,
) -> np.ndarray:
    """Return the index of each interleaved ECEF point's predecessor, or its own index if it starts a new track.

    A point is assigned to the most likely active track that can reach it, given that track's course and speed.
    ``group_starts`` splits the rows into independent groups, each sorted by time. All groups advance together, one
    distinct timestamp per step. A track is compared only with the points in a narrow band around its predicted
    position, so the cost is linear rather than quadratic in the number of transmitters.
    """
    group = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(epoch_s))
    )
    time_idx = np.cumsum(np.diff(epoch_s, prepend=0) != 0)
    step = time_idx - time_idx[group_starts][group]
    # Search along the axis that is closest to horizontal at the group's location.
    axis = np.abs(points[group_starts]).argmin(axis=1)[group]
    search_key = group * _PIECE_SPACING_KM + points[np.arange(len(points)), axis]

    predecessors = np.arange(len(epoch_s))
    heads = np.zeros(0, dtype=int)
    velocity = np.zeros_like(points)
    drift_kmh = np.full(len(points), UNKNOWN_DRIFT_KMH)
    for rows in np.split(
        np.lexsort((search_key, step)), np.cumsum(np.bincount(step))[:-1]
    ):
        current_s = np.full(len(group_starts), np.inf)
        current_s[group[rows]] = epoch_s[rows]
        gap_s = current_s[group[heads]] - epoch_s[heads]
        heads = heads[gap_s <= max_gap_s]
        hours = gap_s[gap_s <= max_gap_s] / 3600
        uncertainty = JITTER_KM + drift_kmh[heads] * hours
        predicted = search_key[heads] + velocity[heads, axis[heads]] * hours
        head_idx, row_idx = _range_join(
            search_key[rows], predicted, MAX_TRACKING_RESIDUAL * uncertainty
        )

        head = heads[head_idx]
        row = rows[row_idx]
        hours = hours[head_idx]
        uncertainty = uncertainty[head_idx]
        new_velocity = (points[row] - points[head]) / hours[:, None]
        speed_kmh = _row_norms(new_velocity)
        residual = _row_norms(new_velocity - velocity[head]) * hours / uncertainty
        feasible = np.flatnonzero(
            (speed_kmh <= max_speed_kmh) & (residual <= MAX_TRACKING_RESIDUAL)
        )
        for pairs in _greedy_matches(
            feasible[np.argsort((uncertainty * (1 + (4 * residual) ** 2))[feasible])],
            head,
            row,
        ):
            predecessors[row[pairs]], velocity[row[pairs]] = (
                head[pairs],
                new_velocity[pairs],
            )
            drift_kmh[row[pairs]] = DRIFT_KMH + DRIFT_SPEED_RATIO * speed_kmh[pairs]
            heads[head_idx[pairs]] = -1
        heads = np.concatenate([heads[heads >= 0], rows])
    return predecessors


def _range_join(
    sorted_values: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (range index, value index) pairs where the value lies in ``[centre - radius, centre + radius)``."""
    first = np.searchsorted(sorted_values, centres - radii)
    counts = np.searchsorted(sorted_values, centres + radii) - first
    range_idx = np.repeat(np.arange(len(centres)), counts)
    return range_idx, first[range_idx] + np.arange(len(range_idx)) - np.searchsorted(
        range_idx, range_idx
    )


def _greedy_matches(
    ranked: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of mutual best matches from pairs ranked best first, until no pair has both sides unmatched."""
    while len(ranked):
        best_left, best_right = (
            np.unique(side[ranked], return_index=True)[1] for side in (left, right)
        )
        matched = ranked[np.intersect1d(best_left, best_right, assume_unique=True)]
        yield matched
        if len(matched) == len(ranked):
            break
        ranked = ranked[
            ~np.isin(left[ranked], left[matched])
            & ~np.isin(right[ranked], right[matched])
        ]


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
