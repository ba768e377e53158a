"""Distances on the WGS-84 ellipsoid for arrays of position pairs.

Uses the series from Vincenty (1975). Vincenty's iteration does not converge for nearly antipodal points, so those
pairs are solved for the initial azimuth instead, on which longitude depends monotonically (Karney 2013).
"""

from __future__ import annotations

import numpy as np

# WGS-84: equatorial radius and flattening.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
ECCENTRICITY_SQ = FLATTENING * (2 - FLATTENING)
SECOND_ECCENTRICITY_SQ = ECCENTRICITY_SQ / (1 - ECCENTRICITY_SQ)

_MAX_ITERATIONS = 12
_BISECTIONS = 56


def geodesic_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Compute geodesic distances between points given in degrees, returning NaN for invalid coordinates."""
    lat1, lon1, lat2, lon2 = (
        np.asarray(degrees, dtype=np.float64) for degrees in (lat1, lon1, lat2, lon2)
    )
    km = np.full(lat1.shape, np.nan)
    idx = np.flatnonzero(
        (np.abs(lat1) <= 90)
        & (np.abs(lat2) <= 90)
        & np.isfinite(lon1)
        & np.isfinite(lon2)
    )
    endpoints = np.array([*_reduced_latitude(lat1[idx]), *_reduced_latitude(lat2[idx])])
    lon_delta = np.abs(np.fmod(lon2[idx], 360) - np.fmod(lon1[idx], 360)) % 360
    target = np.radians(np.minimum(lon_delta, 360 - lon_delta))

    omega = target / np.sqrt(1 - ECCENTRICITY_SQ * endpoints[1] * endpoints[3])
    for _ in range(_MAX_ITERATIONS):
        omega = np.minimum(omega, np.pi)
        km[idx], residual, sin_arc = _evaluate_great_circle(endpoints, omega, target)
        active = np.abs(residual) > 1e-7 * sin_arc
        if not active.any():
            return km
        idx = idx[active]
        endpoints = endpoints[:, active]
        target = target[active]
        omega = (omega + residual)[active]
    km[idx] = _bisect_azimuth(endpoints, target)
    return km


def cartesian_km(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert positions to ECEF (x, y, z) rows. The chord between two points is never longer than the geodesic."""
    sin_beta, cos_beta = _reduced_latitude(np.asarray(lat, dtype=np.float64))
    lon = np.radians(lon, dtype=np.float64)
    parallel_radius = EQUATORIAL_RADIUS_KM * cos_beta
    return np.stack(
        [
            parallel_radius * np.cos(lon),
            parallel_radius * np.sin(lon),
            POLAR_RADIUS_KM * sin_beta,
        ],
        axis=-1,
    )


def _reduced_latitude(lat):
    sin_beta = (1 - FLATTENING) * np.sin(np.radians(lat))
    cos_beta = np.sin(np.radians(90 - np.abs(lat)))
    norm = np.sqrt(sin_beta**2 + cos_beta**2)
    return sin_beta / norm, cos_beta / norm


def _evaluate_great_circle(endpoints, omega, target):
    """Evaluate the great-circle arc that spans longitude ``omega`` on the auxiliary sphere."""
    sin1, cos1, sin2, cos2 = endpoints
    sin_omega = np.sin(omega)
    cos_omega = np.cos(omega)
    sin_arc = np.sqrt(
        (cos2 * sin_omega) ** 2 + (cos1 * sin2 - sin1 * cos2 * cos_omega) ** 2
    )
    cos_arc = sin1 * sin2 + cos1 * cos2 * cos_omega
    sin_alpha = cos1 * cos2 * sin_omega / np.maximum(sin_arc, 1e-300)
    cos_mid = np.clip(
        cos_arc - 2 * sin1 * sin2 / np.maximum(1 - sin_alpha**2, 1e-300), -1, 1
    )
    return (
        *_compute_length_and_residual(
            np.arctan2(sin_arc, cos_arc),
            sin_arc,
            cos_arc,
            cos_mid,
            sin_alpha,
            target - omega,
        ),
        sin_arc,
    )


def _bisect_azimuth(endpoints, target):
    """Compute distances by bisecting the azimuth at the poleward endpoint, mirrored into the southern hemisphere."""
    sin1, cos1, sin2, cos2 = np.where(
        np.abs(endpoints[0]) >= np.abs(endpoints[2]), endpoints, endpoints[[2, 3, 0, 1]]
    )
    sin1, sin2 = -np.abs(sin1), np.where(sin1 > 0, -sin2, sin2)
    south_of_east = np.zeros_like(target)
    step = np.pi / 4
    for _ in range(_BISECTIONS):
        sin_alpha = cos1 * np.cos(south_of_east)
        north1 = -cos1 * np.sin(south_of_east)
        north2 = np.sqrt(north1**2 + (sin1 - sin2) * (sin1 + sin2))
        sigma1 = np.arctan2(sin1, north1)
        sigma2 = np.arctan2(sin2, north2)
        omega = np.arctan2(sin_alpha * sin2, north2) - np.arctan2(
            sin_alpha * sin1, north1
        )
        arc = sigma2 - sigma1
        km, residual = _compute_length_and_residual(
            arc,
            np.sin(arc),
            np.cos(arc),
            np.cos(sigma1 + sigma2),
            sin_alpha,
            target - omega,
        )
        south_of_east = south_of_east + np.copysign(step, residual)
        step = step / 2
    return km


def _compute_length_and_residual(
    arc, sin_arc, cos_arc, cos_mid, sin_alpha, sphere_residual
):
    """Return the ellipsoidal length of an auxiliary-sphere arc and its longitude residual.

    By Clairaut's relation, length grows with longitude at the rate ``a * sin_alpha``. Applying this first-order
    correction leaves an error that is quadratic in the residual.
    """
    cos_sq = 1 - sin_alpha**2
    cos_2mid = 2 * cos_mid**2 - 1
    c = FLATTENING / 16 * cos_sq * (4 + FLATTENING * (4 - 3 * cos_sq))
    residual = sphere_residual + (1 - c) * FLATTENING * sin_alpha * (
        arc + c * sin_arc * (cos_mid + c * cos_arc * cos_2mid)
    )

    root = np.sqrt(1 + SECOND_ECCENTRICITY_SQ * cos_sq)
    k = (root - 1) / (root + 1)
    b = k * (1 - 3 / 8 * k**2)
    third_order = b / 6 * cos_mid * (4 * sin_arc**2 - 3) * (4 * cos_mid**2 - 3)
    delta_arc = b * sin_arc * (cos_mid + b / 4 * (cos_arc * cos_2mid - third_order))
    return (
        POLAR_RADIUS_KM * (1 + k**2 / 4) / (1 - k) * (arc - delta_arc)
        + EQUATORIAL_RADIUS_KM * sin_alpha * residual,
        residual,
    )
