import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import create_dataframe
from wakelens.functions.geodesy import SHORT_RANGE_KM, with_short_km
from wakelens.functions.packing import pack_position, unpack_position
from wakelens.kernels.ellipsoid import (
    EQUATORIAL_RADIUS_KM,
    POLAR_RADIUS_KM,
    cartesian_km,
    geodesic_km,
)

HALF_MERIDIAN_KM = 20003.931459

points = st.tuples(st.floats(-90, 90, width=32), st.floats(-180, 180, width=32))


def km(start, end) -> float:
    return geodesic_km(*[[degrees] for degrees in (*start, *end)])[0]


def integrate_geodesic(lat, azimuth, distance_km, steps=2000):
    """Return the endpoints of geodesics from longitude 0, using Runge-Kutta integration on the ellipsoid."""
    inv_sq_radii = (
        np.array([EQUATORIAL_RADIUS_KM, EQUATORIAL_RADIUS_KM, POLAR_RADIUS_KM]) ** -2.0
    )

    def derivative(state):
        normal = state[0] * inv_sq_radii
        return np.array(
            [
                state[1],
                -normal
                * ((state[1] ** 2 @ inv_sq_radii) / (normal**2).sum(axis=1))[:, None],
            ]
        )

    phi = np.radians(lat)
    step = (distance_km / steps)[:, None]
    heading = np.stack(
        [
            -np.sin(phi) * np.cos(azimuth),
            np.sin(azimuth),
            np.cos(phi) * np.cos(azimuth),
        ],
        axis=1,
    )
    state = np.array([cartesian_km(lat, 0 * lat), heading])
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + step / 2 * k1)
        k3 = derivative(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)
        )
    x, y, z = (state[0] * inv_sq_radii).T
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ((55, 12), (55, 12), 0),
        ((90, 0), (90, 77), 0),
        ((0, 0), (0, 1), 111.319491),
        ((0, 0), (1, 0), 110.574389),
        ((0, 179.5), (0, -179.5), 111.319491),
        ((0, 180), (0, 181), 111.319491),
        ((0, 0), (90, 0), 10001.965729),
        ((55, 12), (55, 13), 63.993584),
        ((55, 12), (55.125, 12.125), 16.044710),
        ((0, 0), (0, 180), HALF_MERIDIAN_KM),
        ((90, 0), (-90, 0), HALF_MERIDIAN_KM),
        ((33, 10), (-33, -170), HALF_MERIDIAN_KM),
        ((-30, 0), (29.9, 179.8), 19989.832828),
        ((0, 0), (0.5, 179.7), 19944.127421),
    ],
)
def test_known_distances(start, end, expected):
    assert km(start, end) == pytest.approx(expected, abs=1e-6)


def test_distance_matches_numerical_integration_up_to_antipode():
    rng = np.random.default_rng(0)
    lat = rng.uniform(-90, 90, 600)
    azimuth = rng.uniform(0, np.pi, 600)
    distance = np.concatenate(
        [
            10 ** rng.uniform(-3, 4.3, 300),
            rng.uniform(19800, np.pi * POLAR_RADIUS_KM, 300),
        ]
    )
    np.testing.assert_allclose(
        geodesic_km(lat, 0 * lat, *integrate_geodesic(lat, azimuth, distance)),
        distance,
        1e-10,
        1e-9,
    )


@given(points, points, points)
def test_distance_satisfies_metric_properties(a, b, c):
    assert km(a, b) == pytest.approx(km(b, a), abs=1e-7)
    assert 0 <= km(a, b) <= min(km(a, c) + km(c, b), HALF_MERIDIAN_KM) + 1e-6


@pytest.mark.parametrize("point", [(91, 0), (np.nan, 0), (0, np.inf), (-np.inf, 0)])
def test_distance_is_nan_for_invalid_coordinates(point):
    assert np.isnan(km(point, (0, 0))) and np.isnan(km((0, 0), point))


def test_short_range_formula_is_accurate_in_range_and_exceeds_limit_outside(spark):
    rng = np.random.default_rng(1)
    lat = rng.uniform(-90, 90, 2000)
    distance = 10 ** rng.uniform(-3, 4.3, 2000)
    endpoints = integrate_geodesic(lat, rng.uniform(0, 6.3, 2000), distance, steps=300)
    pairs_df = create_dataframe(
        spark, "a double, b double, c double, d double", zip(lat, 0 * lat, *endpoints)
    )
    short_km = with_short_km(pairs_df, "km", *"abcd").toArrow()["km"].to_numpy()
    in_range = distance <= SHORT_RANGE_KM
    np.testing.assert_allclose(
        short_km[in_range], distance[in_range], rtol=4e-9, atol=1e-9
    )
    assert (
        short_km[~in_range]
        > np.maximum(SHORT_RANGE_KM, distance[~in_range] * 2 / np.pi)
    ).all()


def test_position_packing_is_lossless_and_preserves_sort_order(spark):
    rng = np.random.default_rng(2)
    magnitudes = rng.integers(
        0, np.float32(90).view(np.int32), 20000, dtype=np.int32
    ).view(np.float32)
    edge_cases = np.float32([0, 90, 1e-45, *(2.0 ** np.arange(-149, 7))])
    lats = np.concatenate(
        [sign * values for sign in (1, -1) for values in (magnitudes, edge_cases)]
    )
    lats = np.concatenate([lats, lats, np.nextafter(lats, np.float32(0))])
    pairs = list(zip(lats.tolist(), rng.permutation(2 * lats).tolist()))
    packed_df = (
        create_dataframe(spark, "lat float, lon float", pairs)
        .repartition(4)
        .select(pack_position().alias("packed"))
    )
    unpacked = (
        packed_df.withColumns(unpack_position("packed")).toArrow().sort_by("packed")
    )
    assert list(
        zip(unpacked["lat"].to_pylist(), unpacked["lon"].to_pylist())
    ) == sorted(pairs)
