"""Distances on the WGS-84 ellipsoid, in kilometres."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelens.functions.columns import ColumnOrName, column, with_pushdown_barrier
from wakelens.kernels import ellipsoid
from wakelens.kernels.ellipsoid import (
    ECCENTRICITY_SQ,
    EQUATORIAL_RADIUS_KM,
    SECOND_ECCENTRICITY_SQ,
)
from wakelens.session import ship_package

SHORT_RANGE_KM = 300.0
KM_PER_DEGREE = 111.195
AXES = ("x", "y", "z")

# Doubles represent multiples of 2**-36 km (15 nanometres) exactly up to 131,072 km.
_STEPS_PER_KM = 2.0**36


def geodesic_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the geodesic distance between any two points, including antipodal ones.

    Longitudes wrap. The result is null if a coordinate is null, NaN or infinite, or a latitude is out of range.
    The solver is iterative, so it runs as an Arrow UDF; ``with_short_km`` runs entirely in the JVM.
    """
    ship_package(SparkSession.active())
    geodesic_udf = F.arrow_udf(_geodesic_km, "double")
    # Mark the UDF nondeterministic so Catalyst does not inline it into filters and evaluate every pair twice.
    return geodesic_udf.asNondeterministic()(lat1, lon1, lat2, lon2)


def with_short_km(
    rows: DataFrame, output_col: str, lat1: str, lon1: str, lat2: str, lon2: str
) -> DataFrame:
    """Add the geodesic distance between nearby points, using built-in expressions only.

    The chord length is corrected for the ellipsoid's curvature in its direction. The error is about a millimetre
    at ``SHORT_RANGE_KM`` and much smaller below it. Longer distances are underestimated but still exceed that
    range, so they can be filtered out.
    """
    chord_exprs = {
        "_rise": f"{1 - ECCENTRICITY_SQ}D * (_normal2 * sin(radians({lat2})) - _normal1 * sin(radians({lat1})))",
        "_flat_sq": "pow(_axis2 - _axis1, 2) + 4 * _axis1 * _axis2 * pow(sin(radians(_apart) / 2), 2)",
    }
    steps = [
        {
            "_normal1": _prime_vertical_radius_km(lat1),
            "_normal2": _prime_vertical_radius_km(lat2),
            "_apart": f"(double({lon2}) - {lon1}) % 360",
        },
        {
            "_axis1": f"_normal1 * {_cosine(lat1)}",
            "_axis2": f"_normal2 * {_cosine(lat2)}",
        },
        chord_exprs,
        {"_chord_sq": "_flat_sq + _rise * _rise"},
        {
            "_bend": f"pow(_chord_sq + {SECOND_ECCENTRICITY_SQ}D * _rise * _rise, 2) / (_normal1 * _normal2)"
        },
    ]
    for step in steps:
        rows = rows.selectExpr(
            "*", *[f"{expr} AS {alias}" for alias, expr in step.items()]
        )
    km = F.expr(
        "sqrt(_chord_sq + _bend / 12 + _bend * _bend / (90 * greatest(_chord_sq, 1e-30)))"
    )
    return rows.withColumn(output_col, with_pushdown_barrier(km)).drop(
        *[alias for step in steps for alias in step]
    )


def with_cartesian_km(rows: DataFrame) -> DataFrame:
    """Add ECEF coordinates ``x``, ``y`` and ``z``, which need no special handling at the poles or antimeridian."""
    parallel_radius = f"{_prime_vertical_radius_km('lat')} * {_cosine('lat')}"
    return rows.selectExpr(
        "*",
        f"{parallel_radius} * cos(radians(lon)) AS x",
        f"{parallel_radius} * sin(radians(lon)) AS y",
        f"{_prime_vertical_radius_km('lat')} * {1 - ECCENTRICITY_SQ}D * sin(radians(lat)) AS z",
    )


def ecef_to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Return the latitude and longitude of an ECEF point projected onto the ellipsoid."""
    return F.degrees(F.atan2(z, F.hypot(x, y) * (1 - ECCENTRICITY_SQ))), F.degrees(
        F.atan2(y, x)
    )


def longitude_delta(from_lon: str, to_lon: str) -> Column:
    """Return the shortest signed longitude difference, in (-180, 180]."""
    return F.expr(f"180 - pmod(180 - (double({to_lon}) - {from_lon}), 360)")


def flat_offset_km(start_prefix: str, end_prefix: str) -> tuple[Column, Column]:
    """Return the north and east offsets in kilometres between two points, given their column prefixes.

    The equirectangular approximation is accurate to about 1% for nearby points. Use it to characterise movement,
    not to measure distance.
    """
    east_km_per_degree = F.expr(
        f"cos(radians(({start_prefix}lat + {end_prefix}lat) / 2)) * {KM_PER_DEGREE}D"
    )
    north_km = F.expr(
        f"(double({end_prefix}lat) - {start_prefix}lat) * {KM_PER_DEGREE}D"
    )
    return (
        north_km,
        longitude_delta(f"{start_prefix}lon", f"{end_prefix}lon") * east_km_per_degree,
    )


def flat_km(start_prefix: str, end_prefix: str) -> Column:
    """Return the Euclidean norm of ``flat_offset_km``."""
    north_km, east_km = flat_offset_km(start_prefix, end_prefix)
    return F.sqrt(north_km**2 + east_km**2)


def interpolate_leg(fraction: Column) -> tuple[Column, Column]:
    """Interpolate linearly in degrees from ``prev_lat``, ``prev_lon`` to ``lat``, ``lon`` at ``fraction``.

    Longitude follows the shorter arc and is wrapped to [-180, 180).
    """
    lon = F.col("prev_lon") + fraction * longitude_delta("prev_lon", "lon")
    wrapped_lon = (
        F.when(lon >= 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)
    )
    return F.col("prev_lat") + fraction * F.expr("double(lat) - prev_lat"), wrapped_lon


def quantise_km(km: ColumnOrName) -> Column:
    """Round a distance to a binary fixed-point grid so that sums are exact and order-independent."""
    return F.rint(column(km) * _STEPS_PER_KM) / _STEPS_PER_KM


def sum_km(km: ColumnOrName) -> Column:
    """Sum distances, returning 0 if there are none. The total does not depend on partitioning."""
    return F.coalesce(F.sum(quantise_km(km)), F.lit(0.0))


def _geodesic_km(
    lat1: pa.Array, lon1: pa.Array, lat2: pa.Array, lon2: pa.Array
) -> pa.Array:
    km = ellipsoid.geodesic_km(
        *(
            degrees.to_numpy(zero_copy_only=False)
            for degrees in (lat1, lon1, lat2, lon2)
        )
    )
    return pa.array(km, mask=np.isnan(km))


def _prime_vertical_radius_km(lat: str) -> str:
    """Build a SQL expression for the radius of curvature in the east-west direction."""
    return f"{EQUATORIAL_RADIUS_KM}D / sqrt(1 - {ECCENTRICITY_SQ}D * pow(sin(radians({lat})), 2))"


def _cosine(lat: str) -> str:
    """Build a SQL expression for the cosine of a latitude, evaluating to exactly 0 at the poles."""
    return f"sin(radians(90 - abs(double({lat}))))"
