"""Forecast a vessel's position at its next report.

The model is dead reckoning with a learned weighted sum of recent velocities: the latest captures turns, and the older
ones smooth out position jitter. It uses Earth-centred (ECEF) coordinates, so it remains valid across the poles and the
antimeridian.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelens.functions.geodesy import (
    AXES,
    geodesic_km,
    ecef_to_lat_lon,
    with_cartesian_km,
)
from wakelens.functions.times import HOUR_S
from wakelens.operators.legs import LEG_ENDS, MAX_SPEED_KMH, REPORT_ORDER
from wakelens.operators.ordering import with_neighbours
from wakelens.operators.positions import VESSEL_KEYS, deduplicate_fixes
from wakelens.scratch import materialise

HISTORY_STEPS = 3

_LAGS = range(1, HISTORY_STEPS + 1)
_IRLS_ITERATIONS = 2
_ERROR_FLOOR_KM = 0.02


def forecast_positions(
    positions: DataFrame, cutoff_s: int, horizon_s: int = 600
) -> DataFrame:
    """Train on the fixes before ``cutoff_s``, and predict each later fix within ``horizon_s`` of its predecessor.

    ``error_km`` is the prediction error, and ``baseline_km`` is the error of a baseline that assumes no movement.
    """
    examples = materialise(_build_examples(positions, horizon_s))
    weights = fit_velocity_weights(examples.filter(F.col("epoch_s") < cutoff_s))
    lat, lon = ecef_to_lat_lon(
        *[F.col(f"prev_{axis}") + _predicted_move(weights, axis) for axis in AXES]
    )
    return (
        examples.filter(F.col("epoch_s") >= cutoff_s)
        .withColumns({"pred_lat": lat, "pred_lon": lon})
        .select(
            "mmsi",
            "epoch_s",
            "pred_lat",
            "pred_lon",
            geodesic_km("pred_lat", "pred_lon", "lat", "lon").alias("error_km"),
            geodesic_km(*LEG_ENDS).alias("baseline_km"),
        )
    )


def fit_velocity_weights(examples: DataFrame) -> Sequence[float]:
    """Fit the weight of each lagged velocity using iteratively reweighted least squares (IRLS).

    Ordinary least squares is sensitive to rare sharp manoeuvres, so examples are reweighted by their inverse error to
    approximate least absolute error. Each iteration builds the normal equations in a single aggregation and solves
    them for an update to the weights. With no training data, the model remains plain dead reckoning.
    """

    def weighted_product_sql(left: str, right: str) -> str:
        return f"coalesce(sum(weight * ({' + '.join(f'{left}_{axis} * {right}_{axis}' for axis in AXES)})), 0)"

    step_prefixes = [f"step{lag}" for lag in _LAGS]
    sum_exprs = [
        weighted_product_sql(left, right)
        for left in step_prefixes
        for right in [*step_prefixes, "error"]
    ]
    sample_weight = F.expr(
        f"1 / (sqrt(pow(error_x, 2) + pow(error_y, 2) + pow(error_z, 2)) + {_ERROR_FLOOR_KM}D)"
    )
    weights = [1.0] + [0.0] * (HISTORY_STEPS - 1)
    for _ in range(_IRLS_ITERATIONS):
        errors = {
            f"error_{axis}": F.col(f"move_{axis}") - _predicted_move(weights, axis)
            for axis in AXES
        }
        weighted_examples = (
            examples.filter("plausible")
            .withColumns(errors)
            .withColumn("weight", sample_weight)
        )
        equations = np.reshape(
            weighted_examples.selectExpr(*sum_exprs).first(), (HISTORY_STEPS, -1)
        )
        weights = (
            weights
            + np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-9)[0]
        ).tolist()
    return weights


def _build_examples(positions: DataFrame, horizon_s: int) -> DataFrame:
    """Return each fix's displacement from the previous fix (``move_*``) and its estimate from each lagged velocity.

    From the first missing, overlong or implausibly fast step, older lags reuse the last valid estimate (zero if none).
    """
    fixes = with_cartesian_km(deduplicate_fixes(positions)).withColumn(
        "fix0", F.struct(*REPORT_ORDER, *AXES)
    )
    lag_specs = {f"fix{lag}": ("fix0", -lag) for lag in range(1, HISTORY_STEPS + 2)}
    lagged = with_neighbours(
        fixes.select("mmsi", "hour_s", "epoch_s", "fix0"),
        VESSEL_KEYS,
        "hour_s",
        "epoch_s",
        lag_specs,
    )
    lagged = lagged.withColumn("dt_s", F.expr("epoch_s - fix1.epoch_s")).filter(
        F.col("dt_s") <= horizon_s
    )

    def delta_sql(lag: int, field: str) -> str:
        return f"(fix{lag}.{field} - fix{lag + 1}.{field})"

    def is_plausible_sql(lag: int) -> str:
        km = f"sqrt({' + '.join(f'pow({delta_sql(lag, axis)}, 2)' for axis in AXES)})"
        seconds = delta_sql(lag, "epoch_s")
        return f"{seconds} <= {2 * horizon_s} AND {km} * {HOUR_S} <= {MAX_SPEED_KMH}D * {seconds}"

    lagged = lagged.withColumns(
        {"unbroken": F.lit(True), **{f"step0_{axis}": F.lit(0.0) for axis in AXES}}
    )
    for lag in _LAGS:
        lagged = lagged.withColumn(
            "unbroken", F.expr(f"unbroken AND {is_plausible_sql(lag)}")
        )
        extrapolated = {
            axis: f"{delta_sql(lag, axis)} * dt_s / {delta_sql(lag, 'epoch_s')}"
            for axis in AXES
        }
        lagged = lagged.selectExpr(
            "*",
            *[
                f"if(unbroken, {extrapolated[axis]}, step{lag - 1}_{axis}) AS step{lag}_{axis}"
                for axis in AXES
            ],
        )
    return lagged.selectExpr(
        "mmsi",
        *[f"fix0.{name}" for name in REPORT_ORDER],
        *[f"fix1.{name} AS prev_{name}" for name in ("lat", "lon", *AXES)],
        *[f"{delta_sql(0, axis)} AS move_{axis}" for axis in AXES],
        *[f"step{lag}_{axis}" for lag in _LAGS for axis in AXES],
        f"{is_plausible_sql(0)} AS plausible",
    )


def _predicted_move(weights: Sequence[float], axis: str) -> Column:
    return sum(
        F.col(f"step{lag}_{axis}") * weight for lag, weight in zip(_LAGS, weights)
    )
