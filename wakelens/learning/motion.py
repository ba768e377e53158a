"""Vessel motion features derived only from timestamps and positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelens.functions.geodesy import flat_offset_km
from wakelens.functions.times import HOUR_S
from wakelens.operators.legs import MAX_SPEED_KMH, PREVIOUS_POINT, REPORT_ORDER
from wakelens.operators.ordering import with_neighbours
from wakelens.operators.positions import VESSEL_KEYS, deduplicate_fixes
from wakelens.operators.stops import StopRule

# Lower edges of the speed bands of a moving vessel, from trawling to fast ferries.
SPEED_BANDS_KMH = (2, 4, 6, 8, 11, 14, 18, 22, 26, 30, 35, 45, 65)

_MAX_STEP_S = 1800
_MOVING_KMH = StopRule().below_kmh


def motion(positions: DataFrame) -> DataFrame:
    """Return each fix with the ``speed_kmh``, ``course``, ``turn`` and ``speed_change_kmh`` of the step ending at it.

    Angles are in degrees and null unless the vessel is moving. All four are null after a position jump or a long gap.
    """
    lag_specs = {
        **PREVIOUS_POINT,
        **{f"older_{name}": (name, -2) for name in REPORT_ORDER},
    }
    fixes = with_neighbours(
        deduplicate_fixes(positions), VESSEL_KEYS, "hour_s", "epoch_s", lag_specs
    )
    steps = _with_step(_with_step(fixes, "prev_", ""), "older_", "prev_")
    return steps.selectExpr(
        "mmsi",
        "hour_s",
        *REPORT_ORDER,
        "dt_s",
        "speed_kmh",
        "course",
        "abs(pmod(course - prev_course + 180, 360) - 180) AS turn",
        "abs(speed_kmh - prev_speed_kmh) AS speed_change_kmh",
    )


def motion_features() -> dict[str, Column]:
    """Return aggregate expressions over ``motion`` rows. All are mean-based, so they combine map-side in O(1) space."""
    moving_kmh = f"if(speed_kmh >= {_MOVING_KMH}D, speed_kmh, NULL)"
    features = {
        "moving_share": f"avg(int(speed_kmh >= {_MOVING_KMH}D))",
        "mean_speed": f"avg({moving_kmh})",
        "cruising_speed": f"try_divide(avg(pow({moving_kmh}, 2)), avg({moving_kmh}))",
        "speed_spread": f"stddev_pop({moving_kmh})",
        "unsteadiness": f"avg(try_divide(speed_change_kmh, {moving_kmh} + speed_change_kmh))",
        "mean_turn": "avg(turn)",
        **{
            f"turning_{degrees}": f"avg(int(turn > {degrees}))"
            for degrees in (3, 10, 40)
        },
        **{
            f"above_{kmh}": f"avg(int({moving_kmh} >= {kmh}))"
            for kmh in SPEED_BANDS_KMH[1:]
        },
        "report_interval": "avg(if(speed_kmh IS NULL, NULL, ln(dt_s)))",
    }
    return {name: F.expr(sql).alias(name) for name, sql in features.items()}


def _with_step(fixes: DataFrame, start: str, end: str) -> DataFrame:
    """Add duration, speed and course between the points with column prefixes ``start`` and ``end``, prefixed ``end``."""
    north_km, east_km = flat_offset_km(start, end)
    speed_sql = (
        f"try_divide(sqrt(_north * _north + _east * _east), {end}dt_s) * {HOUR_S}"
    )
    plausible_speed_sql = (
        f"if({end}dt_s <= {_MAX_STEP_S} AND _speed <= {MAX_SPEED_KMH}D, _speed, NULL)"
    )
    course_sql = f"if({end}speed_kmh >= {_MOVING_KMH}D, pmod(degrees(atan2(_east, _north)), 360), NULL)"
    return (
        fixes.withColumns(
            {
                "_north": north_km,
                "_east": east_km,
                f"{end}dt_s": F.expr(f"{end}epoch_s - {start}epoch_s"),
            }
        )
        .withColumn("_speed", F.expr(speed_sql))
        .withColumn(f"{end}speed_kmh", F.expr(plausible_speed_sql))
        .withColumn(f"{end}course", F.expr(course_sql))
    )
