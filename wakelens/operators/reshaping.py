"""Track resampling onto a regular time grid, and track simplification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelens.functions.geodesy import interpolate_leg
from wakelens.functions.times import DAY_S, HOUR_S, period_start
from wakelens.kernels.tracks import douglas_peucker_mask
from wakelens.operators.batches import columns_to_numpy, map_sorted_groups
from wakelens.operators.legs import (
    MAX_SPEED_KMH,
    PREVIOUS_POINT,
    REPORT_ORDER,
    measure_brief_legs,
)
from wakelens.operators.ordering import with_neighbours
from wakelens.operators.positions import VESSEL_KEYS, deduplicate_fixes


def resample_tracks(
    positions: DataFrame,
    step_s: int = 600,
    max_gap_s: int = HOUR_S,
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Return observed or interpolated positions at multiples of ``step_s``. Gaps and overspeed legs are not filled."""
    pairs = with_neighbours(
        deduplicate_fixes(positions), VESSEL_KEYS, "hour_s", "epoch_s", PREVIOUS_POINT
    )
    last_tick = f"epoch_s - pmod(epoch_s, {step_s})"
    pairs_with_ticks = pairs.filter(
        f"{last_tick} > coalesce(prev_epoch_s, epoch_s - 1)"
    )
    lower_bound_s = (
        f"if(dt_s <= {max_gap_s} AND status = 'ok', prev_epoch_s, epoch_s - 1)"
    )
    ticks = (
        measure_brief_legs(pairs_with_ticks, max_speed_kmh, max_gap_s)
        .filter(f"{last_tick} > {lower_bound_s}")
        .withColumn(
            "tick_s",
            F.explode(F.expr(f"sequence({last_tick}, {lower_bound_s} + 1, -{step_s})")),
        )
    )
    is_observed = F.col("tick_s") == F.col("epoch_s")
    lat, lon = interpolate_leg(F.expr("(tick_s - prev_epoch_s) / dt_s"))
    return ticks.select(
        "mmsi",
        F.col("tick_s").alias("epoch_s"),
        F.when(is_observed, F.col("lat")).otherwise(lat).alias("lat"),
        F.when(is_observed, F.col("lon")).otherwise(lon).alias("lon"),
        is_observed.alias("observed"),
    )


def simplify_tracks(
    positions: DataFrame, tolerance_km: float = 0.1, period_s: int = 7 * DAY_S
) -> DataFrame:
    """Flag fixes as ``kept`` using Douglas-Peucker, with an interpolation error of at most ``tolerance_km``.

    Each track is simplified per period, at the cost of keeping both endpoints of every period. A task therefore
    holds at most ``period_s`` fixes of a track, and the result does not depend on the number of reports.
    """

    def simplify_batch(
        batch: pa.RecordBatch, group_starts: np.ndarray
    ) -> pa.RecordBatch:
        keep_mask = douglas_peucker_mask(
            *columns_to_numpy(batch, *REPORT_ORDER), group_starts, tolerance_km
        )
        return batch.select(["mmsi", *REPORT_ORDER]).append_column(
            "kept", pa.array(keep_mask)
        )

    schema = "mmsi string, epoch_s bigint, lat float, lon float, kept boolean"
    fixes = deduplicate_fixes(positions).withColumn(
        "period", period_start("epoch_s", period_s)
    )
    return map_sorted_groups(
        fixes, ["mmsi", "period"], ["epoch_s"], simplify_batch, schema
    )
