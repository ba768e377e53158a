"""Track repair: measure from the last plausible fix, so that no distance is lost to a position spike.

Whether a fix is kept depends on all earlier decisions, which would normally require sequential processing. However,
the only state carried forward is one fix, the anchor, and runs from different anchors converge quickly. Long tracks
are therefore split into blocks that are repaired in parallel, and only blocks whose anchor changed are recomputed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakelens.functions.geodesy import sum_km
from wakelens.kernels.ellipsoid import geodesic_km
from wakelens.kernels.tracks import flag_reachable_fixes
from wakelens.operators.batches import (
    ROWS_PER_BLOCK,
    columns_to_numpy,
    map_sorted_groups,
    with_blocks,
)
from wakelens.operators.joins import null_safe_join, broadcast_if_small
from wakelens.operators.legs import MAX_SPEED_KMH, REPORT_ORDER
from wakelens.operators.positions import VESSEL_KEYS, deduplicate_fixes
from wakelens.scratch import materialise

_BLOCK_KEYS = ["mmsi", "block"]
_BLOCK_RESULT_SCHEMA = (
    "mmsi string, block bigint, from_s bigint, kept bigint, dropped bigint, km double,"
    " last_kept struct<epoch_s: bigint, lat: float, lon: float>"
)


def repair_tracks(
    positions: DataFrame,
    max_speed_kmh: float = MAX_SPEED_KMH,
    fixes_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return each vessel's ``kept`` and ``dropped`` fix counts and the distance along the kept fixes.

    A fix is kept if it is reachable from the last kept fix at ``max_speed_kmh``. The result is independent of block
    size: each iteration finalises at least one more block per track, and usually all of them. A vessel has at most
    one fix per second, so default blocks span more than a day on average. The number of iterations is therefore
    bounded by the days covered, regardless of feed volume.
    """
    fixes = with_blocks(
        deduplicate_fixes(positions), VESSEL_KEYS, "hour_s", fixes_per_block
    ).withColumn("own", F.lit(True))
    blocks = _with_anchors(_repair_blocks(fixes, max_speed_kmh))
    long_tracks = blocks.filter("stale").select("mmsi").distinct()
    if not long_tracks.isEmpty():
        long_tracks = broadcast_if_small(long_tracks)
        long_track_fixes, long_track_blocks = (
            materialise(null_safe_join(df, long_tracks, VESSEL_KEYS, "semi"))
            for df in (fixes, blocks)
        )
        converged_blocks = _repair_until_converged(
            long_track_fixes, long_track_blocks, max_speed_kmh
        )
        blocks = null_safe_join(blocks, long_tracks, VESSEL_KEYS, "anti").unionByName(
            converged_blocks
        )
    return blocks.groupBy("mmsi").agg(
        F.sum("kept").alias("kept"),
        F.sum("dropped").alias("dropped"),
        sum_km("km").alias("repaired_km"),
    )


def _repair_until_converged(
    fixes: DataFrame, blocks: DataFrame, max_speed_kmh: float
) -> DataFrame:
    """Recompute stale blocks until each starts from the last fix kept before it. Only used for multi-block tracks."""
    while not (stale_blocks := blocks.filter("stale")).isEmpty():
        anchors = stale_blocks.select(
            *_BLOCK_KEYS, "anchor.*", F.lit(False).alias("own")
        )
        fixes_to_reprocess = null_safe_join(
            fixes,
            broadcast_if_small(stale_blocks.select(*_BLOCK_KEYS)),
            _BLOCK_KEYS,
            "semi",
        ).unionByName(anchors)
        unchanged_blocks = blocks.filter("NOT stale").drop("anchor", "stale")
        blocks = _with_anchors(
            unchanged_blocks.unionByName(
                _repair_blocks(fixes_to_reprocess, max_speed_kmh)
            )
        )
    return blocks


def _repair_blocks(fixes: DataFrame, max_speed_kmh: float) -> DataFrame:
    """Repair each block from its first row, which is either its own first fix or an anchor from an earlier block."""

    def repair_batch(batch: pa.RecordBatch, group_starts: np.ndarray) -> pa.RecordBatch:
        epoch_s, lat, lon, is_own_fix = columns_to_numpy(batch, *REPORT_ORDER, "own")
        keep_mask = flag_reachable_fixes(epoch_s, lat, lon, group_starts, max_speed_kmh)
        kept_idx = np.flatnonzero(keep_mask)
        km = np.zeros(len(keep_mask))
        km[kept_idx[1:]] = geodesic_km(
            lat[kept_idx[:-1]], lon[kept_idx[:-1]], lat[kept_idx[1:]], lon[kept_idx[1:]]
        )
        km[group_starts] = 0
        last_kept_idx = np.maximum.reduceat(
            np.arange(len(keep_mask)) * keep_mask, group_starts
        )
        return pa.record_batch(
            {
                **{key: batch.column(key).take(group_starts) for key in _BLOCK_KEYS},
                "from_s": epoch_s[group_starts],
                "kept": np.add.reduceat(
                    keep_mask & is_own_fix, group_starts, dtype=np.int64
                ),
                "dropped": np.add.reduceat(~keep_mask, group_starts, dtype=np.int64),
                "km": np.add.reduceat(km, group_starts),
                "last_kept": batch.select(list(REPORT_ORDER))
                .take(last_kept_idx)
                .to_struct_array(),
            }
        )

    return map_sorted_groups(
        fixes, _BLOCK_KEYS, ["epoch_s"], repair_batch, _BLOCK_RESULT_SCHEMA
    )


def _with_anchors(blocks: DataFrame) -> DataFrame:
    """Add each block's expected ``anchor``, and flag the block as ``stale`` if it started from a different fix."""
    anchored = blocks.withColumn(
        "anchor", F.lag("last_kept").over(Window.partitionBy("mmsi").orderBy("block"))
    )
    return materialise(
        anchored.withColumn(
            "stale", F.expr("coalesce(anchor.epoch_s != from_s, false)")
        )
    )
