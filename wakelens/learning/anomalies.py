"""Anomaly scoring for tracks that stay within the speed limit but move differently from their peers.

Four motion features (aspects) of each step are binned. A vessel's surprisal is the mean negative log2 probability of
its bins under the distribution of other vessels of the same type in the same area, smoothed toward the distribution
for the whole type. Each vessel has equal weight in a distribution and is left out when it is scored, so a large volume
of faulty reports cannot skew its own baseline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakelens.learning.motion import SPEED_BANDS_KMH, motion
from wakelens.operators.grids import grid_cell
from wakelens.operators.joins import null_safe_join, broadcast_if_small
from wakelens.operators.positions import VESSEL_KEYS, most_frequent_per_vessel
from wakelens.scratch import materialise

# Maps each aspect to its source column in ``motion`` and its bin edges.
ASPECTS = {
    "speed": ("speed_kmh", SPEED_BANDS_KMH),
    "course": ("course", (45, 90, 135, 180, 225, 270, 315)),
    "turn": ("turn", (1, 3, 10, 30, 90, 150)),
    "speed_change": ("speed_change_kmh", (0.5, 1.5, 4, 10, 25)),
}
UNSCORED_REASON = "no_plausible_step"

_AREA_KEYS = ["cell_y", "cell_x"]
_BIN_KEYS = ["aspect", "bin"]
_PRIOR_PSEUDOCOUNT = 3.0


def score_tracks(
    positions: DataFrame, cells_per_degree: int = 2, shrinkage_steps: int = 20
) -> DataFrame:
    """Return one row per vessel with its surprisal per aspect, an anomaly ``score`` and the main ``reason``.

    Surprisals are in bits per step above the median for the vessel's type. The score sums the positive values and
    is shrunk toward 0 for tracks that are not much longer than ``shrinkage_steps``. A vessel with no plausible
    step gets null surprisals, a null score and ``UNSCORED_REASON``.
    """
    ship_types = materialise(
        most_frequent_per_vessel(positions, "ship_type", keep_undeclared=True)
    )
    counts = null_safe_join(
        _count_bins(positions, cells_per_degree), ship_types, VESSEL_KEYS
    )
    surprisals = materialise(_compute_surprisal(materialise(counts)))
    median_aggs = [
        F.percentile_approx(name, 0.5).alias(f"usual_{name}") for name in ASPECTS
    ]
    type_medians = broadcast_if_small(surprisals.groupBy("ship_type").agg(*median_aggs))

    excess = {
        name: F.coalesce(F.col(name) - F.col(f"usual_{name}"), F.lit(0.0))
        for name in ASPECTS
    }
    total_excess = sum(F.greatest(bits, F.lit(0.0)) for bits in excess.values())
    max_excess = F.greatest(
        *[
            F.struct(bits.alias("bits"), F.lit(name).alias("aspect"))
            for name, bits in excess.items()
        ]
    )
    scored = null_safe_join(surprisals, type_medians, ["ship_type"]).select(
        "mmsi",
        "steps",
        *[bits.alias(f"{name}_bits") for name, bits in excess.items()],
        (total_excess * F.col("steps") / (F.col("steps") + shrinkage_steps)).alias(
            "score"
        ),
        F.when(total_excess > 0, max_excess["aspect"]).alias("reason"),
    )
    reason = F.when(F.col("steps").isNull(), UNSCORED_REASON).otherwise(F.col("reason"))
    return (
        null_safe_join(ship_types, scored, VESSEL_KEYS, "left")
        .withColumn("reason", reason)
        .fillna({"steps": 0})
    )


def _count_bins(positions: DataFrame, cells_per_degree: int) -> DataFrame:
    """Count steps per vessel, area, aspect and bin."""
    stack_args = [
        f"'{aspect}', {len(edges) + 1}, "
        + " + ".join(f"int({source_col} >= {edge}D)" for edge in edges)
        for aspect, (source_col, edges) in ASPECTS.items()
    ]
    unpivoted_aspects = F.expr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (aspect, bins, bin)"
    )
    return (
        motion(positions)
        .select("mmsi", *grid_cell(cells_per_degree), unpivoted_aspects)
        .filter("bin IS NOT NULL")
        .groupBy("mmsi", *_AREA_KEYS, *_BIN_KEYS, "bins")
        .agg(F.count("*").alias("n"))
    )


def _compute_surprisal(counts: DataFrame) -> DataFrame:
    """Return each vessel's ``steps`` count and mean surprisal in bits per step, with one column per aspect."""
    vessel_counts = counts.groupBy("mmsi", "ship_type", *_BIN_KEYS, "bins").agg(
        F.sum("n").alias("n")
    )
    by_type = _with_peer_probability(vessel_counts, ["ship_type"], 1 / F.col("bins"))
    with_prior = null_safe_join(
        counts,
        by_type.selectExpr("mmsi", *_BIN_KEYS, "probability AS of_type"),
        ["mmsi", *_BIN_KEYS],
    )
    by_area = _with_peer_probability(
        with_prior, ["ship_type", *_AREA_KEYS], F.col("of_type")
    )

    step_counts = {
        name: F.when(F.col("aspect") == name, F.col("n")) for name in ASPECTS
    }
    surprisal_aggs = [
        (F.sum(-n * F.log2("probability")) / F.sum(n)).alias(name)
        for name, n in step_counts.items()
    ]
    return by_area.groupBy("mmsi", "ship_type").agg(
        F.sum(step_counts["speed"]).alias("steps"), *surprisal_aggs
    )


def _with_peer_probability(
    counts: DataFrame, peer_keys: Sequence[str], prior: Column
) -> DataFrame:
    """Add each bin's smoothed leave-one-out ``probability`` among vessels with the same ``peer_keys``."""
    shares = counts.withColumn(
        "share",
        F.col("n") / F.sum("n").over(Window.partitionBy("mmsi", *peer_keys, "aspect")),
    )
    bin_totals = (
        shares.groupBy(*peer_keys, *_BIN_KEYS)
        .agg(F.sum("share").alias("votes"))
        .withColumn(
            "voters", F.sum("votes").over(Window.partitionBy(*peer_keys, "aspect"))
        )
    )
    peer_weight = F.greatest(F.col("votes") - F.col("share"), F.lit(0.0))
    probability = (peer_weight + _PRIOR_PSEUDOCOUNT * prior) / (
        F.col("voters") - 1 + _PRIOR_PSEUDOCOUNT
    )
    return null_safe_join(
        shares, broadcast_if_small(bin_totals), [*peer_keys, *_BIN_KEYS]
    ).withColumn("probability", probability)
