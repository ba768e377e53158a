"""Detect harbours and anchorages as connected areas where vessels are stationary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelens.operators.components import with_components
from wakelens.operators.grids import wrapping_cell
from wakelens.operators.legs import timed_legs
from wakelens.operators.stops import StopRule
from wakelens.scratch import materialise

# (dy, dx) offsets for four of a cell's eight neighbours; adjacency is symmetric, so the rest are redundant.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_anchorages(
    positions: DataFrame, cells_per_degree: int = 128, rule: StopRule = StopRule()
) -> DataFrame:
    """Find grid cells with a total dwell time of at least ``rule.min_duration_s`` and cluster adjacent ones."""
    dwell_cells = (
        timed_legs(positions)
        .filter(rule.is_still())
        .groupBy(*wrapping_cell(cells_per_degree))
        .agg(F.sum("dt_s").alias("dwell_s"))
        .filter(F.col("dwell_s") >= rule.min_duration_s)
    )
    clustered = cluster_cells(dwell_cells, cells_per_degree)
    sizes = clustered.groupBy("cluster_id").agg(F.count("*").alias("cluster_cells"))
    return clustered.join(sizes, "cluster_id").select(
        "cell_y", "cell_x", "dwell_s", "cluster_id", "cluster_cells"
    )


def cluster_cells(cells: DataFrame, cells_per_degree: int) -> DataFrame:
    """Cluster distinct ``wrapping_cell`` rows that share an edge or corner (8-connectivity).

    Each row gets a ``cluster_id``, the smallest ``cell_y * grid_width + cell_x`` in its cluster.
    """
    grid_width = 360 * cells_per_degree
    cells = materialise(
        cells.withColumn(
            "cell_id", F.col("cell_y").cast("long") * grid_width + F.col("cell_x")
        )
    )
    neighbour_exprs = [
        F.expr(
            f"struct(cell_y + {dy} AS cell_y, pmod(cell_x + {dx}, {grid_width}) AS cell_x)"
        )
        for dy, dx in _FORWARD_NEIGHBOURS
    ]
    neighbours = cells.select(
        F.col("cell_id").alias("from_id"), F.inline(F.array(*neighbour_exprs))
    )
    edges = neighbours.join(cells, ["cell_y", "cell_x"]).select("from_id", "cell_id")
    return with_components(cells, "cell_id", edges, "cluster_id")
