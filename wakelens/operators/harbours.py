"""Traffic between harbours, as an origin-destination table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakelens.operators.anchorages import cluster_cells
from wakelens.operators.grids import wrapping_cell
from wakelens.operators.joins import broadcast_if_small
from wakelens.operators.ordering import with_range_slices, with_running_sum
from wakelens.operators.stops import StopRule, find_stops
from wakelens.scratch import materialise

_CELL_KEYS = ["cell_y", "cell_x"]
_HARBOUR_PAIR_KEYS = ["from_harbour", "to_harbour"]


def harbour_flows(
    positions: DataFrame, cells_per_degree: int = 128, rule: StopRule = StopRule()
) -> DataFrame:
    """Return ``voyages``, distinct ``vessels`` and ``median_s`` per harbour pair, including same-harbour pairs.

    A harbour is a connected component of the cells in which stops begin, identified by its ``cluster_cells`` ID.
    A voyage runs from the end of a stop to the start of the vessel's next stop. The exact lower median is computed
    from cumulative counts over duration ranges, which avoids sorting a high-traffic pair in a single task.
    """
    cell_cols = wrapping_cell(cells_per_degree)
    stops = materialise(
        find_stops(positions, rule).select("mmsi", "start_s", "end_s", *cell_cols)
    )
    harbours = cluster_cells(
        stops.select(*_CELL_KEYS).distinct(), cells_per_degree
    ).select(*_CELL_KEYS, "cluster_id")
    vessel_window = Window.partitionBy("mmsi").orderBy("start_s")
    voyages = materialise(
        stops.join(broadcast_if_small(harbours), _CELL_KEYS)
        .select(
            "mmsi",
            F.col("cluster_id").alias("from_harbour"),
            F.lead("cluster_id").over(vessel_window).alias("to_harbour"),
            (F.lead("start_s").over(vessel_window) - F.col("end_s")).alias(
                "duration_s"
            ),
        )
        .filter("to_harbour IS NOT NULL")
    )
    vessel_count = F.count_distinct(F.struct("mmsi")).alias("vessels")
    flows = voyages.groupBy(*_HARBOUR_PAIR_KEYS).agg(
        F.count("*").alias("voyages"), vessel_count
    )
    duration_counts = with_range_slices(
        voyages.groupBy(*_HARBOUR_PAIR_KEYS, "duration_s").count(),
        _HARBOUR_PAIR_KEYS,
        ["duration_s"],
    )
    return (
        with_running_sum(
            duration_counts,
            _HARBOUR_PAIR_KEYS,
            ["duration_s"],
            "so_far",
            F.col("count"),
        )
        .join(flows, _HARBOUR_PAIR_KEYS)
        .filter("2 * so_far >= voyages AND 2 * (so_far - count) < voyages")
        .select(*flows.columns, F.col("duration_s").alias("median_s"))
    )
