"""Traffic aggregates on latitude-longitude grids. Map-side aggregation keeps busy cells from becoming hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelens.functions.columns import ColumnOrName, column
from wakelens.functions.geodesy import sum_km
from wakelens.functions.times import HOUR_S, period_start, utc_day
from wakelens.kernels.pixels import BLUR_TAPS
from wakelens.operators.legs import MAX_SPEED_KMH, timed_legs


def grid_cell(
    cells_per_degree: float, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> list[Column]:
    """Return a position's ``cell_y`` and ``cell_x`` columns, indexed from the equator and the prime meridian."""
    return [
        F.floor(column(degrees).cast("double") * cells_per_degree)
        .cast("int")
        .alias(name)
        for degrees, name in ((lat, "cell_y"), (lon, "cell_x"))
    ]


def wrapping_cell(
    cells_per_degree: int, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> list[Column]:
    """Like ``grid_cell``, with ``cell_x`` indexed eastward from the antimeridian, where 180 and -180 coincide."""
    cell_y, cell_x = grid_cell(cells_per_degree, lat, lon)
    return [
        cell_y,
        F.pmod(cell_x + 180 * cells_per_degree, F.lit(360 * cells_per_degree)).alias(
            "cell_x"
        ),
    ]


def traffic_density(
    positions: DataFrame,
    cells_per_degree: int = 8,
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Aggregate reports, distinct vessels and plausible distance per cell. Each leg is assigned to the cell it ends in."""
    cell_cols = grid_cell(cells_per_degree)
    report_rows = positions.select(
        *cell_cols, "mmsi", F.lit(1).alias("reports"), F.lit(0.0).alias("km")
    )
    distance_rows = timed_legs(positions, max_speed_kmh).select(
        *cell_cols, "mmsi", F.lit(0).alias("reports"), "km"
    )
    return (
        report_rows.unionByName(distance_rows)
        .groupBy("cell_y", "cell_x", "mmsi")
        .agg(F.sum("reports").alias("reports"), sum_km("km").alias("km"))
        .groupBy("cell_y", "cell_x")
        .agg(
            F.sum("reports").alias("reports"),
            F.count("*").alias("vessels"),
            sum_km("km").alias("km"),
        )
    )


def estimate_vessels_per_cell(
    positions: DataFrame, cells_per_degree: int = 1, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct non-null MMSIs per cell and day. Rows with a null ``report_day`` cover all days.

    A single pass builds a HyperLogLog sketch per cell and day; the all-days rollup merges those sketches.
    """
    daily_sketches = (
        positions.filter("mmsi IS NOT NULL")
        .groupBy(*grid_cell(cells_per_degree), utc_day("epoch_s").alias("report_day"))
        .agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg(F.xxhash64("mmsi"), log2_registers).alias("sketch"),
        )
    )
    grouping_sets = [["cell_y", "cell_x", "report_day"], ["cell_y", "cell_x"]]
    return daily_sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("reports").alias("reports"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vessels"),
    )


def traffic_heatmap(positions: DataFrame, pixels_per_degree: int = 8) -> DataFrame:
    """Build a sparse, north-up world map of vessel-hours, with its 5x5 Gaussian blur as ``heat``.

    Each occupied pixel contributes to its 5x5 neighbourhood, so empty areas need no computation. Columns wrap at
    the antimeridian, and rows are reflected at the poles, as in reflect padding of an image.
    """
    height = 180 * pixels_per_degree
    width = 360 * pixels_per_degree
    kernel_radius = len(BLUR_TAPS) // 2
    cell_y, cell_x = wrapping_cell(pixels_per_degree)
    occupied_pixels = (
        positions.select(
            F.greatest(F.lit(0), height // 2 - 1 - cell_y).alias("y"),
            cell_x.alias("x"),
            "mmsi",
            period_start("epoch_s", HOUR_S),
        )
        .distinct()
        .groupBy("y", "x")
        .agg(F.count("*").alias("n"))
    )
    kernel_weights = F.lit(list(BLUR_TAPS))
    contributions = (
        occupied_pixels.selectExpr(
            "*",
            f"explode(array_distinct(array(y, -y, {2 * (height - 1)} - y))) AS mirrored_y",
        )
        .filter(F.col("mirrored_y").between(-kernel_radius, height - 1 + kernel_radius))
        .select("*", F.posexplode(kernel_weights).alias("row", "row_weight"))
        .select("*", F.posexplode(kernel_weights).alias("column", "column_weight"))
        .selectExpr(
            f"mirrored_y + `row` - {kernel_radius} AS y",
            f"pmod(x + `column` - {kernel_radius}, {width}) AS x",
            f"if(`row` = {kernel_radius} AND `column` = {kernel_radius}, n, 0) AS own",
            "n * row_weight * column_weight AS weighted",
        )
    )
    return (
        contributions.filter(F.col("y").between(0, height - 1))
        .groupBy("y", "x")
        .agg(
            F.sum("own").alias("vessel_hours"),
            (F.sum("weighted") / sum(BLUR_TAPS) ** 2).alias("heat"),
        )
    )
