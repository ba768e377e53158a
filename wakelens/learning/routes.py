"""Find common shipping routes by clustering voyages.

Each voyage is resampled to a few equally spaced waypoints between two ports. Paths through the same grid cells are
grouped into one shape, so later stages scale with the number of distinct shapes rather than traffic volume. The most
frequent shape for each sequence of coarse cells is its representative, and every shape is assigned to the similar
representative with the highest support. This needs no preset number of routes and, unlike single-linkage clustering,
cannot chain dissimilar voyages into one route.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakelens.functions.geodesy import (
    AXES,
    interpolate_leg,
    quantise_km,
    ecef_to_lat_lon,
    with_cartesian_km,
)
from wakelens.functions.times import DAY_S, HOUR_S
from wakelens.operators.anchorages import cluster_cells
from wakelens.operators.grids import wrapping_cell
from wakelens.operators.joins import null_safe_join, broadcast_if_small
from wakelens.operators.legs import fix_leg_parts
from wakelens.operators.ordering import with_global_row_number
from wakelens.operators.positions import deduplicate_fixes
from wakelens.operators.proximity import find_nearby_pairs
from wakelens.operators.stops import voyages_from_legs
from wakelens.scratch import materialise

ON_ROUTE = "on_route"

_VOYAGE_COLUMNS = ["mmsi", "depart_s", "arrive_s", "sailed_km"]
_PORT_KEYS = ["origin_port", "destination_port"]
_CELL_KEYS = ["cell_y", "cell_x"]


@dataclass(frozen=True)
class RouteRule:
    """Thresholds for voyage eligibility and shape similarity.

    At most ``max_unseen_share`` of a voyage's distance may fall in reporting gaps of over an hour. Two shapes are
    similar if all corresponding waypoints are within ``tolerance_share`` of the shorter shape's length, clamped to
    the (min, max) range ``tolerance_km``.
    """

    min_voyages: int = 2
    min_sailed_km: float = 5.0
    max_unseen_share: float = 0.5
    legs: int = 8
    cells_per_degree: int = 32
    tolerance_share: float = 0.08
    tolerance_km: tuple[float, float] = (2.0, 25.0)


def find_common_routes(
    positions: DataFrame, rule: RouteRule = RouteRule()
) -> DataFrame:
    """Return one row per route and ``waypoint`` of its mean path. Routes are numbered by descending voyage count.

    A waypoint is the mean position of the voyages at the same fraction of their length, and ``spread_km`` is their
    root-mean-square distance from it.
    """
    return _summarise_routes(materialise(assign_routes(positions, rule)))


def summarise_voyages_by_status(
    positions: DataFrame, rule: RouteRule = RouteRule()
) -> DataFrame:
    """Return ``find_common_routes`` rows with a ``status``, plus a null-route summary row for each other status."""
    voyages = materialise(assign_routes(positions, rule))
    off_route = _count_voyages(voyages.filter(F.col("status") != ON_ROUTE), "status")
    return (
        _summarise_routes(voyages)
        .withColumn("status", F.lit(ON_ROUTE))
        .unionByName(off_route, allowMissingColumns=True)
    )


def assign_routes(positions: DataFrame, rule: RouteRule = RouteRule()) -> DataFrame:
    """Return every voyage with a ``status``: ``on_route``, ``rare_route``, ``too_short`` or ``mostly_unseen``.

    Voyages with the first two statuses also have an ECEF ``path``, origin and destination ports and a ``route_id``.
    """
    voyages = materialise(_build_voyage_paths(positions, rule))
    cells = [
        cell
        for quarter in (1, 2, 3)
        for cell in _cell_at(quarter * rule.legs // 4, rule)
    ]
    eligible = _with_ports(voyages.filter("status IS NULL"), rule)
    eligible = materialise(
        eligible.withColumn("shape", F.xxhash64(*_PORT_KEYS, *cells))
    )
    assigned = (
        eligible.drop("status")
        .join(broadcast_if_small(_match_shapes_to_routes(eligible, rule)), "shape")
        .drop("shape")
    )
    return assigned.unionByName(
        voyages.filter("status IS NOT NULL"), allowMissingColumns=True
    )


def _count_voyages(voyages: DataFrame, *keys: str) -> DataFrame:
    return voyages.groupBy(*keys).agg(
        F.count("*").alias("voyages"),
        F.count_distinct(F.struct("mmsi")).alias("vessels"),
        F.percentile_approx("sailed_km", 0.5).alias("typical_km"),
        F.percentile_approx(F.col("arrive_s") - F.col("depart_s"), 0.5).alias(
            "typical_s"
        ),
    )


def _summarise_routes(voyages: DataFrame) -> DataFrame:
    voyages = voyages.filter(F.col("status") == ON_ROUTE)
    routes = _count_voyages(voyages, "route_id", *_PORT_KEYS)
    lat, lon = ecef_to_lat_lon(*[F.avg(axis) for axis in AXES])
    paths = (
        voyages.select("route_id", F.inline("path"))
        .groupBy("route_id", "waypoint")
        .agg(
            lat.alias("lat"),
            lon.alias("lon"),
            F.sqrt(sum(F.var_pop(axis) for axis in AXES)).alias("spread_km"),
        )
    )
    ranked_routes = with_global_row_number(
        routes, [F.desc("voyages"), "route_id"], "route"
    )
    return ranked_routes.join(paths, "route_id").select(
        "route", *routes.columns[1:], *paths.columns[1:]
    )


def _build_voyage_paths(positions: DataFrame, rule: RouteRule) -> DataFrame:
    """Return voyages with a ``path`` of ``rule.legs + 1`` equally spaced waypoints, or an exclusion ``status``.

    Steps are joined to voyages on vessel and day. Cumulative distance is a running sum within each day plus the total
    of earlier days, so no window partition has to hold all the steps of a long voyage.
    """
    steps = DataFrame.unionByName(*fix_leg_parts(deduplicate_fixes(positions))).filter(
        "dt_s IS NOT NULL"
    )
    steps = materialise(
        steps.withColumns(
            {"day": F.floor(F.col("epoch_s") / DAY_S), "km": quantise_km("km")}
        )
    )
    voyages = voyages_from_legs(
        (steps.filter("prev_epoch_s >= hour_s"), steps.filter("prev_epoch_s < hour_s"))
    )
    exploded_days = F.explode(
        F.expr(f"sequence(floor(depart_s / {DAY_S}), floor(arrive_s / {DAY_S}))")
    )
    voyage_days = voyages.select(*_VOYAGE_COLUMNS, exploded_days.alias("day"))
    during_voyage = F.expr("epoch_s > depart_s AND epoch_s <= arrive_s")

    voyage_window = Window.partitionBy("mmsi", "depart_s")
    too_short = (F.col("sailed_km") < rule.min_sailed_km) | (F.col("sailed_km") == 0)
    low_coverage = F.sum("unseen_km").over(
        voyage_window
    ) > rule.max_unseen_share * F.col("sailed_km")
    voyage_days = materialise(
        null_safe_join(steps, voyage_days, ["mmsi", "day"], where=during_voyage)
        .groupBy(*_VOYAGE_COLUMNS, "day")
        .agg(
            F.sum("km").alias("day_km"),
            F.sum(F.expr(f"if(dt_s > {HOUR_S}, km, 0D)")).alias("unseen_km"),
        )
        .withColumn(
            "earlier_km",
            F.sum("day_km").over(voyage_window.orderBy("day")) - F.col("day_km"),
        )
        .withColumn(
            "status", F.when(too_short, "too_short").when(low_coverage, "mostly_unseen")
        )
    )
    moving_steps = steps.filter("km > 0").drop("status")
    moving_steps = null_safe_join(
        moving_steps,
        voyage_days.filter("status IS NULL"),
        ["mmsi", "day"],
        where=during_voyage,
    )
    excluded = (
        voyage_days.filter("status IS NOT NULL")
        .select(*_VOYAGE_COLUMNS, "status")
        .distinct()
    )
    return _interpolate_waypoints(moving_steps, rule.legs).unionByName(
        excluded, allowMissingColumns=True
    )


def _interpolate_waypoints(steps: DataFrame, n_legs: int) -> DataFrame:
    """Interpolate the waypoints within each step. The epsilon stops rounding error from dropping the last waypoint."""
    day_window = Window.partitionBy("mmsi", "depart_s", "day").orderBy("epoch_s")
    first_idx = f"if(covered_km = km, 0, int((covered_km - km) / sailed_km * {n_legs} + 1e-9) + 1)"
    last_idx = f"int(covered_km / sailed_km * {n_legs} + 1e-9)"
    lat, lon = interpolate_leg(
        F.expr(f"1 - (covered_km - waypoint * sailed_km / {n_legs}) / km")
    )
    return (
        steps.withColumn(
            "covered_km", F.col("earlier_km") + F.sum("km").over(day_window)
        )
        .withColumn(
            "waypoint",
            F.explode(
                F.expr(
                    f"if({first_idx} <= {last_idx}, sequence({first_idx}, {last_idx}), NULL)"
                )
            ),
        )
        .withColumns({"lat": lat, "lon": lon})
        .transform(with_cartesian_km)
        .groupBy(*_VOYAGE_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("waypoint", "lat", "lon", *AXES))
            ).alias("path")
        )
    )


def _with_ports(voyages: DataFrame, rule: RouteRule) -> DataFrame:
    """Add origin and destination port IDs. A port is a connected component of the cells where voyages start or end."""
    endpoints = [_cell_at(waypoint, rule) for waypoint in (0, rule.legs)]
    endpoint_cells = voyages.select(
        F.inline(F.array(*[F.struct(*cell) for cell in endpoints]))
    ).distinct()
    ports = cluster_cells(endpoint_cells, rule.cells_per_degree).select(
        *_CELL_KEYS, "cluster_id"
    )
    for port_col, cell in zip(_PORT_KEYS, endpoints):
        voyages = (
            voyages.select("*", *cell)
            .join(ports.toDF(*_CELL_KEYS, port_col), _CELL_KEYS)
            .drop(*_CELL_KEYS)
        )
    return voyages


def _match_shapes_to_routes(voyages: DataFrame, rule: RouteRule) -> DataFrame:
    """Return a ``status`` and ``route_id`` per ``shape``, choosing the similar representative with the most support.

    Coarse cells are about as wide as the tolerance, which bounds the candidates per shape regardless of traffic volume.
    """
    mean_path = [
        F.struct(*[F.expr(f"avg(path[{waypoint}].{axis}) AS {axis}") for axis in AXES])
        for waypoint in range(rule.legs + 1)
    ]
    shapes = materialise(
        voyages.groupBy("shape", *_PORT_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.avg("sailed_km").alias("km"),
            F.array(*mean_path).alias("path"),
        )
        .withColumns({axis: F.col("path")[rule.legs // 2][axis] for axis in AXES})
    )
    min_tolerance, max_tolerance = rule.tolerance_km

    def tolerance_km_sql(length_km: str) -> str:
        return f"least(greatest({length_km} * {rule.tolerance_share}, {min_tolerance}), {max_tolerance})"

    cell_km = f"pow(2, floor(log2({tolerance_km_sql('km')})))"
    coarse_cells = [
        f"floor(path[{quarter * rule.legs // 4}].{axis} / {cell_km})"
        for quarter in (1, 2, 3)
        for axis in AXES
    ]
    representatives = (
        shapes.groupBy(*_PORT_KEYS, *map(F.expr, [cell_km, *coarse_cells]))
        .agg(
            F.max_by(F.struct(*shapes.columns), F.struct("n", "shape")).alias("busiest")
        )
        .select("busiest.*", F.lit(1).alias("role"))
    )
    path_distance_km = "array_max(zip_with(path_a, path_b, (a, b) -> hypot(a.x - b.x, hypot(a.y - b.y, a.z - b.z))))"
    matches = materialise(
        find_nearby_pairs(
            shapes.withColumn("role", F.lit(0)),
            materialise(representatives),
            _PORT_KEYS,
            "role",
            max_tolerance,
        )
        .filter(f"{path_distance_km} <= {tolerance_km_sql('least(km_a, km_b)')}")
        .selectExpr("shape_a AS shape", "shape_b AS route_id", "n_a AS n")
    )
    support = matches.groupBy("route_id").agg(F.sum("n").alias("support"))
    best_matches = (
        matches.join(support, "route_id")
        .groupBy("shape")
        .agg(F.max(F.struct("support", "route_id")).alias("best"))
    )
    assignments = shapes.join(best_matches, "shape", "left").selectExpr(
        "shape", "n", "coalesce(best.route_id, shape) AS route_id"
    )
    status = (
        F.when(F.sum("n") >= rule.min_voyages, ON_ROUTE)
        .otherwise("rare_route")
        .alias("status")
    )
    return assignments.drop("n").join(
        assignments.groupBy("route_id").agg(status), "route_id"
    )


def _cell_at(waypoint: int, rule: RouteRule) -> list[Column]:
    return wrapping_cell(
        rule.cells_per_degree,
        F.col("path")[waypoint]["lat"],
        F.col("path")[waypoint]["lon"],
    )
