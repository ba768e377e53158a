"""Boundary tests for the movement analyses, using hand-computed cases at and just beyond each threshold."""

from pyspark.sql import functions as F

from tests.building import KM_PER_EQUATOR_DEGREE as DEGREE
from tests.building import positions
from tests.comparing import assert_same_rows
from wakelens.operators.anchorages import find_anchorages
from wakelens.operators.distances import max_rolling_distance
from wakelens.operators.grids import traffic_heatmap
from wakelens.operators.harbours import harbour_flows
from wakelens.operators.quality import position_spikes, find_reporting_gaps
from wakelens.operators.reshaping import resample_tracks
from wakelens.operators.speeds import fit_speed_limits
from wakelens.operators.stops import find_stops, find_voyages


def create_equator_positions(spark, tracks: dict):
    """Create a DataFrame of positions on the equator from ``{mmsi: [(epoch_s, lon), ...]}``."""
    return positions(
        spark,
        {
            mmsi: [(epoch_s, 0, lon) for epoch_s, lon in track]
            for mmsi, track in tracks.items()
        },
    )


def test_stops(spark):
    tracks = {
        "just long enough": [(3000, 0), (3500, 0), (4800, 0)],
        "a second short": [(3000, 0), (4799, 0)],
        "heard hourly": [(0, 0), (3600, 1 / 64), (7201, 1 / 64)],
        "drifting at 2.6 km/h": [(0, 0), (2400, 1 / 64)],
        "split by a spike": [
            (0, 0),
            (1700, 0),
            (1701, 9),
            (1702, 0),
            (3502, 0),
            (3503, 9),
        ],
        "brief pause into the next hour": [
            (0, 9),
            (3000, 0),
            (3599, 0),
            (3600, 0),
            (4800, 0),
            (4801, 9),
        ],
    }
    expected = [
        ("just long enough", 3000, 4800, 3, 0),
        ("heard hourly", 0, 3600, 2, DEGREE / 64),
        ("split by a spike", 1702, 3502, 2, 0),
        ("brief pause into the next hour", 3000, 4800, 4, 0),
    ]
    assert_same_rows(
        find_stops(create_equator_positions(spark, tracks)).drop("lat", "lon"), expected
    )


def test_voyages_span_pauses_and_jumps_between_stops(spark):
    track = [
        (0, -1),
        (7200, 0),
        (9000, 0),
        (12600, 0.5),
        (13000, 0.5),
        (13001, 2),
        (14801, 2),
        (22000, 3),
    ]
    voyages = find_voyages(create_equator_positions(spark, {"1": track}))
    metrics = voyages.select(
        "depart_s", "arrive_s", "sailed_km", "overspeed_steps", "direct_km"
    )
    assert_same_rows(metrics, [(9000, 13001, DEGREE / 2, 1, 2 * DEGREE)])


def test_position_spikes(spark):
    tracks = {
        "spike": [(0, 0), (3599, 9), (3746, 1)],
        "too fast to go direct": [(0, 0), (3599, 9), (3745, 1)],
        "reached in time": [(0, 0), (3746, 1), (3747, 0)],
        "two in a row": [(0, 0), (1, 9), (2, 9), (3, 0)],
        "at the ends": [(0, 9), (1, 0), (2, 0), (3, 9)],
    }
    assert_same_rows(
        position_spikes(create_equator_positions(spark, tracks)),
        [("spike", 3599, 0, 9, 9 * DEGREE, 8 * DEGREE)],
    )


def test_reporting_gaps(spark):
    gaps = find_reporting_gaps(
        create_equator_positions(
            spark, {"1": [(0, 0), (3600, 0), (7201, 1), (10947, 2)]}
        )
    )
    assert_same_rows(
        gaps,
        [
            ("1", 3600, 7201, 3601, DEGREE, False),
            ("1", 7201, 10947, 3746, DEGREE, True),
        ],
    )


def test_resampling(spark):
    tracks = {
        "date line": [(300, 179.9375), (1500, -179.8125)],
        "linked for an hour": [(0, 0), (3600, 0.75)],
        "a second too long": [(0, 0), (3601, 0.75)],
        "jump": [(599, 0), (601, 9)],
    }
    expected = [
        ("date line", 600, 0, -180, False),
        ("date line", 1200, 0, -179.875, False),
    ]
    expected += [
        ("linked for an hour", 600 * n, 0, n / 8, n in (0, 6)) for n in range(7)
    ]
    assert_same_rows(
        resample_tracks(create_equator_positions(spark, tracks)),
        [*expected, ("a second too long", 0, 0, 0, True)],
    )


def test_max_rolling_24_hour_distance(spark):
    tracks = {
        "exactly a day": [(50_000, 0), (90_000, 1), (136_400, 3)],
        "a second more": [(50_000, 0), (90_000, 1), (136_401, 3)],
        "one leg of over a day": [(0, 0), (86_401, 3)],
    }
    expected = [
        (mmsi, degrees * DEGREE, 3 * DEGREE) for mmsi, degrees in zip(tracks, (3, 2, 0))
    ]
    assert_same_rows(
        max_rolling_distance(create_equator_positions(spark, tracks)), expected
    )


def test_fitted_speed_limits_use_nearest_rank_99th_percentile(spark):
    def make_track_with_fast_last_leg(n_legs: int) -> list[tuple]:
        return [(3600 * n, n / 16) for n in range(n_legs)] + [
            (3600 * n_legs, (n_legs - 1) / 16 + 0.5)
        ]

    tracks = {
        "100": make_track_with_fast_last_leg(100),
        "99": make_track_with_fast_last_leg(99),
        "fast": [(0, 0), (3746, 1)],
        "lone": [(0, 0)],
    }
    speed_limits = fit_speed_limits(
        create_equator_positions(spark, tracks).withColumn("ship_type", F.col("mmsi"))
    ).drop("ship_type")
    expected = [
        ("100", 1.25 * DEGREE / 16, 99 * DEGREE / 16),
        ("99", 1.25 * DEGREE / 2, 106 * DEGREE / 16),
    ]
    assert_same_rows(speed_limits, [*expected, ("fast", 107, DEGREE), ("lone", 107, 0)])


def test_heatmap_wraps_at_date_line_and_reflects_at_pole(spark):
    heatmap = traffic_heatmap(
        positions(spark, {"1": [(0, 89.8, 180), (3599, 89.8, -180), (3600, 89.8, 180)]})
    )
    y_weights = {0: 4 + 4, 1: 6 + 1, 2: 4, 3: 1}
    x_weights = {2878: 1, 2879: 4, 0: 6, 1: 4, 2: 1}
    expected = [
        (y, x, 2 * ((y, x) == (1, 0)), 2 * y_weights[y] * x_weights[x] / 256)
        for y in y_weights
        for x in x_weights
    ]
    assert_same_rows(heatmap, expected)


def test_anchorage_cells_connect_diagonally_across_date_line(spark):
    berths = [
        (0, 179.999, 1800),
        (0.01, -180, 1800),
        (0.02, -180, 1799),
        (0.03, -180, 1800),
    ]
    positions_df = positions(
        spark,
        {
            str(lat): [(0, lat, lon), (dwell_s, lat, lon)]
            for lat, lon, dwell_s in berths
        },
    )
    expected = [
        (0, 46079, 1800, 46079, 2),
        (1, 0, 1800, 46079, 2),
        (3, 0, 1800, 138240, 1),
    ]
    assert_same_rows(find_anchorages(positions_df), expected)


def test_harbour_flows_use_lower_median(spark):
    def make_port_call_track(*visits: tuple) -> list[tuple]:
        return [
            (arrive_s + dwell_s, lon)
            for arrive_s, lon in visits
            for dwell_s in (0, 1800)
        ]

    tracks = {
        "1": make_port_call_track((0, 0), (10_000, 1), (20_000, 1)),
        None: make_port_call_track((0, 1 / 128), (30_000, 1)),
    }
    assert_same_rows(
        harbour_flows(create_equator_positions(spark, tracks)),
        [(23040, 23168, 2, 2, 8200), (23168, 23168, 1, 1, 8200)],
    )
