"""Queries over the tables ``ais_reports`` and ``supplied_legs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakelens.functions.geodesy import geodesic_km
from wakelens.operators import (
    anchorages,
    distances,
    encounters,
    grids,
    harbours,
    identities,
    legs,
    quality,
    repair,
    reshaping,
    speeds,
    stops,
)
from wakelens.plans.track_store import DailyDistanceTotals
from wakelens.queries.inputs import read_positions
from wakelens.scratch import new_scratch_path
from wakelens.sources.dataset import read_table


def valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that have a valid timestamp and position, with the timestamp in epoch seconds."""
    return read_positions(spark, data_dir).select(
        "mmsi", "epoch_s", "lat", "lon", "mobile_type", "file_day"
    )


def vessel_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each report with the vessel's previous one and add the leg's distance, duration, speed and status."""
    metric_cols = ("dt_s", "raw_km", "speed_kmh", "status", "km")
    legs_df = legs.report_legs(read_positions(spark, data_dir))
    return legs_df.select(
        "mmsi", "seq", *legs.REPORT_ORDER, *legs.PREVIOUS_POINT, *metric_cols
    )


def geodesic_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ellipsoidal geodesic distance for each supplied pair of positions."""
    pairs = read_table(spark, data_dir, "supplied_legs")
    return pairs.select(
        "leg_id", geodesic_km("lat1", "lon1", "lat2", "lon2").alias("km")
    )


def supplied_leg_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the plausibility rules to supplied legs, which can have negative durations, unlike a sorted track."""
    return legs.classify_supplied_legs(
        read_table(spark, data_dir, "supplied_legs")
    ).select("leg_id", "status", "km")


def vessel_distance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vessels by total plausible distance."""
    return distances.rank_vessels(read_positions(spark, data_dir))


def top_vessels_by_transmitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 vessels by distance per transmitter type, so ships and aircraft are ranked separately."""
    return distances.top_vessels_by(read_positions(spark, data_dir), "mobile_type")


def vessel_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's daily distance, with a running total."""
    return distances.daily_distance(read_positions(spark, data_dir))


def best_24h_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's maximum distance over a rolling 24-hour window."""
    return distances.max_rolling_distance(read_positions(spark, data_dir))


def longest_route_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked vessel's full route with cumulative distance, for plotting and validation."""
    return distances.trace_longest_route(read_positions(spark, data_dir))


def vessel_totals_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each daily delivery into a persisted totals table and return its change history."""
    job = DailyDistanceTotals(spark, new_scratch_path(spark, "daily-totals"))
    job.apply(read_table(spark, data_dir, "ais_reports"))
    return job.totals.history()


def speed_gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distance the plausibility rules exclude per vessel; large values indicate a faulty transmitter."""
    return speeds.audit_speed_gate(read_positions(spark, data_dir))


def speed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top-ranked vessel and total fleet distance across speed limits."""
    return speeds.sweep_speed_limits(read_positions(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of leg speed to help tune the speed limit."""
    return speeds.daily_speed_quantiles(read_positions(spark, data_dir))


def fitted_speed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a speed limit per ship type and compute each vessel's distance under that limit."""
    return speeds.fit_speed_limits(read_positions(spark, data_dir))


def feed_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and late rows in each daily delivery."""
    return quality.delivery_quality(read_table(spark, data_dir, "ais_reports"))


def approx_busiest_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent MMSIs in the feed, such as factory defaults and shore stations."""
    return quality.busiest_transmitters(read_table(spark, data_dir, "ais_reports"))


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-point outliers where a track jumps away and immediately returns."""
    return quality.position_spikes(read_positions(spark, data_dir))


def same_second_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting positions for the same MMSI and second, which make totals depend on tie-breaking."""
    return quality.same_second_conflicts(read_positions(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than one hour and the distance the vessel moved during each."""
    return quality.find_reporting_gaps(read_positions(spark, data_dir))


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of each vessel stop."""
    return stops.find_stops(read_positions(spark, data_dir))


def vessel_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voyages between consecutive stops, with sailed and direct distances."""
    voyages = stops.find_voyages(read_positions(spark, data_dir))
    return voyages.select(
        "mmsi", "depart_s", "arrive_s", "sailed_km", "overspeed_steps", "direct_km"
    )


def anchorage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harbours and anchorages as connected components of grid cells with stationary vessels."""
    return anchorages.find_anchorages(read_positions(spark, data_dir))


def harbour_traffic_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute voyage count, vessel count and typical duration for each origin-destination harbour pair."""
    return harbours.harbour_flows(read_positions(spark, data_dir))


def track_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks at 10-minute intervals."""
    return reshaping.resample_tracks(read_positions(spark, data_dir))


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all position fixes, flagging those retained when each track is simplified to a 100-metre tolerance."""
    return reshaping.simplify_tracks(read_positions(spark, data_dir))


def track_spike_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's distance by skipping outlier fixes instead of zeroing the adjacent legs."""
    return repair.repair_tracks(read_positions(spark, data_dir))


def shared_mmsi_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each MMSI shared by multiple transmitters into separate plausible tracks, with their distances."""
    return identities.split_shared_identifiers(read_positions(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vessels that were within 500 metres of each other in the same minute."""
    return encounters.find_close_encounters(read_positions(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate report count, vessel count and plausible distance per 1/8-degree grid cell."""
    return grids.traffic_density(read_positions(spark, data_dir))


def traffic_heatmap_blur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a global heatmap of vessel presence, smoothed with the same Gaussian kernel used for images."""
    return grids.traffic_heatmap(read_positions(spark, data_dir))


def approx_vessels_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vessel count per one-degree grid cell, by day and overall."""
    return grids.estimate_vessels_per_cell(read_positions(spark, data_dir))
