"""The longest-route job: from raw CSV files to the vessel that travelled furthest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakelens.operators.distances import longest_route_by, longest_routes
from wakelens.operators.legs import MAX_SPEED_KMH
from wakelens.operators.positions import valid_positions
from wakelens.sources.ais_csv import Paths, list_delivery_files, read_reports
from wakelens.sources.stored import VersionedTable


def find_longest_route(
    spark: SparkSession,
    paths: Paths,
    k: int = 1,
    max_speed_kmh: float = MAX_SPEED_KMH,
    strict: bool = False,
) -> DataFrame:
    """Return the top ``k`` vessels by distance over all files. With ``strict``, an invalid timestamp fails the job."""
    return longest_routes(
        valid_positions(read_reports(spark, paths), strict), k, max_speed_kmh
    )


def winners_table(spark: SparkSession, location: str) -> VersionedTable:
    schema = "file_name string, mmsi string, total_km double, vessels bigint"
    return VersionedTable(spark, location, schema, keys=["file_name"], compact_after=32)


def upsert_file_winners(
    spark: SparkSession,
    paths: Paths,
    location: str,
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Find the longest route per file in a single pass, upsert the results and return the updated table.

    Reprocessing a file replaces its row, or deletes it if the file no longer contains a valid report.
    """
    table = winners_table(spark, location)
    longest_per_file = longest_route_by(
        valid_positions(read_reports(spark, paths)), "file_name", max_speed_kmh
    )
    table.upsert(longest_per_file, replaced=list_delivery_files(spark, paths))
    return table.read()
