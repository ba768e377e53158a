"""Helpers for building small synthetic inputs and simulating a mid-job failure."""

from __future__ import annotations

import datetime
import itertools
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakelens.functions.images import RASTER, RASTER_MODES
from wakelens.sources.stored import VersionedTable

MARCH_30 = 1711756800
KM_PER_EQUATOR_DEGREE = 111.31949079327357
CSV_HEADER = "# when,kind,id,north,east,remark"


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def positions(
    spark: SparkSession, tracks: Mapping[str | None, Iterable[tuple]]
) -> DataFrame:
    """Build a DataFrame of valid positions from ``{mmsi: [(epoch_s, lat, lon), ...]}``."""
    rows = [(mmsi, *point) for mmsi, track in tracks.items() for point in track]
    return create_dataframe(
        spark, "mmsi string, epoch_s bigint, lat float, lon float", rows
    )


def to_utc_datetime(epoch_s: int) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(epoch_s, datetime.UTC)


def format_report_time(epoch_s: int) -> str:
    timestamp = to_utc_datetime(epoch_s)
    return f"{timestamp:%d/%m}/{timestamp.year:04} {timestamp:%H:%M:%S}"


def write_csv(path: Path, *reports: tuple) -> str:
    """Write ``(mmsi, seconds after 30 March, lat, lon)`` reports to a CSV file and return its path."""
    lines = [
        f"{format_report_time(MARCH_30 + offset_s)},Class A,{mmsi},{lat},{lon},none"
        for mmsi, offset_s, lat, lon in reports
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([CSV_HEADER, *lines]) + "\n")
    return str(path)


def make_raster(image: np.ndarray) -> dict:
    height, width, channels = np.atleast_3d(image).shape
    dimensions = {"height": height, "width": width, "nchannels": channels}
    return {
        "origin": "",
        **dimensions,
        "mode": RASTER_MODES[channels],
        "data": image.astype(np.uint8).tobytes(),
    }


def rasters(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a raster DataFrame from ``(image_id, file_name, seconds after 30 March, pixels or None)`` records."""
    rows = [
        (
            i,
            name,
            to_utc_datetime(MARCH_30 + offset_s),
            None if image is None else make_raster(image),
        )
        for i, name, offset_s, image in records
    ]
    return create_dataframe(
        spark,
        f"image_id bigint, file_name string, loaded_at timestamp, image {RASTER}",
        rows,
    )


def make_random_image(*shape: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 256, shape, dtype=np.uint8)


def make_sparse_image(
    intensities: Mapping[tuple[int, int], int], size: int = 9
) -> np.ndarray:
    """Build a greyscale image that is black except for the pixels in ``{(x, y): intensity}``."""
    image = np.zeros((size, size), dtype=np.uint8)
    for (x, y), intensity in intensities.items():
        image[y, x] = intensity
    return image


def make_random_track(
    seed: int,
    n_points: int,
    lat: float,
    lon: float,
    step_s: int = 60,
    spike_share: float = 0.0,
) -> list[tuple]:
    """Generate a gently curving track at about 20 km/h, with a ``spike_share`` fraction of outlier positions."""
    rng = np.random.default_rng(seed)
    course = rng.uniform(0, 6.3) + rng.normal(0, 0.05, n_points).cumsum()
    step_deg = 20 * step_s / 3600 / 111
    lats = (
        lat
        + (step_deg * np.cos(course)).cumsum()
        - 30 * (rng.random(n_points) < spike_share)
    )
    lons = (
        lon + (step_deg * np.sin(course)).cumsum() / np.cos(np.radians(lat)) + 180
    ) % 360 - 180
    times = MARCH_30 + seed + step_s * np.arange(n_points)
    return list(
        zip(
            times.tolist(),
            lats.astype(np.float32).tolist(),
            lons.astype(np.float32).tolist(),
        )
    )


@contextmanager
def stopping_before(table: VersionedTable, writes: int = 0) -> Iterator[None]:
    """Inject and expect a failure after ``writes`` more table writes, leaving data written but not yet indexed."""
    original_write = table.folder.write
    attempts = itertools.count()

    def write_or_fail(name: str, content: bytes) -> None:
        if next(attempts) >= writes:
            raise RuntimeError("simulated stop")
        original_write(name, content)

    with mock.patch.object(table.folder, "write", write_or_fail), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
