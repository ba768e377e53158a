"""Copy a data directory and append edge-case rows. All added rows, including corrupt ones, are synthetic test data."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import (
    CSV_HEADER,
    MARCH_30,
    make_sparse_image,
    make_raster,
    make_random_image,
    format_report_time,
    to_utc_datetime,
    make_random_track,
)
from wakelens.kernels import bmp, jpeg, png


def write_edge_case_tables(source: Path, target: Path) -> str:
    rows_by_table = {
        "ais_reports": _make_report_rows(),
        "ais_csv_lines": _make_csv_line_rows(),
        "supplied_legs": _make_leg_rows(),
        "image_files": _make_file_rows(),
        "photo_files": _make_photo_rows(),
        "specimen_files": _make_file_rows(),
        "specimen_labels": _make_label_rows(),
        "image_rasters": _make_raster_rows(),
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(source / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
    return str(target)


def _make_moored_track(start_s: int, lat: float, lon: float) -> list[tuple]:
    return [
        (MARCH_30 + start_s + 300 * step, lat + step % 2 * 2e-5, lon)
        for step in range(16)
    ]


def _make_report_rows() -> list[tuple]:
    shared_track = [(MARCH_30 + 3000 * step, 10, 0.75 * step) for step in range(70)]
    date_line_crossing = [
        (MARCH_30 + 5000 + 170 * step, -20, (359.95 + step / 100) % 360 - 180)
        for step in range(11)
    ]
    tracks = {
        "twin b": shared_track,
        "twin a": shared_track,
        None: make_random_track(1, 90, 55, 12, spike_share=0.1),
        "": make_random_track(2, 40, -0.01, -0.01),
        "lone": [(MARCH_30 + 600, 90, 180)],
        "copies": [(MARCH_30 + 7, 56, 11)] * 2000 + [(MARCH_30 + 3600, 56.1, 11)],
        "stuck clock": [(MARCH_30, 50 + step % 17, step / 7) for step in range(300)]
        + [(MARCH_30 + 60, 66, 41.1)],
        "zeros": [
            (MARCH_30, -0.0, 0.0),
            (MARCH_30, 0.0, -0.0),
            (MARCH_30 + 60, 1e-3, 1e-30),
        ],
        "antipodes": [
            (MARCH_30 - 10**7, 30, 20),
            (MARCH_30, -30, -160),
            (MARCH_30 + 9, 30.01, 20.2),
        ],
        "before 1970": [(-7300, 1, 1), (-3700, 1.1, 1), (-100, 1.2, 1), (700, 1.21, 1)],
        "unset clock": [(-62135596800, 2, 2)] * 3 + [(MARCH_30, 2.5, 2)],
        "on the limits": [
            (MARCH_30 + offset_s, 5, 5 + offset_s / 1e6)
            for offset_s in (0, 1800, 3601, 7201, 10802, 97202, 183603)
        ],
        "date line": _make_moored_track(0, -20, 179.95)
        + date_line_crossing
        + _make_moored_track(7000, -20, -179.95),
        "west of the line": _make_moored_track(0, 40, 179.999),
        "east of the line": _make_moored_track(0, 40, -179.999),
        "at the pole": _make_moored_track(0, 89.999, 0),
        "over the pole": _make_moored_track(0, 89.999, 180),
        "south": [
            (MARCH_30, -90, -180),
            (MARCH_30 + 4000, -89.8, 0),
            (MARCH_30 + 8000, -89.7, 0),
        ],
    }
    days = [
        datetime.date(2024, 3, 30),
        datetime.date(2024, 3, 30),
        datetime.date(2024, 4, 2),
    ]
    rows = [
        (
            format_report_time(epoch_s),
            ("Buoy", None, " buoy")[n % 3],
            mmsi,
            lat,
            lon,
            None,
            ("Tug", "Cargo")[n % 2],
            days[n % 3],
        )
        for mmsi, track in tracks.items()
        for n, (epoch_s, lat, lon) in enumerate(track)
    ]
    invalid_timestamps = [
        None,
        "",
        "31/02/2024 00:00:00",
        "30/03/2024 24:00:00",
        "30/03/2024 00:00:60",
        " 30/03/2024 00:00:00",
    ]
    invalid_points = [
        (None, 1),
        (1, None),
        (math.nan, 1),
        (1, math.inf),
        (91, 181),
        (-90.001, 0),
    ]
    rows += [
        (timestamp, None, "bad", 1, 1, None, None, days[0])
        for timestamp in invalid_timestamps
    ]
    return rows + [
        (format_report_time(MARCH_30), None, "bad", *point, None, None, days[0])
        for point in invalid_points
    ]


def _make_csv_line_rows() -> list[tuple]:
    files = {
        "_odd 100%+#.csv": [
            "31/03/2024 02:30:00,Class A,007,90.000001,1e1",
            "",
            CSV_HEADER,
            '"31/03/2024 03:30:00","say ""A"", twice","007"," 89.5 ","+10."',
            "31/03/2024 04:30:00, padded , 007,NaN,-Infinity,a,b,c",
            '31/03/2024 04:30:00,"",,"55,5",12f',
            "31/03/2024 04:30:00",
            ",,,,",
        ],
        "only a header.csv": [],
        "2024": ["never,Class B,1,1,1"],
    }
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate([CSV_HEADER, *lines], 1)
    ]


def _make_leg_rows() -> list[tuple]:
    legs = [
        (0, 10**6, 0, 0, 0, 180),
        (0, 10**6, 0, 0, 0, 179.6),
        (0, 10**6, 40, 10, -40, -170.25),
        (0, 10**6, 90, 5, -90, 7),
        (0, 3745, 0, 0, 0, 1),
        (0, 3746, 0, 180, 0, 181),
        (-(2**63), 2**63 - 1, 1, 1, 2, 2),
        (10, 5, None, 0, 0, 0),
        (10, 5, 91, 0, 0, 0),
        (None, 5, 0, 0, 0, 0),
        (5, 5, 0, math.inf, 0, 0),
        (5, 5, 0, 0, 1, 1),
    ]
    return [(-1 - n, *leg) for n, leg in enumerate(legs)]


def _make_file_rows() -> list[tuple]:
    valid_png = png.encode(make_random_image(14, 15, 3))
    files = {
        ".hidden": valid_png,
        "_ž %41+#:[1].BMP": valid_png,
        "bitmap.png": bmp.encode(make_random_image(9, 11, 3, seed=1)),
        "one pixel.": png.encode(make_random_image(1, 1)),
        "one row.png.gz": png.encode(make_random_image(1, 9, 3)),
        "two columns.png": png.encode(make_random_image(9, 2)),
        "white.png": png.encode(np.full((8, 8, 3), 255, dtype=np.uint8)),
        "cut.png": valid_png[:-5],
        "cut.bmp": bmp.encode(make_random_image(4, 4, 3))[:-1],
        "empty.png": b"",
        "notes.bmp": b"BM is how this text happens to start",
    }
    return [
        (name, to_utc_datetime(MARCH_30 + 30000 * n), content)
        for n, (name, content) in enumerate(files.items())
    ]


def _make_photo_rows() -> list[tuple]:
    valid_jpeg = jpeg.encode(make_random_image(17, 23, 3))
    files = {
        ".ž.JPEG": valid_jpeg,
        "dot.jpg": jpeg.encode(make_random_image(1, 1)),
        "cut.jpg": valid_jpeg[:-40],
        "empty.jpg": b"",
    }
    return [
        (name, to_utc_datetime(MARCH_30), content) for name, content in files.items()
    ]


def _make_label_rows() -> list[tuple]:
    duplicates = [(".hidden", "plump")] * 50 + [(".hidden", None)]
    return [
        *duplicates,
        ("bitmap.png", "plump"),
        ("bitmap.png", "slender"),
        ("white.png", "slender"),
        ("gone", "plump"),
    ]


def _make_raster_rows() -> list[tuple]:
    loads = [
        ("again.bmp", 0, make_raster(make_random_image(12, 13, 4))),
        ("again.bmp", 86400, make_raster(make_sparse_image({(4, 4): 255}))),
        ("again.bmp", 86400, make_raster(make_random_image(10, 10))),
        ("again.bmp", 172800, None),
        ("blanked.jpg", 0, make_raster(make_random_image(11, 9, 3))),
        ("blanked.jpg", 172800, make_raster(make_sparse_image({}))),
        (".dot", 86399, make_raster(make_random_image(1, 1))),
        ("short", 0, {**make_raster(make_random_image(4, 4, 3)), "data": b"123"}),
        ("no data", 0, {**make_raster(make_random_image(4, 4, 3)), "data": None}),
        (
            "two channels",
            0,
            {**make_raster(make_random_image(4, 4)), "width": 2, "nchannels": 2},
        ),
        (
            "vast",
            0,
            {
                **make_raster(make_random_image(1, 1, 4)),
                "width": 2**31 - 1,
                "height": 2**31 - 1,
            },
        ),
    ]
    return [
        (-1 - n, name, to_utc_datetime(MARCH_30 + offset_s), image)
        for n, (name, offset_s, image) in enumerate(loads)
    ]
