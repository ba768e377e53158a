"""Test the image queries on edge-case data against Java decoders and per-pixel reference implementations."""

import datetime
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import slow_images as slow
from tests.comparing import assert_same_rows
from wakelens.queries.catalogue import QUERIES


@pytest.fixture(scope="module")
def data(odd_dir, java_images):
    """Load each image table's rows with decoded ``bgr`` pixels (None for missing or incomplete images)."""

    def load_table(table: str) -> list[SimpleNamespace]:
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist()
        ]
        for row in rows:
            row.bgr = (
                java_images.decode(row.content)
                if hasattr(row, "content")
                else slow.unpack(row.image)
            )
        return rows

    tables = {
        "files": "image_files",
        "photos": "photo_files",
        "nuts": "specimen_files",
        "rasters": "image_rasters",
    }
    labels = pq.read_table(f"{odd_dir}/specimen_labels.parquet").to_pylist()
    return SimpleNamespace(
        **{name: load_table(table) for name, table in tables.items()}, labels=labels
    )


@pytest.fixture
def run(spark, odd_dir):
    return lambda name: QUERIES[name](spark, odd_dir)


def filter_readable(rows: list) -> list:
    return [row for row in rows if row.bgr is not None]


def size(row) -> tuple[int, int]:
    return row.bgr.shape[1], row.bgr.shape[0]


def count_black_pixels(image: np.ndarray) -> int:
    return int((slow.binarise(image) == 0).sum())


def get_latest_rasters(rasters: list) -> list:
    sorted_rows = sorted(
        filter_readable(rasters), key=lambda row: (row.loaded_at, row.image_id)
    )
    return list({row.file_name: row for row in sorted_rows}.values())


def expected_annotation_row(row) -> tuple:
    keypoints = slow.keypoints(row.bgr)
    return (
        row.file_name,
        *size(row),
        len(keypoints),
        sum(y * row.bgr.shape[1] + x for x, y in keypoints),
    )


def expected_greyscale_row(row) -> tuple:
    grey = slow.grey(row.bgr)
    return *size(row), grey.min(), grey.max(), grey.sum(), slow.hash_pixels(grey)


def cut(row) -> tuple:
    return (
        f"black_and_white/{row.file_name}",
        slow.median(row.bgr),
        slow.hash_pixels(slow.binarise(row.bgr)),
    )


def expected_blur_row(row) -> tuple:
    return (
        f"blur/{row.file_name}",
        *size(row),
        slow.blur(row.bgr).sum(),
        slow.hash_pixels(slow.blur(row.bgr)),
    )


@pytest.mark.parametrize(
    ("name", "table", "describe"),
    [
        ("stream_black_and_white", "files", cut),
    ],
)
def test_one_row_per_file(run, data, name, table, describe):
    result_df = run(name)
    nulls = (None,) * (len(result_df.columns) - 2)
    rows = getattr(data, table)
    expected = [
        (
            (r.file_name, False, *nulls)
            if r.bgr is None
            else (r.file_name, True, *describe(r))
        )
        for r in rows
    ]
    assert_same_rows(result_df, expected)


def test_raster_export(run, data):
    expected = [
        (
            row.file_name,
            row.image_id,
            f"export/{row.file_name}",
            *size(row),
            slow.hash_pixels(row.bgr),
        )
        for row in get_latest_rasters(data.rasters)
    ]
    assert_same_rows(run("raster_export").drop("n_bytes"), expected)


def test_keypoint_table_upsert(run, data):
    load_counts = Counter(row.file_name for row in filter_readable(data.rasters))
    raster_scores = [
        (row, slow.keypoints(row.bgr).values())
        for row in get_latest_rasters(data.rasters)
    ]
    expected = [
        (
            row.file_name,
            row.image_id,
            load_counts[row.file_name],
            len(scores),
            sum(scores),
        )
        for row, scores in raster_scores
    ]
    assert_same_rows(run("keypoint_table_upsert"), expected)


def test_raster_function_map(run, data):
    expected = [
        (row.image_id, False, None, None, None)
        for row in data.rasters
        if row.bgr is None
    ]
    for row in filter_readable(data.rasters):
        blurred = slow.blur(row.bgr)
        expected.append(
            (
                row.image_id,
                True,
                slow.median(blurred),
                count_black_pixels(blurred),
                slow.hash_pixels(slow.binarise(blurred)),
            )
        )
    assert_same_rows(run("raster_function_map"), expected)


def test_noise_mask_sample(run, data):
    samples = run("noise_mask_sample").toPandas()
    for row in filter_readable(data.rasters):
        image_samples, (width, height) = samples[
            samples.image_id == row.image_id
        ], size(row)
        assert sorted(image_samples.draw) == list(
            range(count_black_pixels(row.bgr) // 10)
        )
        assert (
            image_samples.x.between(0, width - 1).all()
            and image_samples.y.between(0, height - 1).all()
        )


def test_noisy_rasters(run, data):
    samples = run("noise_mask_sample").toPandas()
    expected = []
    for row in filter_readable(data.rasters):
        image_samples = samples[samples.image_id == row.image_id]
        noisy = slow.binarise(row.bgr)
        n_black_before = count_black_pixels(row.bgr)
        noisy[image_samples.y, image_samples.x] = 0
        expected.append(
            (
                row.image_id,
                n_black_before,
                n_black_before // 10,
                (noisy == 0).sum() - n_black_before,
                slow.hash_pixels(noisy),
            )
        )
    assert_same_rows(run("noisy_rasters"), expected)


def test_blurred_rasters(run, data):
    expected = [
        (row.image_id, *size(row), slow.hash_pixels(slow.blur(row.bgr)))
        for row in filter_readable(data.rasters)
    ]
    assert_same_rows(run("blurred_rasters"), expected)


def test_sharpness_ranking(run, data):
    diffs = {
        row.image_id: np.abs(row.bgr - slow.blur(row.bgr))
        for row in filter_readable(data.rasters)
    }
    ranked_ids = sorted(diffs, key=lambda image_id: (-diffs[image_id].mean(), image_id))
    expected = [
        (i, diffs[i].sum(), diffs[i].max(), diffs[i].mean(), rank)
        for rank, i in enumerate(ranked_ids, 1)
    ]
    assert_same_rows(run("sharpness_ranking"), expected)


def test_corner_candidates(run, data):
    expected = [
        (row.image_id, *coords, score)
        for row in filter_readable(data.rasters)
        for coords, score in slow.corners(row.bgr).items()
    ]
    assert_same_rows(run("corner_candidates"), expected)


def test_keypoint_ring_patterns(run, data):
    expected = [
        (row.image_id, pattern, *coords, score)
        for row in filter_readable(data.rasters)
        for pattern in ("7_12", "5_8")
        for coords, score in slow.keypoints(row.bgr, pattern=pattern).items()
    ]
    assert_same_rows(run("keypoint_ring_patterns"), expected)


def test_keypoint_overlay(run, data):
    expected = []
    for row in filter_readable(data.rasters):
        keypoints, annotated = slow.keypoints(row.bgr), row.bgr.copy()
        ring_pixels = {
            (y + dy, x + dx)
            for x, y in keypoints
            for dx, dy in slow.get_ring_offsets("9_16")
        }
        for coords in ring_pixels:
            annotated[coords] = (255, 0, 0)
        expected.append(
            (
                row.image_id,
                len(keypoints),
                len(ring_pixels),
                slow.hash_pixels(annotated),
            )
        )
    assert_same_rows(run("keypoint_overlay"), expected)


def test_keypoint_table_and_strongest_keypoints(run, data):
    expected_all, expected_strongest = [], []
    for row in filter_readable(data.nuts):
        ranked = sorted(
            (-score, y, x) for (x, y), score in slow.keypoints(row.bgr).items()
        )
        expected_all += [(row.file_name, x, y, -score) for score, y, x in ranked]
        expected_strongest += [
            (row.file_name, rank, x, y, -score)
            for rank, (score, y, x) in enumerate(ranked[:20], 1)
        ]
    assert_same_rows(run("keypoint_table"), expected_all)
    assert_same_rows(run("strongest_keypoints"), expected_strongest)


def test_keypoint_threshold_sweep(run, data):
    expected = [
        (
            row.file_name,
            threshold,
            len(slow.corners(row.bgr, threshold)),
            len(slow.keypoints(row.bgr, threshold)),
        )
        for row in filter_readable(data.nuts)
        for threshold in (5, 10, 20, 40, 80)
    ]
    assert_same_rows(run("keypoint_threshold_sweep"), expected)


def test_keypoints_after_blur(run, data):
    expected = []
    for row in filter_readable(data.nuts):
        before, after = slow.keypoints(row.bgr), slow.keypoints(
            slow.blur(slow.grey(row.bgr))
        )
        n_matched = sum(
            any(abs(x - u) <= 1 and abs(y - v) <= 1 for u, v in after)
            for x, y in before
        )
        expected.append((row.file_name, len(before), len(after), n_matched))
    assert_same_rows(run("keypoints_after_blur"), expected)


def test_pyramid_keypoints(run, data):
    expected = []
    for row in filter_readable(data.nuts):
        level, image = 0, slow.grey(row.bgr)
        while min(image.shape) >= 7:
            expected.append(
                (
                    row.file_name,
                    level,
                    image.shape[1],
                    image.shape[0],
                    len(slow.keypoints(image)),
                )
            )
            level = level + 1
            image = slow.blur(image)[::2, ::2]
    assert_same_rows(run("pyramid_keypoints"), expected)


def test_specimen_regions(run, data):
    expected = [
        (row.file_name, *region)
        for row in filter_readable(data.nuts)
        for region in slow.find_connected_components(slow.binarise(row.bgr))
    ]
    assert_same_rows(run("specimen_regions"), expected)


def test_keypoint_density_by_variety(run, data):
    scores_by_cell = defaultdict(list)
    file_counts = Counter()
    for row in filter_readable(data.nuts):
        varieties = {
            label["variety"]
            for label in data.labels
            if label["file_name"] == row.file_name
        } - {None}
        variety, (width, height) = (
            varieties.pop() if len(varieties) == 1 else None
        ), size(row)
        file_counts[variety] += 1
        for (x, y), score in slow.keypoints(row.bgr).items():
            scores_by_cell[variety, 8 * y // height, 8 * x // width].append(score)
    expected = [
        (*cell, len(scores), np.mean(scores), len(scores) / file_counts[cell[0]])
        for cell, scores in scores_by_cell.items()
    ]
    assert_same_rows(run("keypoint_density_by_variety"), expected)


def test_stream_keypoint_monitor(run, data):
    counts_by_hour = defaultdict(list)
    for row in data.nuts:
        hour = int(row.modified_at.timestamp()) // 3600 * 3600
        counts_by_hour[hour].append(
            None if row.bgr is None else len(slow.keypoints(row.bgr))
        )
    expected = [
        (
            hour,
            len(counts),
            counts.count(None),
            counts.count(0),
            sum(filter(None, counts)),
            max(n or 0 for n in counts),
        )
        for hour, counts in counts_by_hour.items()
    ]
    assert_same_rows(run("stream_keypoint_monitor"), expected)
