"""Test the image jobs against real directories, using synthetic corrupt files."""

import numpy as np
import pytest

from tests import slow_images as slow
from tests.building import (
    make_sparse_image,
    rasters,
    make_random_image,
    stopping_before,
)
from tests.comparing import assert_same_rows
from wakelens.kernels import pixels
from wakelens.kernels.corners import Detector
from wakelens.kernels.formats import encode_image
from wakelens.operators.images import transform_images
from wakelens.operators.tones import (
    apply_noise_masks,
    binarise_images,
    generate_noise_masks,
)
from wakelens.plans.image_files import (
    FILTERS,
    annotate_collection,
    export_rasters,
    failures_table,
    filter_collection,
    report_failures,
    resume_filters,
)
from wakelens.plans.image_tables import KeypointIndex
from wakelens.sources import photos
from wakelens.sources.listing import list_folder

SAMPLE_IMAGES = {
    "plain.png": make_random_image(20, 30, 3),
    "_ž 100%+#.BMP": make_random_image(16, 9, 3, seed=1),
    ".hidden": make_random_image(12, 12, seed=2),
    "photo.jpg": pixels.blur(make_random_image(25, 31, 3, seed=3)),
}
CORRUPT_FILES = {
    "cut.png": encode_image(make_random_image(9, 9), "cut.png")[:50],
    "empty.png": b"",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in" / "subfolder").mkdir(parents=True)
    for name, content in (
        {name: encode_image(image, name) for name, image in SAMPLE_IMAGES.items()}
        | CORRUPT_FILES
    ).items():
        (tmp_path / "in" / name).write_bytes(content)
    return tmp_path / "in"


def read_folder_contents(folder) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir()}


def test_filters_write_one_file_per_readable_image_in_matching_format(
    spark, java_images, folder, tmp_path
):
    (tmp_path / "blur").mkdir()
    (tmp_path / "blur" / "plain.png").write_bytes(b"left by an earlier run")
    manifest_df = filter_collection(list_folder(spark, str(folder)), str(tmp_path))
    assert {
        row.file_name for row in manifest_df.filter("error IS NOT NULL").collect()
    } == set(CORRUPT_FILES)

    outputs = {
        operation: read_folder_contents(tmp_path / operation) for operation in FILTERS
    }
    assert all(set(files) == set(SAMPLE_IMAGES) for files in outputs.values())
    for name in SAMPLE_IMAGES:
        original = (folder / name).read_bytes()
        assert {files[name][:2] for files in outputs.values()} == {original[:2]}
        image = java_images.decode(original)
        tolerance = 8 if name.endswith(".jpg") else 0
        binarised, blurred, noisy = (
            java_images.decode(outputs[operation][name]) for operation in FILTERS
        )
        assert np.abs(slow.grey(binarised) - slow.binarise(image)).mean() <= tolerance
        assert np.abs(blurred - slow.blur(image)).mean() <= tolerance
        diff = (slow.grey(binarised) > 127).astype(int) - (slow.grey(noisy) > 127)
        assert (
            diff.min() == 0
            and 0 < diff.sum() <= (slow.grey(binarised) <= 127).sum() // 10
        )


def test_resumed_run_matches_uninterrupted_run(spark, folder, tmp_path):
    images_df = list_folder(spark, str(folder))
    full_run_dir = tmp_path / "whole"
    resumed_dir = tmp_path / "stopped"
    filter_collection(images_df, str(full_run_dir), ["noise"])
    filter_collection(
        images_df.filter("file_name = '.hidden'"), str(resumed_dir), ["noise"]
    )
    (resumed_dir / "noise" / "plain.png").write_bytes(
        (full_run_dir / "noise" / "plain.png").read_bytes()[:-9]
    )
    stat_before_resume = (resumed_dir / "noise" / ".hidden").stat()

    manifest_df = (
        resume_filters(images_df, str(resumed_dir), ["noise"])
        .filter("error IS NULL")
        .select("file_name", "action")
    )
    assert_same_rows(
        manifest_df,
        [(name, "kept" if name == ".hidden" else "written") for name in SAMPLE_IMAGES],
    )
    assert read_folder_contents(resumed_dir / "noise") == read_folder_contents(
        full_run_dir / "noise"
    )
    assert (
        resumed_dir / "noise" / ".hidden"
    ).stat().st_mtime_ns == stat_before_resume.st_mtime_ns
    assert (
        resume_filters(images_df, str(resumed_dir), ["noise"])
        .filter("action = 'written'")
        .isEmpty()
    )


def test_annotation_changes_only_pixels_near_keypoints(
    spark, java_images, folder, tmp_path
):
    annotate_collection(
        list_folder(spark, str(folder)), str(tmp_path / "out"), Detector(threshold=70)
    )
    assert set(read_folder_contents(tmp_path / "out")) == set(SAMPLE_IMAGES)
    original = SAMPLE_IMAGES["plain.png"]
    annotated = java_images.decode((tmp_path / "out" / "plain.png").read_bytes())
    keypoints = slow.keypoints(original, 70)
    assert keypoints and all(
        annotated[y, x + 3].tolist() == [255, 0, 0] for x, y in keypoints
    )
    changed_pixels = np.argwhere((annotated != original).any(axis=2))
    assert all(
        min(np.hypot(x - u, y - v) for u, v in keypoints) < 4 for y, x in changed_pixels
    )


def test_export_infers_format_from_extension_and_reports_failures(
    spark, java_images, tmp_path
):
    bgra = make_random_image(5, 6, 4)
    grey = make_random_image(7, 3)
    records = [(1, "a.bmp", 9, bgra), (2, "a.bmp", 0, grey), (3, "a.bmp", 99, None)]
    records += [(4, "b.jpg", 0, grey), (5, "..", 0, grey), (6, "c", 0, grey)]
    report_failures(
        export_rasters(rasters(spark, records), str(tmp_path)), str(tmp_path)
    )
    assert {
        row.image_id for row in failures_table(spark, str(tmp_path)).read().collect()
    } == {3, 5}
    files = read_folder_contents(tmp_path / "export")
    jpeg_bytes = files.pop("b.jpg")
    assert (
        jpeg_bytes.startswith(b"\xff\xd8")
        and np.abs(slow.grey(java_images.decode(jpeg_bytes)) - grey).mean() <= 3
    )
    digests = {
        name: slow.hash_pixels(java_images.decode(content))
        for name, content in files.items()
    }
    assert digests == {
        "a.bmp": slow.hash_pixels(slow.to_bgr(bgra)),
        "c": slow.hash_pixels(slow.to_bgr(grey)),
    }


def test_failures_table_lists_all_failed_files_from_latest_run(spark, tmp_path):
    for n_files in (1500, 2):
        files_df = spark.range(n_files).selectExpr(
            "concat(id, '.png') AS file_name", "binary('no image') AS content"
        )
        assert report_failures(
            filter_collection(files_df, str(tmp_path)), str(tmp_path)
        ).isEmpty()
        assert_same_rows(
            failures_table(spark, str(tmp_path)).read().select("file_name"),
            files_df.select("file_name"),
        )


def test_manifest_digest_matches_decoded_file_for_existing_and_new_jpegs(
    spark, java_images, folder, tmp_path
):
    (folder / "twin.jpg").write_bytes((folder / "photo.jpg").read_bytes())
    images_df = list_folder(spark, str(folder)).filter("file_name LIKE '%.jpg'")
    filter_collection(
        images_df.filter("file_name = 'twin.jpg'"), str(tmp_path), ["blur"]
    )
    manifest_df = resume_filters(images_df, str(tmp_path), ["blur"]).select(
        "action", "out_path", "digest"
    )
    digest = slow.hash_pixels(
        java_images.decode((tmp_path / "blur" / "photo.jpg").read_bytes())
    )
    assert_same_rows(
        manifest_df,
        [("kept", "blur/twin.jpg", digest), ("written", "blur/photo.jpg", digest)],
    )


def test_transform_errors_are_isolated_per_image(spark):
    def invert_in_place(image):
        image ^= 255
        return image

    def picky(image):
        return {1: lambda: 1 / 0, 2: lambda: "not an image"}.get(
            len(image), lambda: image[::2]
        )()

    records = [
        (height, "", 0, make_random_image(height, 4) if height else None)
        for height in range(4)
    ]
    results = (
        transform_images(rasters(spark, records).coalesce(1), invert_in_place, picky)
        .sort("image_id")
        .collect()
    )
    assert [row.image is None for row in results] == [True, True, True, False]
    assert (
        "picky raised ZeroDivisionError" in results[1].error
        and "picky did not return" in results[2].error
    )
    assert results[3].image.data == (255 - make_random_image(3, 4))[::2].tobytes()


def test_metric_type_errors_are_isolated_per_image(spark):
    def count_rows(image):
        return image, {"rows": len(image) if len(image) > 1 else "only one"}

    records = [(height, "", 0, make_random_image(height, 4)) for height in (1, 2)]
    results_df = transform_images(
        rasters(spark, records).coalesce(1), count_rows, facts="rows int"
    )
    assert_same_rows(
        results_df.selectExpr("image_id", "rows", "error IS NULL"),
        [(1, None, False), (2, 2, True)],
    )


def test_precomputed_mask_reproduces_noise_filter(spark, folder, tmp_path):
    images_df = list_folder(spark, str(folder))
    noisy_df = apply_noise_masks(
        binarise_images(images_df),
        generate_noise_masks(images_df, "file_name"),
        "file_name",
    )
    manifest_df = filter_collection(images_df, str(tmp_path), ["noise"])
    assert_same_rows(
        noisy_df.selectExpr("file_name", "sha2(image.data, 256) AS digest"),
        manifest_df["file_name", "digest"],
    )


def test_paginated_annotation_handles_jpeg_variants_and_special_file_names(
    spark, java_images, tmp_path, monkeypatch
):
    monkeypatch.setattr(photos, "PHOTOS_PER_PAGE", 2)
    image = slow.to_bgr(make_sparse_image({(10, 12): 255, (28, 25): 200}, size=40))
    baseline = encode_image(image, "a.jpg")
    progressive = java_images.recode(
        encode_image(image, "a.png"), "jpeg", "3BYTE_BGR", True
    )
    valid_files = {
        "plain.jpg": baseline,
        "_a 1+1%.jpg": progressive,
        ".padded.jpg": baseline + bytes(9),
    }
    (tmp_path / "in").mkdir()
    for name, content in {
        **valid_files,
        "cut.jpg": baseline[:-9],
        "_cut.jpg": progressive[:-40],
    }.items():
        (tmp_path / "in" / name).write_bytes(content)

    images_df = list_folder(spark, str(tmp_path / "in"))
    manifest_df = annotate_collection(
        images_df, str(tmp_path / "out"), Detector(threshold=80)
    )
    assert manifest_df.count() == 5 and set(
        read_folder_contents(tmp_path / "out")
    ) == set(valid_files)
    for name, content in read_folder_contents(tmp_path / "out").items():
        keypoints, annotated = slow.keypoints(
            java_images.decode(valid_files[name].rstrip(b"\0")), 80
        ), java_images.decode(content)
        assert content.startswith(b"\xff\xd8") and set(keypoints) == {
            (10, 12),
            (28, 25),
        }
        circle_pixels = [
            annotated[y + dy, x + dx]
            for x, y in keypoints
            for dx, dy in ((3, 0), (0, 3), (-3, 0), (0, -3))
        ]
        assert (
            np.abs(np.array(circle_pixels) - [255, 0, 0]).max() <= 16
            and annotated[:5].max() <= 16
        )


def test_keypoint_index_handles_interruptions_replays_and_late_data(spark, tmp_path):
    newer = [
        (2, "a", 86400, make_sparse_image({(5, 5): 100})),
        (4, "b", 86400, make_sparse_image({(4, 4): 50})),
        (5, "b", 172800, make_sparse_image({})),
    ]
    older = [
        (1, "a", 0, make_sparse_image({(4, 4): 255})),
        (3, "c", 0, make_sparse_image({(3, 3): 21})),
    ]
    index = KeypointIndex(spark, str(tmp_path))
    with stopping_before(index.files, writes=1):
        index.apply(rasters(spark, newer))
    index.apply(rasters(spark, newer + older))
    assert_same_rows(
        index.keypoints.read().select("file_name", "x", "y", "score"),
        [("a", 5, 5, 99), ("c", 3, 3, 20)],
    )
    assert_same_rows(
        index.summary(), [("a", 2, 2, 1, 99), ("b", 5, 2, 0, 0), ("c", 3, 1, 1, 20)]
    )
