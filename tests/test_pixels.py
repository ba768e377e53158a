"""Test the NumPy image kernels on handwritten cases and against per-pixel reference implementations."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import slow_images as slow
from tests.building import make_sparse_image, make_random_image
from wakelens.kernels import pixels
from wakelens.kernels.corners import (
    RING_PATTERNS,
    Detector,
    blend_colour,
    get_ring_offsets,
    render_keypoint_mask,
)


@st.composite
def images(draw):
    shape = (
        draw(st.integers(1, 18)),
        draw(st.integers(1, 18)),
        *draw(st.sampled_from([(), (3,)])),
    )
    quantisation_step = draw(st.sampled_from([1, 11, 128, 255]))
    return (
        make_random_image(*shape, seed=draw(st.integers(0, 999)))
        // quantisation_step
        * quantisation_step
    )


def scores(keypoints: dict) -> dict:
    return {
        (x, y): score
        for x, y, score in zip(keypoints["x"], keypoints["y"], keypoints["score"])
    }


def test_threshold_is_the_lower_median():
    image = np.uint8([[10, 20, 30, 40]])
    assert pixels.median_level(image) == 20
    assert pixels.binarise(image).tolist() == [[0, 0, 255, 255]]


def test_white_image_binarises_to_black_and_is_unchanged_by_blur():
    white = np.full((8, 8, 3), 255, dtype=np.uint8)
    assert not pixels.binarise(white).any()
    assert (pixels.blur(white) == 255).all()


def test_blur_impulse_response_and_border_handling():
    impulse_response = pixels.blur(make_sparse_image({(4, 4): 255}))
    assert impulse_response[2:5, 2:7].tolist() == [
        [1, 4, 6, 4, 1],
        [4, 16, 24, 16, 4],
        [6, 24, 36, 24, 6],
    ]
    assert pixels.blur(np.uint8([[255, 0, 0, 0, 0]])).tolist() == [[96, 64, 16, 0, 0]]


@pytest.mark.parametrize(
    ("levels", "expected"),
    [
        ({(4, 4): 255}, {(4, 4): 254}),
        ({(4, 4): 10}, {}),
        ({(4, 4): 11}, {(4, 4): 10}),
        ({(4, 4): 255, (5, 4): 255}, {}),
        ({(4, 4): 255, (5, 4): 200}, {(4, 4): 254}),
        ({(2, 4): 255}, {}),
    ],
)
def test_keypoints_in_sparse_images(levels, expected):
    assert scores(Detector().keypoints(make_sparse_image(levels))) == expected


@pytest.mark.parametrize("pattern", RING_PATTERNS)
def test_ring_offsets_form_closed_loop_matching_pattern_size(pattern):
    offsets = np.array(get_ring_offsets(pattern))
    assert (
        pattern == f"{RING_PATTERNS[pattern][0]}_{len(set(get_ring_offsets(pattern)))}"
    )
    assert (np.abs(offsets - np.roll(offsets, 1, axis=0)).max(axis=1) == 1).all()


@given(images())
def test_greyscale_threshold_blur_and_regions_match_reference(image):
    assert np.array_equal(pixels.to_grey(image), slow.grey(image))
    assert np.array_equal(pixels.binarise(image), slow.binarise(image))
    assert np.array_equal(pixels.blur(image), slow.blur(image))
    assert list(
        zip(*pixels.find_white_regions(pixels.binarise(image)).values())
    ) == slow.find_connected_components(slow.binarise(image))


@given(images(), st.sampled_from([0, 10, 11, 60]), st.sampled_from(list(RING_PATTERNS)))
def test_detector_matches_reference(image, threshold, pattern):
    assert scores(Detector(threshold, False, pattern).keypoints(image)) == slow.corners(
        image, threshold, pattern
    )
    assert scores(
        Detector(threshold, True, pattern).keypoints(image)
    ) == slow.keypoints(image, threshold, pattern)


def test_detector_has_no_tiling_artefacts_in_wide_image():
    image = make_random_image(24, 3000)
    assert scores(Detector(60).keypoints(image)) == slow.keypoints(image, 60)


def test_antialiased_circles_are_blue_and_stay_near_keypoint():
    mask = render_keypoint_mask((21, 21), np.array([10]), np.array([10]), smooth=True)
    blended = blend_colour(np.full((21, 21), 100, dtype=np.uint8), mask)
    distance = np.hypot(*np.mgrid[-10:11, -10:11])
    assert blended[10, 13].tolist() == [255, 0, 0] and 100 < blended[12, 13, 0] < 255
    assert (blended[np.abs(distance - 3) >= 1] == 100).all()


def test_noise_is_uniform_deterministic_and_varies_by_image_and_seed():
    black = np.zeros((200, 400), dtype=np.uint8)
    samples = pixels.Noise().draw(black, "a.png")
    counts = np.histogram2d(samples["y"], samples["x"], 4, [[0, 200], [0, 400]])[0]
    assert counts.sum() == 8000 and np.abs(counts - 500).max() < 5 * 500**0.5
    assert np.array_equal(samples["x"], pixels.Noise().draw(black, "a.png")["x"])
    assert not np.array_equal(samples["x"], pixels.Noise().draw(black, "b.png")["x"])
    assert not np.array_equal(
        samples["x"], pixels.Noise(seed=1).draw(black, "a.png")["x"]
    )


@given(st.integers(0, 2**40))
def test_noise_sample_count_is_tenth_of_black_pixels_rounded_down(black_pixels):
    assert pixels.Noise().budget(black_pixels) == black_pixels // 10
