import pyarrow.parquet as pq
import pytest

from tests.building import make_sparse_image, write_csv
from wakelens.cli import main
from wakelens.kernels import png


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments):
        assert main([str(argument) for argument in arguments]) == 0
        return capsys.readouterr()

    return run_cli


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "pair.png").write_bytes(
        png.encode(make_sparse_image({(4, 4): 255, (5, 4): 200}))
    )
    (tmp_path / "in" / "notes.txt").write_text("not an image")
    return tmp_path / "in"


def test_longest_route_prints_top_vessel_or_no_result(run, tmp_path):
    daily_files = [
        write_csv(tmp_path / "1.csv", ("007", 0, 0, 0)),
        write_csv(tmp_path / "2.csv", ("007", 86400, 0, 1)),
    ]
    assert run("longest-route", *daily_files).out == "Vessel 007 travelled 111.319 km\n"
    assert run("longest-route", write_csv(tmp_path / "3.csv")).out.startswith(
        "No result"
    )


def test_filter_images_logs_skipped_files(run, caplog, folder, tmp_path):
    captured = run("filter-images", folder, tmp_path / "out", "--only", "blur", "noise")
    assert (
        captured.out == "2 results, 1 skipped\n" and "skipped notes.txt" in caplog.text
    )
    assert sorted(
        path.parent.name for path in (tmp_path / "out").glob("*/pair.png")
    ) == ["blur", "noise"]


def test_annotate_passes_options_to_detector(run, folder, tmp_path):
    run(
        "annotate",
        folder,
        tmp_path / "out",
        "--no-suppression",
        "--pattern",
        "7_12",
        "--save",
        tmp_path / "manifest",
    )
    assert pq.read_table(tmp_path / "manifest")[
        "keypoints"
    ].drop_null().to_pylist() == [2]


def test_annotate_refuses_to_overwrite_input(spark, capsys, folder):
    assert main(["annotate", str(folder), f"{folder}/"]) == 1
    assert "would replace the originals" in capsys.readouterr().err


def test_query_saves_all_rows(run, odd_dir, tmp_path):
    run("query", "geodesic_lengths", odd_dir, "--save", tmp_path / "lengths")
    assert len(pq.read_table(tmp_path / "lengths")) == len(
        pq.read_table(f"{odd_dir}/supplied_legs.parquet")
    )
