"""Tests for versioned tables, folder access and the shared scratch directory."""

import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.building import create_dataframe, stopping_before
from tests.comparing import assert_same_rows
from tests.measuring import counting
from wakelens.scratch import new_scratch_path, get_scratch_root
from wakelens.sources import listing
from wakelens.sources.storage import Folder
from wakelens.sources.stored import HourlyTable, VersionedTable, UpdateId

SCHEMA = "key string, value bigint"


def test_unwritten_table_is_empty(spark, tmp_path):
    assert_same_rows(
        VersionedTable(spark, str(tmp_path / "table"), SCHEMA).read(),
        create_dataframe(spark, SCHEMA, []),
    )


@pytest.mark.parametrize("compact_after", [None, 2])
def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path, compact_after):
    table = VersionedTable(
        spark,
        str(tmp_path / "a table 100%"),
        SCHEMA,
        ["key"],
        compact_after=compact_after,
    )
    table.append(
        create_dataframe(
            spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5)]
        )
    )
    table.upsert(create_dataframe(spark, SCHEMA, [("a", 6), (None, 7)]))
    table.upsert(
        create_dataframe(spark, SCHEMA, []),
        replaced=create_dataframe(spark, "key string", [("b",), ("a",)]),
    )
    table.append(create_dataframe(spark, SCHEMA, [("b", 8)]))
    assert_same_rows(table.read(), [("b", 8), (None, 7), ("", 5)])


def test_table_with_unique_keys_reads_each_row_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], unique_keys=True)
    for rows in ([("a", 1), (None, 2), ("", 3)], [], [("a", 4), (None, 5)], [("a", 6)]):
        table.upsert(create_dataframe(spark, SCHEMA, rows))
    with counting(spark) as metrics:
        assert_same_rows(table.read(), [("a", 6), (None, 5), ("", 3)])
    assert metrics["rows_read"] == 6
    table.upsert(
        create_dataframe(spark, SCHEMA, [("", 7)]),
        replaced=create_dataframe(spark, "key string", [("a",), ("",)]),
    )
    assert_same_rows(table.read(), [(None, 5), ("", 7)])


def test_updates_are_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    df = create_dataframe(spark, SCHEMA, [("a", 1)])
    table.append(df, UpdateId("feed", 0))
    with stopping_before(table):
        table.append(df, UpdateId("feed", 1))
    assert table.read().count() == 1
    for batch_id in (1, 1, 0):
        table.append(df, UpdateId("feed", batch_id))
    assert table.read().count() == 2


def test_overwrite_retains_existing_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.overwrite(create_dataframe(spark, SCHEMA, [("a", 1)]))
    paths_before = set(tmp_path.rglob("*"))
    table.overwrite(create_dataframe(spark, SCHEMA, [("b", 2)]))
    assert_same_rows(table.read(), [("b", 2)])
    assert paths_before < set(tmp_path.rglob("*"))


def test_partitioned_table_can_be_filtered_by_day(spark, tmp_path):
    schema = "value bigint, day date"
    days = [datetime.date(2024, 3, 30), datetime.date(1, 1, 1)]
    table = VersionedTable(spark, str(tmp_path), schema, ["day"], ["day"])
    table.upsert(create_dataframe(spark, schema, enumerate(days)))
    table.upsert(create_dataframe(spark, schema, []))
    assert_same_rows(table.read(F.col("day") == days[0]), [(0, days[0])])
    assert_same_rows(table.read(), list(enumerate(days)))


def test_hourly_table_compacts_only_frequently_updated_partitions(spark, tmp_path):
    schema = "hour_s bigint, value bigint"
    table = HourlyTable(spark, str(tmp_path), schema, ["hour_s"], compact_after=3)
    table.upsert(create_dataframe(spark, schema, [(0, 0), (86400, 0), (90000, 0)]))
    table.upsert(
        create_dataframe(spark, schema, []),
        replaced=create_dataframe(spark, "hour_s bigint", [(90000,)]),
    )
    for value in (1, 2):
        table.upsert(create_dataframe(spark, schema, [(86400, value)]))
    assert_same_rows(table.read(), [(0, 0), (86400, 2)])
    assert_same_rows(
        table.around_last_upsert(["1970-01-02"]),
        [(86400, 1, True, False), (86400, 2, False, True)],
    )
    assert (
        len(list(tmp_path.rglob("report_day=1970-01-01"))) == 1
        and table.history().count() == 3
    )


def test_folder_listing_is_paginated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "NAMES_PER_PAGE", 2)
    names = ["_a", ".b.crc", "c:d", "ž 1%+", "e"]
    (tmp_path / "in" / "subfolder").mkdir(parents=True)
    assert listing.list_folder(spark, str(tmp_path / "in")).isEmpty()
    for name in names:
        (tmp_path / "in" / name).touch()
    listing_df = listing.list_folder(spark, str(tmp_path / "in"))
    assert len(listing_df.inputFiles()) == 3
    assert_same_rows(listing_df.select("file_name"), list(zip(names)))


def test_remote_file_systems_are_listed_through_hadoop(spark, tmp_path):
    (tmp_path / "subfolder").mkdir()
    for name in ("_a", ".b", "ž 1%+"):
        (tmp_path / name).touch()
    assert sorted(listing.iter_remote_file_names(spark, f"file:{tmp_path}")) == [
        ".b",
        "_a",
        "ž 1%+",
    ]


def test_local_path_without_scheme_is_rejected_on_cluster(spark, monkeypatch):
    assert Folder("/data/a b/../store/").location == "file:/data/store"
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="own disk"):
        Folder("live-totals/")
    assert Folder("file:/mounted/store").mounted_path == "/mounted/store"


@pytest.mark.parametrize("name", ["", ".", "..", "../outside", "x" * 256])
def test_write_rejects_invalid_file_names_and_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not the name of a file"):
        Folder(tmp_path).write(name, b"")


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
