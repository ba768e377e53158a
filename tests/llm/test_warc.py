"""WARC reader and writer tests. All archives, including the corrupt ones, are synthetic test data."""

import io
import struct
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.building import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_prose, run_reference_sql
from wakelens.llm import queries, statements
from wakelens.llm.warc import list_archives, read_archives, read_records, write_archives

PAGE_SCHEMA = "page_id bigint, url string, html string, payload string"


def make_warc_record(block: bytes, **overrides) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    fields |= {
        "Content-Length": len(block),
        **{name.replace("_", "-"): value for name, value in overrides.items()},
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.0\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def dictionary():
    return zstandard.train_dictionary(
        2000, [make_warc_record(generate_prose(seed).encode()) for seed in range(50)]
    )


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def test_round_trip_matches_reference_sql(spark, corpus_dir, tmp_path):
    rows = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    bodies = [
        None,
        "",
        "é" * 499 + "a",
        "é" * 500,
        "\r\n\r\nWARC/1.1\r\n" * 99,
        generate_prose(1, 300_000),
    ]
    urls = [None, "http://example.org/ü\r\nWARC-Type: revisit", "http://example.org/"]
    rows += [
        {"page_id": 1000 + n, "url": urls[n // 6], "html": bodies[n % 6]}
        for n in range(18)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows), tmp_path / "pages.parquet", row_group_size=50
    )
    expected = run_reference_sql(statements.ARCHIVED_PAGES, str(tmp_path))
    assert Counter(expected["record_type"].to_pylist())["revisit"] == 6
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_written_archives_are_valid_zstandard_and_can_be_read_back(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", generate_prose(n, 300), "theirs")
        for n in range(40)
    ]
    rows += [rows[0], (None, None, rows[1][2], None)]
    manifest = write_archives(
        create_dataframe(spark, PAGE_SCHEMA, rows),
        str(tmp_path / "a 100%"),
        archive_bytes=3000,
    ).collect()
    assert len(manifest) > 4 and sum(row.n_records for row in manifest) == len(rows)

    decompressed = b""
    for content in (path.read_bytes() for path in (tmp_path / "a 100%").iterdir()):
        magic, size = struct.unpack_from("<II", content)
        zstd_dict = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(content[8 + size :]).dict_id
            == zstd_dict.dict_id()
        )
        decompressed += (
            zstandard.ZstdDecompressor(zstd_dict)
            .stream_reader(content, read_across_frames=True)
            .read()
        )
    assert decompressed.count(b"WARC/1.1\r\n") == len(rows)

    records = read_archives(list_archives(spark, str(tmp_path / "a 100%"))).collect()
    (revisit,) = (row for row in records if row.record_type == "revisit")
    (original,) = (
        row
        for row in records
        if row.headers["warc-record-id"] == revisit.headers["warc-refers-to"]
    )
    assert (
        len(records) == len(rows)
        and original.payload == rows[1][2].encode()
        and revisit.payload == b""
    )


def test_empty_table_writes_and_reads_nothing(spark, tmp_path):
    assert read_archives(
        write_archives(create_dataframe(spark, PAGE_SCHEMA, []), str(tmp_path))
    ).isEmpty()
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("store", [bytes, zstandard.compress])
def test_reads_third_party_archives_with_raw_or_compressed_dictionaries(
    dictionary, store
):
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress
    frames = [
        make_skippable_frame(0x184D2A5D, store(dictionary.as_bytes())),
        compress(make_warc_record(b"one", Note="folded\r\n  value")),
    ]
    frames += [
        make_skippable_frame(0x184D2A50, b"an extension"),
        compress(make_warc_record(generate_prose(1, 30_000).encode())),
    ]
    first, second = read_records(io.BytesIO(b"".join(frames)))
    assert (first.offset, first.payload, first.headers["note"]) == (
        len(frames[0]),
        b"one",
        "folded value",
    )
    assert (second.offset, second.payload) == (
        len(b"".join(frames[:3])),
        generate_prose(1, 30_000).encode(),
    )


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (make_warc_record(b"abc", Content_Length=4), "Content-Length is 4"),
        (make_warc_record(b"abc", Content_Length="-3"), "Content-Length is -3"),
        (make_warc_record(b"abc") * 2, "Content-Length is 3"),
        (make_warc_record(b"abc", WARC_Date=None), "missing header fields: warc-date"),
        (make_warc_record(b"abc")[:-1], "blank line"),
        (make_warc_record(b"abc").replace(b"WARC/1.0", b"HTTP/1.0"), "WARC version"),
        (
            make_warc_record(
                b"abc", WARC_Type="response", WARC_Payload_Digest="sha1:" + "A" * 32
            ),
            "digest",
        ),
    ],
)
def test_reports_malformed_record_and_continues_reading(damaged, complaint):
    valid = make_warc_record(
        b"abc",
        WARC_Type="response",
        WARC_Payload_Digest="sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
    )
    bad_record, next_record = read_records(
        io.BytesIO(zstandard.compress(damaged) + zstandard.compress(valid))
    )
    assert complaint in bad_record.error and (
        next_record.payload,
        next_record.error,
    ) == (b"abc", None)


def test_reports_truncated_frames_and_missing_dictionary(dictionary):
    dict_frame = make_skippable_frame(0x184D2A5D, dictionary.as_bytes())
    archive = dict_frame + zstandard.ZstdCompressor(dict_data=dictionary).compress(
        make_warc_record(generate_prose(1).encode())
    )
    for content in (
        *(archive[:size] for size in range(1, len(archive)) if size != len(dict_frame)),
        archive[len(dict_frame) :],
    ):
        assert [
            record.error is not None for record in read_records(io.BytesIO(content))
        ] == [True]


def test_corrupt_archive_raises_with_file_name_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        zstandard.compress(make_warc_record(b"abc")) + b"\x28\xb5"
    )
    archives = list_archives(spark, str(tmp_path))
    assert read_archives(archives, strict=False).selectExpr(
        "count(payload)", "count(error)"
    ).first() == (1, 1)
    with pytest.raises(PythonException, match=r"cut\.warc\.zst at offset \d+"):
        read_archives(archives).collect()


def test_lists_archives_with_hidden_or_special_character_names(spark, tmp_path):
    names = ["_first.warc.zst", ".second.warc.zst", "THIRD #3%20.WARC.ZST"]
    for name in [*names, "notes.txt"]:
        (tmp_path / name).write_bytes(
            zstandard.compress(make_warc_record(name.encode()))
        )
    payloads = (
        read_archives(list_archives(spark, str(tmp_path))).select("payload").collect()
    )
    assert sorted(payload.decode() for (payload,) in payloads) == sorted(names)


def test_rejects_oversized_dictionary():
    # Synthetic decompression bomb: a few kilobytes that expand to 64 MB.
    compressed = zstandard.compress(bytes(2**26))
    archive = (
        bytes.fromhex("5d2a4d18") + len(compressed).to_bytes(4, "little") + compressed
    )
    assert [record.error for record in read_records(io.BytesIO(archive))] == [
        "the dictionary is too large"
    ]
