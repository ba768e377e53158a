"""WARC 1.1 archives with Zstandard compression: a dictionary in a leading skippable frame, then a frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakelens.llm.texts import SLICE_BYTES, text_or_empty
from wakelens.operators.batches import map_batches
from wakelens.operators.joins import broadcast_if_small
from wakelens.scratch import materialise
from wakelens.session import get_shuffle_partitions
from wakelens.sources.listing import list_folder
from wakelens.sources.storage import Folder

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 * 2**20
MAX_RECORD_BYTES = 2**30
MAX_DICTIONARY_BYTES = 2**25

# Constants defined by the WARC and Zstandard specifications.
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DICTIONARY_BYTES = 32 * 2**10
_TRAINING_BYTES = 2**20
_READ_BYTES = 8 * 2**10
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A parsed record, or the parse error at this offset. Header names are lowercase."""

    archive: str
    offset: int
    record_type: str | None = None
    headers: dict[str, str] | None = None
    http_head: str | None = None
    payload: bytes | None = None
    error: str | None = None


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """List a folder's ``.warc.zst`` files as ``archive`` URIs, including files that Spark treats as hidden."""
    files = list_folder(spark, location).where(
        F.lower("file_name").endswith(".warc.zst")
    )
    return files.select(F.concat_ws("/", "folder", "file_name").alias("archive"))


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Stream the records of the files in column ``archive``, as rows with the fields of ``Record``.

    Validates frame checksums, the version line, required fields, ``Content-Length``, the trailing blank line and
    response payload digests. In ``strict`` mode, an error fails the job and reports its file and offset. Otherwise
    it produces a row with ``error`` set, and reading continues unless the frames themselves are corrupt. Null URIs
    are ignored, duplicate URIs are read once, and empty input gives an empty result.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            folder, _, name = archive.rpartition("/")
            with Folder(folder).open(name) as stream:
                yield from _to_record_batches(read_records(stream, archive), strict)

    uris = (
        archives.select("archive")
        .dropna()
        .repartition(get_shuffle_partitions(archives.sparkSession), "archive")
    )
    return map_batches(
        uris.distinct(), read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def read_records(stream: BinaryIO, archive: str = "") -> Iterator[Record]:
    """Yield the records of an archive, holding only one in memory at a time."""
    reader = _FrameReader(stream)
    try:
        for frame in reader:
            try:
                yield Record(archive, reader.start, *_parse_record(frame))
            except WarcError as error:
                yield Record(archive, reader.start, error=str(error))
    except (WarcError, zstandard.ZstdError) as error:
        yield Record(archive, reader.start, error=str(error))


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Eagerly write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the rest become revisit records. Non-null ids are stored in the extension fields ``Page-ID``
    and ``Refers-To-Page-ID``. Null html is written as an empty payload and a null url as ``about:blank``. Duplicate
    rows produce duplicate records. Other columns are ignored, and empty input writes no files.

    The manifest (``archive``, ``n_records``, ``n_bytes``) lists the files written by successful tasks. Files are
    written atomically and named by content hash, so a task retry cannot corrupt them. A retry may still leave an
    orphan file in the folder, so keep the manifest and use it for reads.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder = Folder(location)
    folder.create()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 256].to_pylist()
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        records = map(partial(_format_record, date=date), chain.from_iterable(chunks))
        for file_index, (content, n_records) in enumerate(
            _compress_archives(records, archive_bytes)
        ):
            digest = hashlib.sha1(content).hexdigest()[:16]
            name = f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}-{digest}.warc.zst"
            folder.write(name, content)
            yield pa.record_batch(
                {
                    "archive": [folder.uri(name)],
                    "n_records": [n_records],
                    "n_bytes": [len(content)],
                }
            )

    captures = _with_originals(pages, min_revisit_bytes)
    return materialise(
        map_batches(
            captures,
            write_partition,
            "archive string, n_records bigint, n_bytes bigint",
        )
    )


class _FrameReader:
    """Iterates over the decompressed frames of a stream. ``start`` is the offset of the current frame."""

    def __init__(self, stream: BinaryIO):
        self.start = self._position = 0
        self._stream, self._unread = stream, b""

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        while header := self._read(_SKIPPABLE_HEADER.size):
            self.start = self._position - len(header)
            if len(header) < _SKIPPABLE_HEADER.size:
                raise WarcError("the archive ends inside a frame")
            magic, size = _SKIPPABLE_HEADER.unpack(header)
            if magic not in _SKIPPABLE_MAGICS:
                self._put_back(header)
                yield self._inflate(decompressor)
            elif size > MAX_RECORD_BYTES or len(content := self._read(size)) < size:
                raise WarcError("the archive ends inside a skippable frame")
            elif magic == _DICTIONARY_MAGIC and self.start == 0:
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=_load_dictionary(content)
                )

    def _inflate(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        decoder = decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            if not (compressed := self._read(_READ_BYTES)):
                raise WarcError("the archive ends inside a frame")
            content += decoder.decompress(compressed)
            if len(content) > MAX_RECORD_BYTES:
                raise WarcError("the record is too large for one row")
        self._put_back(decoder.unused_data)
        return bytes(content)

    def _read(self, n_bytes: int) -> bytes:
        if len(self._unread) < n_bytes:
            self._unread += self._stream.read(n_bytes - len(self._unread))
        content, self._unread = self._unread[:n_bytes], self._unread[n_bytes:]
        self._position += len(content)
        return content

    def _put_back(self, content: bytes) -> None:
        self._unread = content + self._unread
        self._position -= len(content)


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    """Load the dictionary from the leading frame, decompressing it if needed."""
    if content.startswith(zstandard.FRAME_HEADER):
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(content)
            .read(MAX_DICTIONARY_BYTES + 1)
        )
    if len(content) > MAX_DICTIONARY_BYTES:
        raise WarcError("the dictionary is too large")
    return zstandard.ZstdCompressionDict(content)


def _parse_record(frame: bytes) -> tuple[str, dict[str, str], str | None, bytes]:
    head, _, body = frame.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _VERSIONS:
        raise WarcError("the frame does not start with a WARC version")
    if not all(":" in line for line in lines):
        raise WarcError("a header line has no colon")
    headers = {
        name.strip().lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    if missing := _REQUIRED_FIELDS - headers.keys():
        raise WarcError(f"missing header fields: {', '.join(sorted(missing))}")
    if not body.endswith(_BLANK_LINE):
        raise WarcError("the record does not end with a blank line")
    http_head = None
    payload = body[: -len(_BLANK_LINE)]
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]) or int(
        headers["content-length"]
    ) != len(payload):
        raise WarcError(
            f"Content-Length is {headers['content-length']}, but the block has {len(payload)} bytes"
        )
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(_BLANK_LINE)
        http_head = http_head.decode("latin-1")
    if headers["warc-type"] == "response" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers.get("warc-payload-digest", ""), payload)
    return headers["warc-type"], headers, http_head, payload


def _check_digest(expected_digest: str, payload: bytes) -> None:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, payload).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError("the payload does not match its digest")


def _to_record_batches(
    records: Iterator[Record], strict: bool
) -> Iterator[pa.RecordBatch]:
    while batch := _take_by_size(
        records, SLICE_BYTES, lambda record: 1024 + len(record.payload or b"")
    ):
        if strict and (
            invalid := next((record for record in batch if record.error), None)
        ):
            raise WarcError(
                f"{invalid.archive} at offset {invalid.offset}: {invalid.error}"
            )
        yield pa.record_batch(list(zip(*batch)), schema=_RECORDS_SCHEMA)


def _take_by_size(items: Iterable, n_bytes: int, size_func=len) -> list:
    """Take items until their total size reaches ``n_bytes``, including the item that reaches the limit."""
    batch = []
    for item in items:
        batch.append(item)
        if (n_bytes := n_bytes - size_func(item)) <= 0:
            break
    return batch


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's ``capture``, payload size and digest, and either its payload or the ``original`` capture."""
    payload = text_or_empty("html").cast("binary")
    df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, since SHA-1 is vulnerable to collision attacks.
    df = df.withColumns(
        {"sha256": F.unhex(F.sha2("payload", 256)), "size": F.octet_length("payload")}
    )
    df = df.withColumn(
        "capture", F.struct("page_id", "url", _record_id().alias("record_id"))
    )
    duplicates = (
        df.where(F.col("size") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.max("capture").alias("original"), F.count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    is_revisit = F.coalesce(F.col("original") != F.col("capture"), F.lit(False))
    return df.join(
        broadcast_if_small(duplicates, max_rows=100_000), "sha256", "left"
    ).select(
        "capture",
        "size",
        F.sha1("payload").alias("sha1"),
        F.when(is_revisit, F.col("original")).alias("original"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its original before that is written."""
    digest = F.md5(F.to_json(F.struct("page_id", "url", "sha256")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(row: dict, date: str) -> bytes:
    capture = row["capture"]
    original = row["original"]
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}"
    block = http_head.encode() + _BLANK_LINE + row["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{row['sha1']}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        fields["Refers-To-Page-ID"] = original["page_id"]
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=")


def _compress_archives(
    records: Iterator[bytes], archive_bytes: int
) -> Iterator[tuple[bytes, int]]:
    """Yield each compressed archive with its record count, training its dictionary on its first records."""
    while head := _take_by_size(records, min(_TRAINING_BYTES, archive_bytes)):
        # Dictionary training fails with too few samples, so replicate small sample sets.
        samples = [record[:_DICTIONARY_BYTES] for record in head] * (
            1 + 16 // len(head)
        )
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, f=16, split_point=1.0
        )
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        frames = [
            *map(compressor.compress, head),
            *_take_by_size(map(compressor.compress, records), archive_bytes),
        ]
        dict_bytes = zstandard.compress(dictionary.as_bytes())
        yield b"".join(
            [
                _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(dict_bytes)),
                dict_bytes,
                *frames,
            ]
        ), len(frames)
