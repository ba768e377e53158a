"""Read daily AIS CSV files as reports: ``file_name``, ``ts_text``, ``mobile_type``, ``mmsi``, ``lat`` and ``lon``.

The first five fields are mapped by position, regardless of header names. Only a file's first line and blank lines
are skipped. Empty, missing or unparsable fields become null.

Parsing uses Spark's CSV reader, which can drop rows in two ways: it ignores files whose names start with ``_`` or
``.``, and it treats the first report as the header if a file's first line is blank. Those rows are therefore written
to supplemental files, which are read along with the originals. Only dotfiles without a ``.csv`` extension (plain or
compressed) are excluded from the feed, since they are checksums or incomplete transfers.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wakelens.functions.paths import file_name_from_uri
from wakelens.operators.batches import for_each_batch
from wakelens.scratch import new_scratch_path
from wakelens.sources.folders import FolderWatch, build_file_stream_reader
from wakelens.sources.listing import list_matching_files
from wakelens.sources.storage import Folder

Paths = str | Sequence[str]

PLACEHOLDER_HEADER = "# header"

# The sixth field is never selected. Declaring it triggers column pruning, so Spark tokenises only the selected
# fields. Otherwise it would treat every line with extra fields as malformed and handle an exception for each.
_CSV_SCHEMA = "ts_text string, mobile_type string, mmsi string, lat string, lon string, unused string"
_CSV_OPTIONS = {
    "header": True,
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:nan|inf|infinity))\s*+\z"
_DELIVERY_FILE_PATTERN = re.compile(
    r"[^.].*|.*\.csv(\.gz|\.bz2|\.zst)?", re.IGNORECASE | re.DOTALL
)
_PART_PREFIX = "wakelens-part-"
_PART_TAG_LENGTH = 12


def read_reports(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read AIS reports from CSV files, folders or globs."""
    supplemental_dir = Folder(new_scratch_path(spark, "supplements"))
    _write_supplemental_files(
        list_matching_files(spark, _as_list(paths)), supplemental_dir
    )
    return _load_reports(spark.read, [*_as_list(paths), supplemental_dir.location])


def list_delivery_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the ``file_name`` of each file, including empty and header-only files, without reading any content."""
    return list_matching_files(spark, _as_list(paths)).select(
        _original_file_name(F.col("file_name"))
    )


def is_delivery_file(file_name: str) -> bool:
    return _DELIVERY_FILE_PATTERN.fullmatch(file_name) is not None


def make_part_name(file_name: str, part_id: object) -> str:
    """Build the name of a part file, which holds its own header followed by a subset of ``file_name``'s lines."""
    part_hash = hashlib.sha256(str(part_id).encode()).hexdigest()[:_PART_TAG_LENGTH]
    return (
        _PART_PREFIX
        + part_hash
        + re.sub(r"[%+/:\0]", lambda match: quote(match[0], safe=""), file_name)
    )


class FeedWatch(FolderWatch):
    """Streaming version of ``read_reports`` that reads each file arriving in a folder in full, regardless of age.

    ``poll`` writes the supplemental files for new arrivals under ``state_location``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        state_location: str,
        settle_s: float = 0,
        files_per_batch: int = 1000,
    ):
        super().__init__(spark, location, state_location, settle_s)
        self.files_per_batch, self.supplements = files_per_batch, self.state.child(
            "supplements"
        )
        self.supplements.create()

    def receive(self, ready_files: DataFrame) -> None:
        _write_supplemental_files(ready_files, self.supplements)
        super().receive(ready_files)

    def stream(self) -> DataFrame:
        original_stream, supplemental_stream = (
            _load_reports(
                build_file_stream_reader(self.spark, self.files_per_batch),
                folder.location,
            )
            for folder in (self.folder, self.supplements)
        )
        return original_stream.union(supplemental_stream)


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _load_reports(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    raw_df = reader.options(**_CSV_OPTIONS).schema(_CSV_SCHEMA).csv(paths)
    # Use a generator expression so that range filters reuse the parsed values instead of reparsing the text.
    position = F.inline(
        F.array(F.struct(_parse_coordinate("lat"), _parse_coordinate("lon")))
    )
    return raw_df.select(
        _original_file_name(file_name_from_uri("_metadata.file_name")),
        "ts_text",
        "mobile_type",
        "mmsi",
        position,
    )


def _original_file_name(name: Column) -> Column:
    original_name = F.try_url_decode(
        F.substr(name, F.lit(len(_PART_PREFIX) + _PART_TAG_LENGTH + 1))
    )
    return (
        F.when(name.startswith(_PART_PREFIX), original_name)
        .otherwise(name)
        .alias("file_name")
    )


def _parse_coordinate(col_name: str) -> Column:
    """Parse a decimal number, NaN or Infinity. A plain cast also accepts Java literals like ``1f`` and ``0x1p3``."""
    return F.when(
        F.regexp_like(col_name, F.lit(_NUMBER_PATTERN)),
        F.col(col_name).try_cast("float"),
    ).alias(col_name)


def _write_supplemental_files(files: DataFrame, target: Folder) -> None:
    """Copy the data Spark would skip: entire hidden files, and the first non-blank line after a blank header."""

    def process_batch(batch: pa.RecordBatch) -> None:
        for location, name in zip(*batch.to_pydict().values()):
            if not is_delivery_file(name):
                continue
            folder = Folder(location)
            if _is_hidden_from_spark(name):
                with folder.open(name) as source_file:
                    target.write(make_part_name(name, (location, "whole")), source_file)
            with io.TextIOWrapper(
                folder.open(name, decompress=True), "utf-8-sig", "replace"
            ) as lines:
                non_blank_lines = (
                    (line_index, line)
                    for line_index, line in enumerate(lines)
                    if max(line) > " "
                )
                line_index, line = next(non_blank_lines, (0, ""))
            if line_index:
                target.write(
                    make_part_name(name, (location, "first")),
                    f"{PLACEHOLDER_HEADER}\n{line}".encode(),
                    compress=True,
                )

    target.create()
    for_each_batch(files.select("folder", "file_name"), process_batch)


def _is_hidden_from_spark(name: str) -> bool:
    is_exempt = "=" in name or name.startswith(("_metadata", "_common_metadata"))
    return name.startswith(".") or (name.startswith("_") and not is_exempt)
