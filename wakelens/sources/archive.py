"""Restore files from archive tables that store their contents as text lines or bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelens.functions.images import detect_format_from_content
from wakelens.operators.batches import (
    map_batches,
    map_sorted_groups,
    write_to_noop_sink,
)
from wakelens.scratch import materialise, new_scratch_path
from wakelens.sources.ais_csv import (
    PLACEHOLDER_HEADER,
    is_delivery_file,
    make_part_name,
)
from wakelens.sources.dataset import repartition_if_needed
from wakelens.sources.storage import Folder, is_valid_file_name

LINES_PER_PART = 500_000


def restore_csv_files(
    lines: DataFrame, location: str | None = None, lines_per_part: int = LINES_PER_PART
) -> str:
    """Write ``file_name``, ``line_no`` and ``line_text`` rows as CSV files in a flat folder and return its path.

    Files longer than ``lines_per_part`` are split into part files, so no single task has to process an entire
    large file. ``read_reports`` maps the parts back to the original file name.
    """
    folder = Folder(location or new_scratch_path(lines.sparkSession, "csv"))
    folder.create()

    def write_parts(batch: pa.RecordBatch, group_starts: np.ndarray) -> pa.RecordBatch:
        parts = batch.select(["file_name", "part"]).take(group_starts)
        contents = pc.binary_join(
            pa.ListArray.from_arrays(
                np.append(group_starts, len(batch)), batch["line_text"]
            ),
            "\n",
        )
        for name, part, content in zip(
            *parts.to_pydict().values(), contents.cast(pa.binary())
        ):
            keep_name = (
                part == 0
                and is_valid_file_name(name)
                and is_delivery_file(name)
                and ":" not in name
            )
            header = f"{PLACEHOLDER_HEADER}\n".encode() if part else b""
            folder.write(
                name if keep_name else make_part_name(name, part),
                header + content.as_py() + b"\n",
                compress=True,
            )
        return parts

    part_col = F.expr(f"(line_no - 1) DIV {lines_per_part}").alias("part")
    lines_with_part = lines.select(
        "file_name", part_col, "line_no", "line_text"
    ).fillna({"line_text": ""})
    write_to_noop_sink(
        map_sorted_groups(
            lines_with_part,
            ["file_name", "part"],
            ["line_no"],
            write_parts,
            "file_name string, part long",
        )
    )
    return folder.location


def restore_folder(files: DataFrame, location: str | None = None) -> DataFrame:
    """Eagerly write ``file_name`` and ``content`` rows as files in a flat folder and return their listing.

    The listing includes each file's ``format``, so callers do not need to list the folder or detect formats.
    """
    folder = Folder(location or new_scratch_path(files.sparkSession, "files"))
    folder.create()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                folder.write(name.as_py(), content.as_py())
            yield batch.drop_columns("content")

    files_with_format = repartition_if_needed(
        files.select("file_name", "content")
    ).withColumn("format", detect_format_from_content())
    written_files = materialise(
        map_batches(files_with_format, write_files, "file_name string, format string")
    )
    return written_files.select(F.lit(folder.location).alias("folder"), "*")
