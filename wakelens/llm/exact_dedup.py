"""Sort-based exact deduplication. Full texts are compared, so hash collisions cannot cause false matches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelens.llm.texts import filter_kept_documents, text_hash, text_or_empty
from wakelens.operators.batches import map_batches
from wakelens.operators.joins import broadcast_if_small
from wakelens.scratch import materialise

KeepStrategy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_RANGE_BOUNDARY_BYTES = 32
_RUN_SCHEMA = (
    "doc_id bigint, text_hash bigint, digest binary, place bigint,"
    " run bigint, run_id bigint, run_size bigint, edge_content binary"
)


def fold_case_and_space(text: Column) -> Column:
    """Normalise text by lowercasing it and collapsing and trimming whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser | None = None,
) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose normalised texts are identical.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest or largest id), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text) and ``text_hash``. Null texts are treated as empty, null ids
    sort last, and duplicate rows each count towards the size; exactly one row per group is ``kept``. Texts of any
    length are compared in full. Other columns are ignored, and empty input gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    runs = materialise(
        map_batches(
            _range_partition_by_content(docs, keep, normalise),
            _find_duplicate_runs,
            _RUN_SCHEMA,
        )
    )
    return runs.join(
        broadcast_if_small(_merge_boundary_runs(runs, keep)), "run", "left"
    ).select(
        "doc_id",
        F.coalesce("joined_id", "run_id").alias("keep_id"),
        F.coalesce("joined_size", "run_size").alias("group_size"),
        (F.col("place") == F.coalesce("joined_run", "run")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser | None = None,
) -> DataFrame:
    """Return one row per group found by ``find_exact_duplicates``, with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, keep, normalise))


def _range_partition_by_content(
    docs: DataFrame, keep: KeepStrategy, normalise: Normaliser | None
) -> DataFrame:
    """Range-partition the normalised bytes at sampled boundaries and sort each partition, spilling as needed.

    The partition key holds only a prefix of each text, which keeps the sample small regardless of text length. A
    checksum spreads texts with the same prefix across partitions, and the id and input partition salt hot keys.
    """
    content = (normalise(text_or_empty()) if normalise else text_or_empty()).cast(
        "binary"
    )
    content_df = docs.select(
        F.col("doc_id").cast("bigint"),
        text_hash().alias("text_hash"),
        content.alias("content"),
    )
    partition_keys = {
        "head": F.substring("content", 1, _RANGE_BOUNDARY_BYTES),
        "checksum": F.crc32("content"),
        "spread": F.xxhash64("doc_id", F.spark_partition_id()),
    }
    return (
        content_df.withColumns(partition_keys)
        .repartitionByRange(*partition_keys)
        .sortWithinPartitions(
            "head", "checksum", "content", *_keep_sort_keys("doc_id", keep)
        )
        .withColumns(
            {
                "place": F.monotonically_increasing_id(),
                "digest": F.unhex(F.sha2("content", 256)),
            }
        )
        .drop("head", "spread")
    )


def _keep_sort_keys(id_col: str, keep: KeepStrategy) -> list[Column]:
    """Return sort keys that put the id to keep first and nulls last."""
    return [
        F.col(id_col).isNull(),
        F.bitwise_not(id_col) if keep == "largest" else F.col(id_col),
    ]


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of equal texts in each sorted batch, identifying each run by the ``place`` of its first row.

    A run that may cross a batch boundary emits its text once, in ``edge_content``.
    """
    for batch in filter(len, batches):
        content = batch["content"]
        checksum = batch["checksum"].to_numpy()
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        run_starts = np.flatnonzero(is_run_start)
        run_sizes = np.diff(run_starts, append=len(batch))
        run_start_per_row = np.repeat(run_starts, run_sizes)
        starts_boundary_run = is_run_start & (
            (checksum == checksum[0]) | (checksum == checksum[-1])
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("doc_id", "text_hash", "digest", "place")
                },
                "run": batch["place"].take(run_start_per_row),
                "run_id": batch["doc_id"].take(run_start_per_row),
                "run_size": np.repeat(run_sizes, run_sizes),
                "edge_content": content.take(
                    pa.array(run_start_per_row, mask=~starts_boundary_run)
                ),
            }
        )


def _merge_boundary_runs(runs: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Return the full group's retained row and size for each run at a batch boundary (about two per batch)."""
    edge_runs = materialise(
        runs.filter("edge_content IS NOT NULL").select(
            "edge_content", "run", "run_id", "run_size"
        )
    )
    best = F.min(
        F.struct(
            F.struct(*_keep_sort_keys("run_id", keep)).alias("preference"),
            "run",
            "run_id",
        )
    )
    groups = edge_runs.groupBy("edge_content").agg(
        best["run"].alias("joined_run"),
        best["run_id"].alias("joined_id"),
        F.sum("run_size").alias("joined_size"),
    )
    # Materialise first: joining the aggregate directly would put a hot key's runs in one task that AQE cannot split.
    groups = materialise(groups).hint("merge")
    return edge_runs.join(groups, "edge_content").select(
        "run", "joined_run", "joined_id", "joined_size"
    )
