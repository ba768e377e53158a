"""Running NumPy code on Arrow batches, for the few steps that built-in expressions cannot state."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakelens.operators.joins import null_safe_join, broadcast_if_small
from wakelens.scratch import materialise
from wakelens.session import ship_package, get_shuffle_partitions

ROWS_PER_BLOCK = 100_000

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
GroupsFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def map_batches(
    rows: DataFrame, function: BatchFunction, schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` for functions that use this package."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def for_each_batch(rows: DataFrame, action: Callable[[pa.RecordBatch], None]) -> None:
    """Run ``action`` in tasks now. It must do no harm when a task is repeated."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            action(batch)
            yield batch[:0]

    write_to_noop_sink(map_batches(rows, apply, rows.schema))


def write_to_noop_sink(rows: DataFrame) -> None:
    """Compute all rows and keep none."""
    rows.write.format("noop").mode("append").save()


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: GroupsFunction,
    schema: StructType | str,
) -> DataFrame:
    """Call ``function(batch, starts)`` on batches of whole, ordered groups; ``starts`` holds each one's first row.

    Unlike ``applyInArrow`` this hands over many groups per call, so small groups cost no Python overhead each.
    A group is held in memory: the caller must choose keys that bound its size, as ``with_blocks`` does.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, keys):
            yield function(batch, _group_starts(batch, keys))

    ordered = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    ).sortWithinPartitions(*keys, *order)
    return map_batches(ordered, apply, schema)


def with_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    period: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Replace column ``period`` by a ``block`` number that cuts each group into pieces of consecutive periods.

    A block exceeds ``rows_per_block`` by less than one period's rows. Ordinary groups are all block 0.
    """
    rows = materialise(rows)
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_blocks = (
        rows.groupBy(*keys, period)
        .count()
        .select(
            *keys,
            period,
            F.floor(F.sum("count").over(earlier) / rows_per_block).alias("block"),
        )
        .filter("block > 0")
    )
    return (
        null_safe_join(rows, broadcast_if_small(later_blocks), [*keys, period], "left")
        .fillna({"block": 0})
        .drop(period)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Join small batches into ones of about ``n_rows``."""
    held, held_rows = [], 0
    for batch in batches:
        held.append(batch)
        held_rows += batch.num_rows
        if held_rows >= n_rows:
            yield pa.concat_batches(held)
            held, held_rows = [], 0
    if held_rows:
        yield pa.concat_batches(held)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_start = _group_starts(batch, keys)[-1]
        if last_start or (
            held and not held[-1].select(keys)[-1:].equals(batch.select(keys)[:1])
        ):
            yield pa.concat_batches([*held, batch[:last_start]])
            held = []
        held.append(batch[last_start:])
    if held:
        yield pa.concat_batches(held)


def _group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    starts = np.zeros(batch.num_rows, dtype=bool)
    starts[0] = True
    for key in keys:
        codes = pc.dictionary_encode(
            batch.column(key), null_encoding="encode"
        ).indices.to_numpy()
        starts[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(starts)
