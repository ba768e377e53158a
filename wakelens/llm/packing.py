"""Pack document pieces into training sequences using best-two-fit bin packing (Friesen and Langston 1991)."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelens.llm.tokens import CONTEXT_TOKENS
from wakelens.scratch import materialise
from wakelens.session import ship_package, get_shuffle_partitions

PIECES_PER_SHARD = 30_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CONTEXT_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row of ``pieces`` to a sequence of at most ``capacity`` tokens, aiming for the fewest sequences.

    Adds ``sequence_id`` and ``offset`` (contiguous from 0), overwriting existing columns with these names; all other
    columns pass through. Duplicate rows are packed individually. A ``length`` that is null or outside 1 to
    ``capacity`` raises an error; ``tokenise_documents`` never produces one. Empty input returns an empty result.

    Pieces are hashed evenly into shards of about ``shard_pieces`` rows, regardless of their ids, and only row numbers
    and lengths are sent to the packing UDF. Each shard gets a representative distribution of lengths and leaves one
    sequence partially filled.
    """
    input_df = pieces.drop("sequence_id", "offset")
    indexed_df = materialise(
        input_df.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
        )
    )
    n_shards = max(1, math.ceil(indexed_df.count() / shard_pieces))

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard.sort_by("number"), capacity)

    ship_package(pieces.sparkSession)
    assignments = (
        indexed_df.select(
            "number",
            "row.length",
            F.pmod(F.xxhash64("number"), n_shards).alias("shard"),
        )
        .repartition(get_shuffle_partitions(pieces.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(pack, "number bigint, sequence_id bigint, offset bigint")
    )
    return indexed_df.join(assignments.hint("merge"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build training rows (``sequence_id``, ``ids``, ``doc_ids``, ``offsets``) from packed ``tokenise_documents`` output."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    doc_columns = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias(
        "offsets"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, *doc_columns)
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indexes into ``lengths``.

    Each bin is filled greedily with the largest items that fit. Its smallest item is then replaced with the
    best-fitting pair of unpacked items, if that leaves less unused capacity.
    """
    unpacked = _ItemsByLength(lengths)
    while unpacked.lengths:
        items, remaining_capacity = [], capacity
        while length := unpacked.largest_within(remaining_capacity):
            items.append(unpacked.take(length))
            remaining_capacity -= length
        min_length = lengths[items[-1]]
        if (
            remaining_capacity
            and len(items) > 1
            and sum(pair := unpacked.best_pair_within(remaining_capacity + min_length))
            > min_length
        ):
            unpacked.put(items.pop(), min_length)
            items += [unpacked.take(length) for length in pair]
        yield items


class _ItemsByLength:
    """Unpacked items indexed by length. Search cost depends on the number of distinct lengths, at most the capacity."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def largest_within(self, capacity: int) -> int | None:
        n_fitting = bisect_right(self.lengths, capacity)
        return self.lengths[n_fitting - 1] if n_fitting else None

    def best_pair_within(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the two items with the largest sum up to ``capacity``, or ``()`` if no pair fits."""
        if not self.lengths or 2 * self.lengths[0] > capacity:
            return ()
        lengths = np.array(
            self.lengths[: bisect_right(self.lengths, capacity - self.lengths[0])]
        )
        paired_lengths = lengths[
            np.searchsorted(lengths, capacity - lengths, side="right") - 1
        ]
        pair_sums = lengths + paired_lengths
        for index in np.flatnonzero(lengths == paired_lengths):
            pair_sums[index] *= len(self._items[lengths[index]]) > 1
        best_index = pair_sums.argmax()
        return (
            (int(paired_lengths[best_index]), int(lengths[best_index]))
            if pair_sums[best_index]
            else ()
        )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard, using the ``number`` of each sequence's first piece as its ``sequence_id``."""
    row_ids = shard["number"].to_numpy()
    lengths = shard["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    bins = list(best_two_fit(lengths.tolist(), capacity))
    items = np.concatenate(bins)
    bin_sizes = np.array([len(bin_items) for bin_items in bins])
    bin_starts = np.repeat(np.cumsum(bin_sizes) - bin_sizes, bin_sizes)
    shard_offsets = np.cumsum(lengths[items], dtype=np.int64) - lengths[items]
    return pa.table(
        {
            "number": row_ids[items],
            "sequence_id": row_ids[items[bin_starts]],
            "offset": shard_offsets - shard_offsets[bin_starts],
        }
    )
