"""Near-duplicate detection using SimHash fingerprints and covering LSH (Pagh 2016), which has no false negatives."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wakelens.functions.columns import ascending_nulls_last
from wakelens.kernels.graphs import label_connected_components
from wakelens.llm.texts import filter_kept_documents, apply_text_udf, text_hash
from wakelens.operators.batches import map_sorted_groups
from wakelens.operators.components import with_components
from wakelens.operators.joins import broadcast_if_small
from wakelens.scratch import materialise

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
BUCKET_LIMIT = 512

_SEED = 42
_HASHES_PER_VOTE = 2**16 - 1
# Matches about 1 MB of text, extended to the end of the current word.
_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) into connected components of near-duplicates.

    Two documents are connected if the Hamming distance between their fingerprints is at most ``radius``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed 64-bit integer), ``component_id`` (the
    group's smallest id), ``kept`` (true for that representative document) and ``text_hash``. Null texts and texts
    without words have fingerprint zero and are matched normally. Long texts are not truncated. Null ids sort last
    when choosing the representative, and duplicate rows get identical results. Other columns are ignored, and empty
    input gives empty output.

    ``bucket_limit`` caps the number of fingerprints compared within one bucket. It does not affect the result.
    """
    fingerprint = apply_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "bigint"
    )
    hashed_df = materialise(
        docs.select(
            F.col("doc_id").cast("bigint"),
            text_hash().alias("text_hash"),
            fingerprint.alias("fingerprint"),
        )
    )
    doc_key = F.struct(ascending_nulls_last("doc_id").alias("id"), "text_hash")
    distinct_df = materialise(
        hashed_df.groupBy("fingerprint").agg(
            F.min(doc_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    edges = find_near_duplicate_edges(
        distinct_df.select("fingerprint"), radius, bucket_limit
    )
    representative = F.coalesce("keeper", doc_key)
    return hashed_df.join(
        broadcast_if_small(_select_representatives(distinct_df, edges)),
        "fingerprint",
        "left",
    ).select(
        "doc_id",
        "fingerprint",
        representative["id"]["value"].alias("component_id"),
        (representative == doc_key).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one row per group found by ``find_near_duplicates``, with all columns unchanged."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, radius)
    )


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash: the bits that are set in more than half of its shingles' XXH64 hashes."""
    bit_counts = np.zeros((len(texts), BITS), dtype=np.int64)
    shingle_counts = np.zeros((len(texts), 1), dtype=np.int64)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        hashes = map(
            xxh64_intdigest,
            chain.from_iterable(_shingles(text, shingle_words)),
            repeat(_SEED),
        )
        while len(batch := np.fromiter(islice(hashes, _HASHES_PER_VOTE), "<u8")):
            bit_counts[row] += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.uint16)
            )
            shingle_counts[row] += len(batch)
    return pa.array(np.packbits(2 * bit_counts > shingle_counts).view("<i8"))


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks that extend ``base_mask`` so that any ``radius`` free bits are all excluded by at least one mask.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``, and mask ``v`` includes the bits
    whose vector has an odd dot product with ``v``. For any ``radius`` vectors, some non-zero ``v`` is orthogonal to
    all of them. Masks are signed 64-bit integers to match Spark's bigint.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if not base_mask >> bit & 1
    ]
    return [
        base_mask
        + sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]


def find_near_duplicate_edges(
    distinct_df: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges between distinct fingerprints that form the same components as all pairs within ``radius``.

    Buckets larger than ``bucket_limit`` are split using covering masks over their remaining free bits. Each level
    more than halves the free bits, so a few levels bring any bucket within the limit without missing any pairs.
    """
    if radius < 0 or bucket_limit < 2**radius:
        raise ValueError(
            "radius must not be negative, and bucket_limit must be at least 2 ** radius"
        )
    pending_df = distinct_df.withColumn("mask", F.lit(0).cast("bigint"))
    masks = [0]
    bounded_dfs = []
    while masks:
        buckets = _assign_buckets(pending_df, masks, radius)
        sizes = buckets.groupBy("mask", "bucket").count()
        oversized = broadcast_if_small(
            sizes.filter(F.col("count") > bucket_limit).drop("count")
        )
        bounded_dfs.append(buckets.join(oversized, ["mask", "bucket"], "left_anti"))
        if masks := oversized.agg(F.collect_set("mask")).first()[0]:
            pending_df = materialise(
                buckets.join(oversized, ["mask", "bucket"], "left_semi")
            )
    find_edges = partial(_link_within_buckets, radius=radius)
    buckets = reduce(DataFrame.unionByName, bounded_dfs)
    return map_sorted_groups(
        buckets, ["mask", "bucket"], [], find_edges, "child bigint, parent bigint"
    )


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles per chunk of text. A text with fewer than ``size`` words forms a single shingle."""
    words, has_full_shingle = [], False
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = words[max(0, len(words) - size + 1) :] + chunk[0].lower().split()
        has_full_shingle |= len(words) >= size
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _assign_buckets(df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each fingerprint to one LSH bucket per covering mask that extends its current ``mask``."""
    mask_map = F.create_map(
        *(
            F.lit(np.int64(item))
            for mask in masks
            for item in (mask, covering_masks(radius, mask))
        )
    )
    exploded = df.select(
        "fingerprint", F.explode(mask_map[F.col("mask")]).alias("mask")
    )
    return exploded.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _link_within_buckets(
    batch: pa.RecordBatch, starts: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket and return a spanning forest, with at most one parent edge per member."""
    values = batch["fingerprint"].to_numpy()
    ends = np.append(starts[1:], len(values))
    n_following = np.repeat(ends, ends - starts) - np.arange(len(values)) - 1
    rows = np.arange(len(values))
    pairs = [np.empty((2, 0), dtype=np.int64)]
    for offset in range(1, n_following.max() + 1):
        rows = rows[n_following[rows] >= offset]
        matches = rows[
            np.bitwise_count((values[rows] ^ values[rows + offset]).view(np.uint64))
            <= radius
        ]
        pairs.append(np.stack([matches, matches + offset]))
    roots = values[label_connected_components(len(values), *np.hstack(pairs))]
    return pa.record_batch(
        {"child": values[values != roots], "parent": roots[values != roots]}
    )


def _select_representatives(distinct_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each fingerprint in a multi-row group to the group's representative, the document with the smallest key."""
    members = materialise(with_components(distinct_df, "fingerprint", edges, "group"))
    groups = members.groupBy("group").agg(
        F.min("first").alias("keeper"), F.sum("n_rows").alias("n_rows")
    )
    duplicate_groups = broadcast_if_small(groups.filter("n_rows > 1").drop("n_rows"))
    return members.join(duplicate_groups, "group").select("fingerprint", "keeper")
