"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor 2003).

Candidates and queries are partitioned into blocks of bounded size. Each task sorts one candidate block along every
dimension and runs one query block against those sorted lists. The per-block results are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakelens.session import ship_package, get_shuffle_partitions

BLOCK_ROWS = 16_384

_QUERIES_PER_SCAN = 128
_INITIAL_DEPTH = 4
_INT64_LIMITS = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantise(embeddings: DataFrame, scale: float = 256.0) -> DataFrame:
    """Quantise (``vec_id``, ``embedding``) rows to integer (``vec_id``, ``vector``) rows using ``floor(scale * x)``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    finite_df = embeddings.filter(F.forall(values, lambda x: F.abs(x) < math.inf))
    return finite_df.select(
        "vec_id", F.transform(values, lambda x: F.floor(x * scale)).alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, breaking ties by smallest id.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Returns ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``. With ``exclude_self``, a query never matches a candidate with the same id.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores saturate at the
    int64 limits. Duplicate ids are returned once, with their highest score. If there are fewer than ``k``
    candidates, all are returned. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_blocks = {
        "query_block": max(1, math.ceil(queries.count() / block_rows)),
        "candidate_block": max(1, math.ceil(candidates.count() / block_rows)),
    }

    def group_by_block_pair(df: DataFrame, key: str, other_key: str):
        bucketed = df.distinct().withColumn(
            key, F.pmod(F.xxhash64("vec_id", "vector"), n_blocks[key]).cast("int")
        )
        replicated = bucketed.withColumn(
            other_key, F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_key] - 1)))
        )
        return replicated.repartition(get_shuffle_partitions(spark), *n_blocks).groupBy(
            *n_blocks
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            _search_block(left, right, k, exclude_self)
            if len(left) and len(right)
            else _HITS_SCHEMA.empty_table()
        )

    ship_package(spark)
    hits = (
        group_by_block_pair(queries, "query_block", "candidate_block")
        .cogroup(group_by_block_pair(candidates, "candidate_block", "query_block"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    max_scores = (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """Index over a block of vectors, with one list per dimension sorted by descending component value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(-vectors, axis=0)

    def best(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices (lowest index on ties), their scores and the final scan depth.

        The lists are scanned in lockstep: from the top where a query's component is non-negative, otherwise from the
        bottom. Each newly seen row is fully scored against all active queries at once. The components at the current
        depth give an upper bound on the score of any unseen row, and a query terminates once that bound falls below
        its ``k``-th score.
        """
        n_rows = len(self.vectors)
        columns = np.arange(self.vectors.shape[1])
        k = min(k, n_rows)
        rows = np.full((len(queries), k), n_rows)
        scores = np.full((len(queries), k), -math.inf, dtype=self.vectors.dtype)
        depths = np.zeros(len(queries), dtype=np.int64)
        unseen = np.ones(n_rows, dtype=bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and unseen.any():
            batch = queries[active]
            next_depth = min(n_rows, max(_INITIAL_DEPTH, k, 2 * depth))
            scanned = np.zeros(n_rows, dtype=bool)
            scanned[self.order[depth:next_depth, (batch >= 0).any(axis=0)]] = True
            scanned[self.order[::-1][depth:next_depth, (batch < 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(scanned & unseen)
            unseen[new_rows], depths[active], depth = False, next_depth, next_depth
            new_scores = _clip_to_int64(batch @ self.vectors[new_rows].T)
            rows[active], scores[active] = _merge_top_k(
                rows[active], scores[active], new_rows, new_scores
            )

            high = self.vectors[self.order[depth - 1], columns]
            low = self.vectors[self.order[-depth], columns]
            upper_bound = _clip_to_int64(
                np.where(batch >= 0, batch * high, batch * low).sum(axis=1)
            )
            active = active[upper_bound >= scores[active, -1]]
        return rows, scores, depths


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    query_vectors, vectors = np.split(
        _to_exact_matrix([*queries["vector"].chunks, *candidates["vector"].chunks]),
        [len(queries)],
    )
    index = SortedLists(vectors)
    # Over-fetch, because self-matches and duplicate ids may take up top-k positions.
    fetch_k = (
        k
        + exclude_self
        + int(np.sort(np.unique_counts(vec_ids).counts - 1)[-k - 1 :].sum())
    )
    results = []
    for start in range(0, len(queries), _QUERIES_PER_SCAN):
        rows, scores, _ = index.best(
            query_vectors[start : start + _QUERIES_PER_SCAN], fetch_k
        )
        hit_query_ids = np.repeat(
            query_ids[start : start + _QUERIES_PER_SCAN], rows.shape[1]
        )
        results.append(
            pa.table(
                [hit_query_ids, vec_ids[rows.ravel()], scores.ravel().astype(np.int64)],
                schema=_HITS_SCHEMA,
            )
        )
    hits = pa.concat_tables(results)
    return (
        hits.filter(pc.not_equal(hits["query_id"], hits["vec_id"]))
        if exclude_self
        else hits
    )


def _to_exact_matrix(chunks: list[pa.ListArray]) -> np.ndarray:
    """Stack vectors into a zero-padded matrix: float64 if all inner products stay exact, otherwise Python ints."""
    lengths = np.concatenate([chunk.value_lengths() for chunk in chunks])
    matrix = np.zeros((len(lengths), max(1, lengths.max())), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.concatenate(
        [chunk.flatten() for chunk in chunks]
    )
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    return matrix.astype(np.float64 if max_abs**2 * matrix.shape[1] < 2**53 else object)


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
        if scores.dtype == object
        else scores
    )


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored rows into each query's running top k, sorting only the rows that can qualify."""
    n_queries, k = rows.shape
    thresholds = scores[:, -1]
    if len(new_rows) > k and (thresholds == -math.inf).any():
        thresholds = np.maximum(thresholds, np.partition(new_scores, -k, axis=1)[:, -k])
    query_pos, row_pos = np.nonzero(new_scores >= thresholds[:, None])
    query_indices = np.concatenate([np.repeat(np.arange(n_queries), k), query_pos])
    rows = np.append(rows, new_rows[row_pos])
    scores = np.append(scores, new_scores[query_pos, row_pos])
    order = np.lexsort((rows, -scores, query_indices))
    top_indices = order[
        np.searchsorted(query_indices[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return rows[top_indices], scores[top_indices]
