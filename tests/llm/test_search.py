import math

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.building import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import run_reference_sql
from wakelens.llm import queries, statements
from wakelens.llm.search import SortedLists, quantise, top_k

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>, score string"


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        queries.find_nearest_vectors(spark, corpus_dir),
        run_reference_sql(statements.NEAREST_VECTORS, corpus_dir),
    )


@given(
    st.integers(1, 300),
    st.integers(1, 6),
    st.integers(1, 9),
    st.integers(1, 50),
    st.integers(0, 10**6),
)
def test_sorted_lists_match_full_scan_including_ties(n_rows, n_dims, k, max_abs, seed):
    vectors, query_vectors = np.split(
        np.random.default_rng(seed).integers(
            -max_abs, max_abs + 1, (n_rows + 3, n_dims)
        ),
        [n_rows],
    )
    indices, scores, _ = SortedLists(vectors.astype(float)).best(
        query_vectors.astype(float), k
    )
    assert np.array_equal(
        indices, np.argsort(-(query_vectors @ vectors.T), axis=1, kind="stable")[:, :k]
    )
    assert np.array_equal(
        scores, np.take_along_axis(query_vectors @ vectors.T, indices, axis=1)
    )


def test_score_bound_terminates_scan_early():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 2)).round()
    assert SortedLists(vectors).best(vectors[:20], 5)[2].max() <= 512


def test_blockwise_top_k_matches_brute_force_on_edge_cases(spark, small_batches):
    valid_rows = list(
        enumerate(np.random.default_rng(1).integers(-2, 3, (90, 4)).tolist())
    )
    valid_rows += [(3, [9, 9, 9, 9])] * 9 + [
        (3, [8, 9, 9, 9]),
        (100, []),
        (101, [1, 1, 1, 1, 7]),
        (102, [2**62, -(2**62)]),
    ]
    rows = [
        (*row, "theirs")
        for row in (*valid_rows, (None, [50]), (103, None), (104, [50, None]))
    ]
    vectors = create_dataframe(spark, VECTOR_SCHEMA, rows)

    expected = []
    for query_id, query in (row for row in valid_rows if row[0] % 2 == 0):
        best_scores = {}
        for vec_id, vector in valid_rows:
            score = min(
                max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
            )
            best_scores[vec_id] = max(score, best_scores.get(vec_id, score))
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in best_scores.items()
            if vec_id != query_id
        )[:3]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked, 1)
        ]
    assert_same_rows(
        top_k(vectors.filter("vec_id % 2 = 0"), vectors, k=3, block_rows=20), expected
    )


def test_top_k_handles_few_or_no_candidates(spark):
    vectors = create_dataframe(spark, VECTOR_SCHEMA, [(1, [2], None), (2, [-3], None)])
    assert_same_rows(top_k(vectors, vectors), [(1, 1, 2, -6), (2, 1, 1, -6)])
    assert top_k(vectors, vectors.limit(0)).isEmpty()


def test_quantise_rounds_down_and_drops_invalid_embeddings(spark):
    rows = [[0.999, -0.001], None, [None], [1.0, math.nan], [math.inf], [-math.inf]]
    embeddings = create_dataframe(
        spark, "vec_id bigint, embedding array<float>", enumerate(rows)
    )
    assert quantise(embeddings).collect() == [(0, [255, -1])]
