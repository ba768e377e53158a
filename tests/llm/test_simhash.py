import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.building import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from wakelens.llm import queries
from wakelens.llm.simhash import (
    find_near_duplicate_edges,
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    fingerprints,
)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(len(words) - shingle_size + 1)
    ] or [words][: len(words)]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        dtype=np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def reference_groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_radius(hashes, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_result(rows: list[tuple]) -> list[tuple]:
    doc_hashes = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_hashes = {simhash for _, simhash in doc_hashes}
    components = reference_groups(
        distinct_hashes, find_pairs_within_radius(distinct_hashes, 2)
    )
    min_doc_ids = {}
    for doc_id, simhash in sorted(row for row in doc_hashes if row[0] is not None):
        min_doc_ids.setdefault(components[simhash], doc_id)
    return [
        (doc_id, f"{simhash:016x}", min_doc_ids.get(components[simhash]))
        for doc_id, simhash in doc_hashes
    ]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_implementation(size):
    texts = [text or "" for _, text in EDGE_CASE_TEXTS] + [
        "a b c d",
        "a" + " " * 2_100_000 + "b",
    ]
    actual = fingerprints(pa.array(texts), size).to_pylist()
    assert [simhash % 2**64 for simhash in actual] == [
        reference_fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_at_least_one_mask_excludes_all_differing_bits_at_both_levels(radius):
    for fixed_mask in (0, covering_masks(radius)[0]):
        masks = covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


def test_splitting_oversized_buckets_preserves_connected_components(
    spark, small_batches
):
    rng = Random(1)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    bits = [1 << bit for bit in range(0, 63, 3)] + [-(2**63)]
    hashes = {
        centre ^ sum(rng.sample(bits, rng.randint(1, 5)))
        for centre in centres
        for _ in range(120)
    }
    edges = find_near_duplicate_edges(
        create_dataframe(spark, "fingerprint bigint", zip(hashes)),
        radius=2,
        bucket_limit=4,
    ).collect()
    expected = reference_groups(hashes, find_pairs_within_radius(hashes, 2))
    assert reference_groups(hashes, edges) == expected and 3 < len(
        set(expected.values())
    ) < len(hashes)


def test_query_matches_brute_force(spark, corpus_dir):
    rows = (
        queries.read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.near_copy_groups(spark, corpus_dir), reference_result(rows)
    )


def test_handles_edge_cases_and_transitive_near_duplicates(spark, many_partitions):
    words = generate_prose(1, 3000).split()
    rows = EDGE_CASE_TEXTS + [(100 + n, " ".join(words[3 * n :])) for n in range(60)]
    actual = find_near_duplicates(create_documents_df(spark, rows))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    assert_same_rows(
        actual.select("doc_id", fingerprint_hex, "component_id"), reference_result(rows)
    )


def test_drops_near_duplicates_and_preserves_columns(spark):
    expected_rows = [(1, generate_prose(1)), (None, generate_prose(2)), (3, None)]
    docs = create_documents_df(
        spark,
        [
            *expected_rows,
            (1, generate_prose(1)),
            (2, generate_prose(1).upper()),
            (None, generate_prose(1)),
            (4, " "),
        ],
    )
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        create_documents_df(spark, expected_rows).collect()
    )
