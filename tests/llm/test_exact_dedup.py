import hashlib
import zlib
from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    run_reference_sql,
)
from wakelens.llm import queries, statements
from wakelens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)

# These texts share a prefix and a CRC-32, so only a full comparison distinguishes them.
HASH_COLLISION_TEXTS = [
    "the same beginning, and a long one at that: " + word
    for word in ("plumless", "buckeroo")
]


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(statements.EXACT_DUPLICATE_GROUPS, corpus_dir)
    assert_same_rows(queries.exact_copy_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_merges_duplicate_groups_across_batches_and_partitions(
    spark, small_batches, keep, choose
):
    assert len({zlib.crc32(text.encode()) for text in HASH_COLLISION_TEXTS}) == 1
    rows = (
        EDGE_CASE_TEXTS
        + [(100 + n, HASH_COLLISION_TEXTS[n % 2]) for n in range(60)]
        + [(200 + n, generate_prose(n % 9)) for n in range(30)]
    )
    actual = find_exact_duplicates(create_documents_df(spark, rows), keep).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        expected[
            doc_id, keep_id, len(ids), hashlib.sha256((text or "").encode()).hexdigest()
        ] += 1
    assert (
        Counter(
            (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in actual
        )
        == expected
    )
    retained_counts = Counter(
        (row.doc_id, row.text_sha256) for row in actual if row.kept
    )
    assert retained_counts == Counter(
        {(keep_id, digest) for _, keep_id, _, digest in expected}
    )


def test_deduplicates_normalised_text_and_preserves_columns(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "A  b"),
            (1, "A  b"),
            (2, " a\nB"),
            (None, "c"),
            (None, "d"),
            (3, "D"),
            (4, None),
        ],
    )
    expected = create_documents_df(
        spark, [(1, "A  b"), (None, "c"), (3, "D"), (4, None)]
    )
    assert Counter(
        drop_exact_duplicates(docs, normalise=fold_case_and_space).collect()
    ) == Counter(expected.collect())
