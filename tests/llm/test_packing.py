import math
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose
from wakelens.llm import queries, tokens
from wakelens.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from wakelens.llm.tokens import Encoder, tokenise_documents, tokenizer_path

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*" \t\n\x0b\x1c\x85\xa0́'sS^.7éΣİ😀", "<|endoftext|>", "the"])
).map("".join)


def reference_pieces(rows: list[tuple], max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.TOKENIZER)))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            dtype="<u4",
        )
        for start in range(0, len(ids), max_tokens):
            chunks.append(
                (
                    doc_id,
                    start // max_tokens,
                    start,
                    len(ids[start:][:max_tokens]),
                    ids[start:][:max_tokens].tobytes(),
                )
            )
    return chunks


def count_gapless_sequences(packed_df, capacity: int) -> int:
    rows = (
        packed_df.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values("offset")
    )
    end_offsets = rows.groupby("sequence_id").length.cumsum()
    assert (
        rows.offset == end_offsets - rows.length
    ).all() and end_offsets.max() <= capacity
    return rows.sequence_id.nunique()


@pytest.fixture(
    scope="module", params=[("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def encoders(request):
    name, word_by_word = request.param
    encoder = Encoder(
        tokenizer_json := tokenizer_path(name).read_text(encoding="utf-8")
    )
    assert encoder.word_by_word == word_by_word
    return encoder, Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=5))
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    for seed in range(8):
        assert_same_ids(*encoders, [generate_prose(seed % 5, 600)])


@given(st.lists(st.integers(1, 40), max_size=80))
def test_every_item_is_packed_once_and_no_bin_overflows(lengths):
    bins = list(best_two_fit(lengths, 40))
    assert sorted(chain(*bins)) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= 40 for items in bins)


def test_best_two_fit_uses_fewer_bins_than_greedy_packing():
    # Greedy largest-first packing needs three bins: 5+4, 4+3+2 and 2.
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        sorted(lengths[item] for item in items) for items in best_two_fit(lengths, 10)
    ] == [[2, 3, 5], [2, 4, 4]]


def test_query_matches_reference_tokens_and_packs_near_optimally(spark, corpus_dir):
    rows = (
        queries.read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*chunk, zlib.crc32(ids)) for *chunk, ids in reference_pieces(rows, 4096)
    ]
    packed_df = queries.packed_sequences(spark, corpus_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_gapless_sequences(packed_df, 4096)
        <= math.ceil(sum(chunk[3] for chunk in expected) / 4096) + 1
    )


def test_edge_case_documents_round_trip_through_packing(odd_docs, small_batches):
    chunks_df = tokenise_documents(
        odd_docs, tokenizer_path(queries.TOKENIZER), end_id=1, max_tokens=500
    )
    sequences = assemble_sequences(
        pack_pieces(chunks_df, capacity=500, shard_pieces=300)
    ).collect()
    actual = [
        (doc_id, ids.tobytes())
        for row in sequences
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    ]
    assert Counter(actual) == Counter(
        (doc_id, ids) for doc_id, *_, ids in reference_pieces(EDGE_CASE_TEXTS, 500)
    )


def test_distributes_identical_chunks_across_shards(spark):
    chunks_df = spark.range(3000).selectExpr(
        "7 AS doc_id", "25 AS length", "'theirs' AS shard", "'theirs' AS offset"
    )
    packed_df = pack_pieces(chunks_df, capacity=100, shard_pieces=300)
    assert packed_df.columns == ["doc_id", "length", "shard", "sequence_id", "offset"]
    assert 750 < count_gapless_sequences(packed_df, 100) <= 760
