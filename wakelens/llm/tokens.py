"""Tokenise documents and split the token ids into chunks that fit a model's context window."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wakelens.llm.texts import Words, apply_text_udf

CONTEXT_TOKENS = 4096
ID_BYTES = 4

_REMEMBERED_BYTES = 64 * 2**20
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "^"
_IDS_TYPE = pa.list_(pa.uint32())
_PIECES_TYPE = "array<struct<piece int, start bigint, length bigint, ids binary>>"
_SPACING_PROBE = " It's  3.5 km,\tisn't it ?\n\nYes \r\n\x0b\x0c- the the déjà vu. "


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def tokenise_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    max_tokens: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and split the result into chunks of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Null or empty text yields only ``end_id``. Every row is treated as a document,
    even if its id is null or duplicated. Other columns are ignored; empty input gives an empty result.
    The tokenizer definition is serialised with the UDF, so executors do not need a copy of the file.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        return _cut(*_get_encoder(tokenizer_json).encode(texts), end_id, max_tokens)

    chunks = docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, encode_and_chunk, _PIECES_TYPE).alias(
            "pieces"
        ),
    )
    return chunks.select("doc_id", F.inline_outer("pieces"))


class Encoder:
    """A tokenizer wrapper for Arrow string arrays.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each distinct word
    is then encoded once and cached, which is many times faster and gives the same ids.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids = self._encode_each([_SPACING_PROBE])
        word_ids = self._encode_each(_SPACING_PROBE.split())
        self.word_by_word = text_ids.flatten().equals(word_ids.flatten())
        separator_ids = self._encode_each([_WORD_SEPARATOR])[0].as_py()
        self._divider_id = separator_ids[0] if len(separator_ids) == 1 else -1
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _IDS_TYPE)}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        if not self.word_by_word:
            id_lists = self._encode_each(texts.to_pylist())
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        words = Words.of(texts.cast(pa.string()))
        id_lists = self._look_up(words.vocabulary).take(words.codes)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[words.bounds]

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indices = (
            pc.index_in(self._known["word"], vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        new_entries = pa.record_batch(
            {"word": new_words, "ids": self._encode_words(new_words.to_pylist())}
        )
        cache = pa.concat_batches([self._known, new_entries])
        # Frequent words tend to be cached first, so keep the older half on eviction.
        self._known = (
            cache
            if cache.nbytes <= _REMEMBERED_BYTES
            else cache[: len(self._known) // 2]
        )
        return cache["ids"].take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        return pa.concat_arrays(
            [pa.array([], _IDS_TYPE), *map(self._encode_together, batches)]
        )

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode words as a single separator-delimited string, which halves the tokenizer's time per word."""
        ids = (
            self._encode_each([f" {_WORD_SEPARATOR} ".join(words)]).flatten().to_numpy()
        )
        sep_indices = np.flatnonzero(ids == self._divider_id)
        if len(sep_indices) != len(words) - 1:
            return self._encode_each(words)
        offsets = np.concatenate(
            [
                [0],
                sep_indices - np.arange(len(sep_indices)),
                [len(ids) - len(sep_indices)],
            ]
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, sep_indices))

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> Encoder:
    """Return the worker process's cached encoder, single-threaded by default since each Spark task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)


def _cut(
    ids: np.ndarray, bounds: np.ndarray, end_id: int, max_tokens: int
) -> pa.ListArray:
    ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
    n_tokens = np.diff(bounds).astype(np.int64) + 1
    n_chunks = -(-n_tokens // max_tokens)
    doc_offsets = np.append(0, np.cumsum(n_chunks))
    chunk = np.arange(doc_offsets[-1]) - np.repeat(doc_offsets[:-1], n_chunks)
    length = np.minimum(np.repeat(n_tokens, n_chunks) - chunk * max_tokens, max_tokens)
    offsets = pa.py_buffer(ID_BYTES * np.append(0, np.cumsum(length)))
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(chunk), [None, offsets, pa.py_buffer(ids)]
    ).cast(pa.binary())
    fields = {
        "piece": chunk.astype(np.int32),
        "start": chunk * max_tokens,
        "length": length,
        "ids": packed,
    }
    return pa.ListArray.from_arrays(
        doc_offsets, pa.record_batch(fields).to_struct_array()
    )
