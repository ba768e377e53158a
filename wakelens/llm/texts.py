"""Shared helpers for text operators: batched Arrow UDFs, word splitting and filtering by deduplication results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelens.functions.columns import ColumnOrName, column
from wakelens.operators.joins import broadcast_if_small
from wakelens.session import ship_package

SLICE_BYTES = 8 * 2**20


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(column(text).cast("string"), F.lit(""))


def text_hash() -> Column:
    """Hash ``text``. Combined with ``doc_id``, this identifies a document even if its id is duplicated or null."""
    return F.xxhash64(text_or_empty())


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: ColumnOrName = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF to arrays of complete texts, about ``SLICE_BYTES`` per call.

    Nulls are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    ship_package(spark)
    return F.arrow_udf(apply, result_type)(F.make_valid_utf8(text_or_empty(text)))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Slice a batch at text boundaries so memory use scales with ``SLICE_BYTES`` rather than batch size."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed only once.

    Words are delimited by ASCII whitespace. The words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        blanks = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, blanks),
            offsets - np.searchsorted(blanks, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each entry of ``codes``."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def reduce(
        self, ufunc: np.ufunc, values: np.ndarray, default: float = 0.0
    ) -> np.ndarray:
        """Aggregate ``values`` (one per entry of ``codes``) by text. Texts with no words get ``default``."""
        result = np.full(len(self.counts), default)
        has_words = self.counts > 0
        result[has_words] = ufunc.reduceat(
            values, self.bounds[:-1][has_words], dtype=np.float64
        )
        return result


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` retained by deduplication, with all columns. Duplicate rows are returned once.

    ``dedup_results`` has ``doc_id``, ``text_hash`` and ``kept`` for every row. Only dropped or duplicated keys are
    joined, which avoids shuffling the texts as long as those keys are few enough to broadcast.
    """
    flagged_keys = broadcast_if_small(
        dedup_results.groupBy("doc_id", "text_hash")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
        .select(F.col("doc_id").alias("judged_id"), "text_hash", "kept")
    )
    keyed = docs.select(
        F.struct("*").alias("row"), "doc_id", text_hash().alias("own_hash")
    )
    join_cond = F.col("doc_id").eqNullSafe(F.col("judged_id")) & (
        F.col("own_hash") == F.col("text_hash")
    )
    result = keyed.join(flagged_keys, join_cond, "left_anti")
    dup_keys = flagged_keys.filter("kept")
    if not dup_keys.isEmpty():
        result = result.unionByName(
            keyed.join(dup_keys, join_cond, "left_semi").dropDuplicates(
                ["doc_id", "own_hash"]
            )
        )
    return result.select("row.*")
