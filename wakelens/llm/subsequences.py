"""The gap-weighted subsequence kernel on short strings (Lodhi et al. 2002), and its Nyström approximation.

Each string is padded with boundary markers and represented as a vector of its length-3 subsequences. A subsequence
is weighted by ``DECAY`` to the power of the number of skipped characters, so an inserted character weakens a match
but does not break it. The kernel is the cosine similarity of two such vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DECAY = 0.6

# Symbol 0 is the boundary marker, followed by 0-9 and a-z. Other characters are hashed into the remaining symbols
# by code point, which avoids collisions within any one alphabet.
_SYMBOLS = 128
_FIRST_SHARED_SYMBOL = 37
_TRIPLES_PER_STEP = 2**19


@dataclass(frozen=True)
class KernelSum:
    """A weighted sum of landmark kernels, expanded into one weight per subsequence.

    In this form, the cost of scoring a string is independent of the number of landmarks.
    """

    triples: np.ndarray
    weights: np.ndarray

    def __call__(self, strings: pa.Array) -> np.ndarray:
        weight_table = np.zeros(_SYMBOLS**3, dtype=np.float32)
        sums = np.zeros(len(strings))
        weight_table[self.triples] = self.weights
        for rows, triples, decays, norms in _expand_subsequences(strings):
            sums[rows] = (
                np.einsum("t,tn->n", decays, weight_table[triples], dtype=np.float64)
                / norms
            )
        return sums


class Nystroem:
    """A feature map whose inner products approximate the kernel, built from a small set of landmark strings."""

    def __init__(self, landmarks: pa.Array):
        batches = list(_expand_subsequences(landmarks))
        self._triples = np.unique(
            np.concatenate([triples.ravel() for _, triples, _, _ in batches])
        )
        self._row_of = np.full(_SYMBOLS**3, -1, dtype=np.int32)
        self._row_of[self._triples] = np.arange(len(self._triples))
        self._vectors = np.zeros((len(self._triples), len(landmarks)), dtype=np.float32)
        for rows, triples, decays, norms in batches:
            np.add.at(
                self._vectors, (self._row_of[triples], rows), decays[:, None] / norms
            )
        eigvals, eigvecs = np.linalg.eigh(self.kernel(landmarks).astype(np.float64))
        self._whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)

    def kernel(self, strings: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``strings`` and the landmarks."""
        result = np.zeros((len(strings), self._vectors.shape[1]), dtype=np.float32)
        for rows, triples, decays, norms in _expand_subsequences(strings):
            decays = decays.astype(np.float32)
            for row, indices, norm in zip(rows, self._row_of[triples.T], norms):
                matched = indices >= 0
                result[row] = decays[matched] @ self._vectors[indices[matched]] / norm
        return result

    def features(self, strings: pa.Array) -> np.ndarray:
        return self.kernel(strings) @ self._whitening

    def linear_function(self, weights: np.ndarray) -> KernelSum:
        """Return a callable that computes ``features(strings) @ weights``."""
        return KernelSum(
            self._triples,
            self._vectors @ (self._whitening @ weights).astype(np.float32),
        )


def encode_ngrams(strings: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer code and source row of each n-gram of ``size`` symbols (at most 9) in the padded strings."""
    symbols, offsets = _encode_symbols(strings)
    padded = np.insert(symbols, np.repeat(offsets, 2)[1:-1], 0).astype(np.int64)
    rows = np.repeat(np.arange(len(strings), dtype=np.int32), np.diff(offsets) + 2)
    starts = np.flatnonzero(rows[size - 1 :] == rows[: 1 - size])
    return sum(padded[starts + i] * _SYMBOLS**i for i in range(size)), rows[starts]


def _encode_symbols(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), "")[
        0
    ].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), dtype="<i4")
    symbols = np.select(
        [
            (code_points >= ord("0")) & (code_points <= ord("9")),
            (code_points >= ord("a")) & (code_points <= ord("z")),
        ],
        [code_points - ord("0") + 1, code_points - ord("a") + 11],
        _FIRST_SHARED_SYMBOL + code_points % (_SYMBOLS - _FIRST_SHARED_SYMBOL),
    )
    return symbols, np.append(0, np.cumsum(pc.utf8_length(strings).to_numpy()))


def _expand_subsequences(
    strings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, subsequences (one column per string), decays and norms for batches of equal-length strings."""
    symbols, offsets = _encode_symbols(strings)
    lengths = np.diff(offsets)
    for length in np.unique(lengths[lengths > 0]).tolist():
        first, middle, last = _triple_indices(length + 2)
        bucket_rows = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            bucket_rows, -(-len(bucket_rows) * len(first) // _TRIPLES_PER_STEP)
        ):
            padded = np.pad(
                symbols[offsets[rows] + np.arange(length)[:, None]], ((1, 1), (0, 0))
            )
            triples = (
                (padded * _SYMBOLS**2)[first]
                + (padded * _SYMBOLS)[middle]
                + padded[last]
            )
            yield rows, triples, DECAY ** (last - first - 2), _kernel_norms(padded.T)


@cache
def _triple_indices(length: int) -> np.ndarray:
    return np.array(list(combinations(range(length), 3))).T


def _kernel_norms(padded: np.ndarray) -> np.ndarray:
    """Return ``sqrt(k(x, x))`` per row, summing prefix matches times suffix matches over equal middle symbols."""
    distance = np.subtract.outer(np.arange(padded.shape[1]), np.arange(padded.shape[1]))
    decays = np.where(distance > 0, DECAY ** (distance - 1.0), 0.0)
    matches = np.ascontiguousarray(
        padded[:, :, None] == padded[:, None, :], dtype=np.float64
    )
    return np.sqrt(
        np.einsum(
            "nij,nij,nij->n",
            matches,
            decays @ matches @ decays.T,
            decays.T @ matches @ decays,
        )
    )
