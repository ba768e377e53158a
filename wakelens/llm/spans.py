"""Candidate span extraction for toxicity detection: plain words and words obfuscated by inserting separators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakelens.llm.texts import Words

_MAX_SPAN_CHARS = 20
_SPELLED_OUT_LETTERS = 3
_OUTER_PUNCTUATION = "!\"#$%&'()*,.:;?[]"


def extract_tokens(texts: pa.Array, split_words: Sequence[str] = ()) -> Words:
    """Tokenise texts, adding a token for each run like "d o l t" and each ``split_words`` match like "do lt"."""
    words = Words.of(texts.cast(pa.string()))
    positions, extra_tokens = zip(
        _find_spelled_out_words(words), _find_word_pairs(words, split_words)
    )
    positions = np.concatenate(positions)
    return Words(
        pa.concat_arrays([words.vocabulary, *extra_tokens]),
        np.insert(
            words.codes, positions, len(words.vocabulary) + np.arange(len(positions))
        ),
        words.bounds + np.searchsorted(np.sort(positions), words.bounds),
    )


def extract_spans(tokens: pa.Array) -> Words:
    """Return the lowercased spans of each token. Most tokens yield one span, ignoring surrounding punctuation."""
    normalised = _bare(tokens)
    needs_split = pc.or_(
        pc.invert(pc.utf8_is_alnum(normalised)),
        pc.greater(pc.utf8_length(normalised), _MAX_SPAN_CHARS),
    )
    separated = pc.replace_substring_regex(
        normalised.filter(needs_split), r"[^\pL\pM\pN]+", " "
    )
    windows = pa.array(
        [" ".join(_span_windows(parts.split())) for parts in separated.to_pylist()],
        pa.string(),
    )
    return Words.of(pc.replace_with_mask(normalised, needs_split, windows))


def distinct_spans(texts: pa.Array) -> pa.Array:
    """Return each text's distinct spans as a sorted, space-separated string."""
    tokens = extract_tokens(texts)
    spans = extract_spans(tokens.vocabulary)
    order = pc.sort_indices(spans.vocabulary).to_numpy()
    ranks_per_token = pa.ListArray.from_arrays(
        spans.bounds, np.argsort(order)[spans.codes]
    ).take(tokens.codes)
    rows = np.repeat(
        tokens.owners.astype(np.int64), ranks_per_token.value_lengths().to_numpy()
    )
    rows, ranks = np.divmod(
        np.unique_counts(rows << 32 | ranks_per_token.flatten().to_numpy()).values,
        1 << 32,
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, spans.vocabulary.take(order[ranks])), " "
    )


def _bare(tokens: pa.Array) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(tokens), _OUTER_PUNCTUATION)


def _find_spelled_out_words(words: Words) -> tuple[np.ndarray, pa.Array]:
    is_single_char = (
        pc.utf8_length(pc.ascii_trim(words.vocabulary, _OUTER_PUNCTUATION)).to_numpy()
        <= 1
    )
    positions = np.flatnonzero(is_single_char[words.codes])
    starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1) | np.isin(positions, words.bounds)
    )
    runs = pa.ListArray.from_arrays(
        np.append(starts, len(positions)), words.vocabulary.take(words.codes[positions])
    )
    meets_min_length = runs.value_lengths().to_numpy() >= _SPELLED_OUT_LETTERS
    return positions[starts[meets_min_length]], pc.binary_join(
        runs.filter(meets_min_length), ""
    )


def _find_word_pairs(
    words: Words, target_pairs: Sequence[str]
) -> tuple[np.ndarray, pa.Array]:
    prefixes = pa.array([pair.split()[0] for pair in target_pairs], pa.string())
    is_prefix = pc.is_in(pc.utf8_lower(words.vocabulary), prefixes).to_numpy(
        zero_copy_only=False
    )
    positions = np.setdiff1d(np.flatnonzero(is_prefix[words.codes]), words.bounds - 1)
    first, second = (
        _bare(words.vocabulary.take(words.codes[positions + offset]))
        for offset in (0, 1)
    )
    pairs = pc.binary_join_element_wise(first, second, " ")
    is_match = pc.is_in(pairs, pa.array(target_pairs, pa.string()))
    return positions[is_match.to_numpy(zero_copy_only=False)], pairs.filter(is_match)


def _span_windows(parts: list[str]) -> list[str]:
    """Return a token's parts and their concatenation, splitting any over the length limit into overlapping windows."""
    stride = _MAX_SPAN_CHARS // 2
    candidates = dict.fromkeys([*parts, "".join(parts)])
    return [
        span[i : i + _MAX_SPAN_CHARS]
        for span in candidates
        for i in range(0, max(1, len(span) - stride), stride)
    ]
