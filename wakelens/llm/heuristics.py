"""Heuristic labelling functions for text quality. They are correlated and noisy; ``quality`` learns their weights."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakelens.llm.texts import Words

BAD, GOOD, ABSTAIN = 0, 1, 2


class TextProfile:
    """Word-level features for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts)
        self._bare = pc.ascii_trim(self.words.vocabulary, punctuation)

    @cached_property
    def n_letters(self) -> np.ndarray:
        return pc.utf8_length(self._bare).to_numpy()

    @cached_property
    def n_marks(self) -> np.ndarray:
        """The number of leading and trailing punctuation marks and symbols in each word."""
        return pc.utf8_length(self.words.vocabulary).to_numpy() - self.n_letters

    @cached_property
    def echoes(self) -> np.ndarray:
        """A mask of the tokens that repeat the previous token."""
        return self.previous(self.words.codes, -1) == self.words.codes

    def is_(self, predicate: str) -> np.ndarray:
        """Test each punctuation-trimmed word for a Unicode property, such as ``upper`` or ``alpha``."""
        return pc.call_function(f"utf8_is_{predicate}", [self._bare]).to_numpy(
            zero_copy_only=False
        )

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag per-token values by one within each text, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.words.bounds[:-1][self.words.counts > 0]] = fill_value
        return shifted

    def mean(self, token_values: np.ndarray) -> np.ndarray:
        return self.words.reduce(np.add, token_values) / self.words.counts.clip(1)

    def share(self, vocab_values: np.ndarray) -> np.ndarray:
        return self.mean(vocab_values[self.words.codes])


class LabellingFunction(NamedTuple):
    """Votes GOOD if the ``fault`` score is at most ``good``, BAD if it is at least ``bad``, and otherwise abstains."""

    name: str
    fault: Callable[[TextProfile], np.ndarray]
    good: float
    bad: float

    def vote(self, profile: TextProfile) -> np.ndarray:
        scores = np.where(profile.words.counts > 0, self.fault(profile), np.inf)
        return np.select(
            [scores <= self.good, scores >= self.bad], [GOOD, BAD], ABSTAIN
        )


def _is_noisy_word(profile: TextProfile) -> np.ndarray:
    return (profile.n_marks >= 2) | (profile.n_letters == 0)


def _non_prose_ratio(profile: TextProfile) -> np.ndarray:
    is_non_prose = (
        _is_noisy_word(profile)
        | ~profile.is_("alpha")
        | (profile.is_("upper") & (profile.n_letters > 1))
    )
    return profile.mean(is_non_prose[profile.words.codes] | profile.echoes)


def _repetition_ratio(profile: TextProfile) -> np.ndarray:
    codes = profile.words.codes
    return profile.mean(
        profile.echoes | (profile.previous(profile.previous(codes, -1), -1) == codes)
    )


def _filler_char_ratio(profile: TextProfile) -> np.ndarray:
    """Return the fraction of characters in leading or trailing punctuation and in consecutively repeated words."""
    mean_content_chars = profile.mean(
        profile.n_letters[profile.words.codes] * ~profile.echoes
    )
    return 1 - mean_content_chars / profile.share(
        profile.n_letters + profile.n_marks
    ).clip(1)


LABELLERS = (
    LabellingFunction("unlike_prose", _non_prose_ratio, good=0.15, bad=0.3),
    LabellingFunction("padding", _filler_char_ratio, good=0.06, bad=0.11),
    LabellingFunction(
        "symbols",
        lambda profile: profile.share(_is_noisy_word(profile)),
        good=0.05,
        bad=0.2,
    ),
    LabellingFunction(
        "shouting",
        lambda profile: profile.share(profile.is_("upper")),
        good=0.05,
        bad=0.4,
    ),
    LabellingFunction("recurring_words", _repetition_ratio, good=0.06, bad=0.25),
    LabellingFunction(
        "not_words",
        lambda profile: profile.share(~profile.is_("alpha")),
        good=0.1,
        bad=0.3,
    ),
    LabellingFunction(
        "odd_word_length",
        lambda profile: abs(profile.share(profile.n_letters) - 6),
        good=2,
        bad=4,
    ),
    LabellingFunction(
        "too_short", lambda profile: -profile.words.counts, good=-50, bad=-3
    ),
)
