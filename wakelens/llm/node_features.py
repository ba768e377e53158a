"""Vectorised DOM node features for a batch of pages: tags, attribute tokens, subtree densities, depth and siblings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain

import numpy as np

from wakelens.llm.cues import Cue, cues_of
from wakelens.llm.dom import Page

_CONTENT_CUES = Cue.ARTICLE_TAG | Cue.MAIN_TAG | Cue.CONTENT_TOKEN
_BOILERPLATE_TOKEN_CUES = Cue.FURNITURE_TOKEN | Cue.ADVERT_TOKEN | Cue.COMMENT_TOKEN
_BOILERPLATE_CUES = Cue.FURNITURE_TAG | Cue.HIDDEN | _BOILERPLATE_TOKEN_CUES
_AMBIGUOUS_CUES = Cue.HEADER_TAG | Cue.HEADER_TOKEN | Cue.FORM_TAG
_SENTENCE_CHARS = 12


class Forest:
    """The DOM nodes of several pages, indexed together in document order so every subtree is a contiguous range."""

    def __init__(self, pages: Sequence[Page]):
        def concat_field(name: str) -> list:
            return list(chain.from_iterable(getattr(page, name) for page in pages))

        node_counts = [len(page.tags) for page in pages]
        self.bounds = np.cumsum([0, *node_counts])
        self.roots = np.repeat(self.bounds[:-1], node_counts)
        self.parents, self.ends = self.roots + concat_field(
            "parents"
        ), self.roots + concat_field("ends")
        self.texts = concat_field("texts")
        self.attributes = concat_field("attributes")
        self.chars = np.array([len(text) for text in self.texts])
        self._linked = np.array(concat_field("linked_chars"))
        self._cues = np.array(list(map(cues_of, concat_field("tags"), self.attributes)))
        self._numbers = np.arange(len(self.roots))
        self._cues[self._in_running_text()] &= int(
            Cue.PHRASE | Cue.CODE | Cue.HIDDEN | Cue.ADVERT_TOKEN
        )
        self._cues[self._wraps_article()] &= ~int(_BOILERPLATE_TOKEN_CUES)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        rows = chain(
            self._cue_features(),
            self._density_features(),
            self._sibling_features(),
            self._place_features(),
        )
        return np.array([row.astype(np.float32) for row in rows])

    def _cue_features(self) -> Iterator[np.ndarray]:
        """Yield each node's cue indicators, then the cue counts along its path from the root."""
        yield from (self._has(cue) for cue in Cue)
        yield from (
            self._path_sums(self._has(cue))
            for cue in (*Cue, _CONTENT_CUES, _BOILERPLATE_CUES, _AMBIGUOUS_CUES)
            if cue != Cue.TEXT_RUN
        )

    def _density_features(self) -> Iterator[np.ndarray]:
        n_chars = self.subtree_sums(self.chars)
        n_nodes = self.ends - self._numbers
        link_density = self.subtree_sums(self._linked) / n_chars.clip(1)
        yield from (
            n_chars,
            n_nodes,
            n_chars / n_nodes,
            link_density,
            link_density[self.parents],
        )
        yield link_density[self.parents[self.parents]]
        yield self.subtree_sums(
            self.chars * (self._path_sums(self._has(Cue.PARAGRAPH)) > 0)
        ) / n_chars.clip(1)
        content_chars = self.subtree_sums((self.chars - self._linked) * self._unopposed)
        content_ratio = content_chars / n_chars.clip(1)
        yield from (
            content_ratio,
            content_ratio[self.parents],
            content_chars / content_chars[self.roots].clip(1),
        )
        n_paragraphs = self.subtree_sums(self._has(Cue.PARAGRAPH) & self._unopposed)
        yield from (
            n_paragraphs,
            n_paragraphs[self.parents],
            n_paragraphs[self.parents[self.parents]],
        )

    def _sibling_features(self) -> Iterator[np.ndarray]:
        n_chars = self.subtree_sums(self.chars)
        is_child = self._numbers != self.roots
        n_siblings = np.bincount(self.parents, is_child, len(n_chars))[self.parents]
        n_paragraphs = np.bincount(
            self.parents, self._has(Cue.PARAGRAPH), len(n_chars)
        )[self.parents]
        yield from (
            n_siblings,
            n_paragraphs / n_siblings.clip(1),
            n_paragraphs[self.parents],
        )
        yield from (
            n_chars[self.parents] / n_siblings.clip(1),
            n_chars / n_chars[self.parents].clip(1),
        )

    def _place_features(self) -> Iterator[np.ndarray]:
        """Yield each node's depth and position relative to the page's article, headline and densest container."""
        is_candidate = self._unopposed
        yield from (self._path_sums(np.ones(len(is_candidate))), is_candidate)
        for cue in (Cue.ARTICLE_TAG, _CONTENT_CUES, Cue.HEADLINE):
            has_cue = self._has(cue) & is_candidate
            subtree_counts = self.subtree_sums(has_cue)
            cumulative_counts = np.cumsum(has_cue)
            has_cue_elsewhere = (
                (subtree_counts[self.roots] > 0)
                & (subtree_counts == 0)
                & (self._path_sums(has_cue) == 0)
            )
            yield from (
                subtree_counts > 0,
                subtree_counts[self.roots] > 0,
                cumulative_counts > cumulative_counts[self.roots],
                has_cue_elsewhere,
            )
        yield from self._container_features((self.chars - self._linked) * is_candidate)

    def _container_features(self, content_chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield container features, scoring each by the text in its own blocks. The densest is usually the article."""
        is_block = self._has(Cue.PARAGRAPH | Cue.HEADLINE | Cue.SUBHEADING) | (
            self.ends - self._numbers == 2
        )
        container_chars = np.bincount(
            np.where(is_block, self.parents, self._numbers)[self.parents],
            content_chars,
            len(content_chars),
        )
        has_headline = (
            np.bincount(self.parents, self._has(Cue.HEADLINE), len(content_chars)) > 0
        )
        is_densest = self._best_of_page(container_chars)
        is_largest_with_headline = self._best_of_page(
            has_headline * self.subtree_sums(content_chars)
        )
        for mask in (is_densest, is_largest_with_headline):
            path_counts = self._path_sums(mask)
            subtree_counts = self.subtree_sums(mask)
            yield from (path_counts, subtree_counts, path_counts + subtree_counts > 0)
        wraps_no_content = (
            self.subtree_sums(is_densest | self._has(Cue.ARTICLE_TAG)) == is_densest
        )
        yield self._path_sums(self._has(_AMBIGUOUS_CUES) & wraps_no_content)

    def _best_of_page(self, values: np.ndarray) -> np.ndarray:
        return (values > 0) & (
            values
            == np.repeat(
                np.maximum.reduceat(values, self.bounds[:-1]), np.diff(self.bounds)
            )
        )

    def _has(self, cues: Cue) -> np.ndarray:
        return self._cues & int(cues) > 0

    def _in_running_text(self) -> np.ndarray:
        """Flag inline elements within a sentence or code block, whose class names are only used for styling."""
        direct_chars = np.bincount(
            self.parents, self.chars - self._linked, len(self.chars)
        )
        in_sentence = direct_chars[self.parents] >= self.subtree_sums(self.chars).clip(
            1, _SENTENCE_CHARS
        )
        return self._has(Cue.PHRASE) & (
            in_sentence | (self._path_sums(self._has(Cue.CODE)) > 0)
        )

    @cached_property
    def _unopposed(self) -> np.ndarray:
        """Mask of content candidates: nodes outside any subtree marked as boilerplate or a reader comment."""
        return self._path_sums(self._has(_BOILERPLATE_CUES) | self._replies()) == 0

    def _wraps_article(self) -> np.ndarray:
        """Flag nodes that wrap the whole article, where a class such as "sidebar-left" only describes the layout."""
        n_headlines, n_content_cues, n_content_tags = (
            self.subtree_sums(self._has(cues))
            for cues in (Cue.HEADLINE, _CONTENT_CUES, Cue.ARTICLE_TAG | Cue.MAIN_TAG)
        )
        n_article_cues = n_headlines + n_content_cues
        n_chars = self.subtree_sums(self.chars - self._linked)
        is_only_candidate = (
            (n_content_tags > 0)
            & (n_article_cues == n_article_cues[self.roots])
            & (2 * n_chars > n_chars[self.roots])
        )
        return (n_headlines > 0) & (
            n_content_cues > 0
        ) | is_only_candidate & ~self._has(Cue.COMMENT_TOKEN)

    def _replies(self) -> np.ndarray:
        """Flag articles nested in an article with its own paragraphs, the HTML convention for reader comments."""
        article_depth = self._path_sums(self._has(Cue.ARTICLE_TAG))
        n_outer_paragraphs = self.subtree_sums(
            self._has(Cue.PARAGRAPH) & (article_depth == 1)
        )[self.roots]
        has_no_headline = self.subtree_sums(self._has(Cue.HEADLINE)) == 0
        return (
            self._has(Cue.ARTICLE_TAG)
            & (article_depth > 1)
            & (n_outer_paragraphs > 0)
            & has_no_headline
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def _path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])
