"""Extract the main text of web pages by scoring DOM nodes with boosted trees and decoding the best rooted subtree."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelens.llm.boosting import BoostedTrees
from wakelens.llm.dom import Page, attributes
from wakelens.llm.layouts import ANNOTATION_ATTRIBUTE, generate_annotated_pages
from wakelens.llm.node_features import Forest
from wakelens.llm.texts import apply_text_udf

MAX_TRAINING_PAGES = 1_000

_PAGES_PER_FOREST = 256


@dataclass(frozen=True)
class MainTextExtractor:
    """Extractor that uses boosted trees to predict the log odds that a node's subtree contains main text."""

    trees: BoostedTrees

    @classmethod
    def learn(cls, annotated_pages: Sequence[str]) -> MainTextExtractor:
        if not annotated_pages:
            raise ValueError("there are no annotated pages to learn from")
        forest = Forest([Page(html) for html in annotated_pages])
        return cls(BoostedTrees.fit(forest.features(), _contains_main_text(forest)))

    def main_texts(self, pages: pa.Array) -> pa.Array:
        texts = []
        for batch in batched(pages.to_pylist(), _PAGES_PER_FOREST):
            forest = Forest([Page(html) for html in batch])
            keep_mask = decode(
                forest.parents.tolist(), self.trees.log_odds(forest.features()).tolist()
            )
            for start, end in pairwise(forest.bounds):
                texts.append(
                    " ".join(
                        "".join(
                            compress(forest.texts[start:end], keep_mask[start:end])
                        ).split()
                    )
                )
        return pa.array(texts, pa.string())


@cache
def default_extractor() -> MainTextExtractor:
    """Return an extractor trained on ``MAX_TRAINING_PAGES`` synthetic pages with common layouts."""
    return MainTextExtractor.learn(generate_annotated_pages(MAX_TRAINING_PAGES))


def fit_extractor(
    annotated_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> MainTextExtractor:
    """Train an extractor on at most ``max_pages`` annotated pages.

    In the ``html`` column, ``data-main="1"`` marks main-text elements and ``data-main="0"`` excludes nested elements.
    """
    sample = (
        annotated_pages.select("html")
        .dropna()
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    return MainTextExtractor.learn([html for (html,) in sample.collect()])


def extract_main_text(
    pages: DataFrame, extractor: MainTextExtractor | None = None
) -> DataFrame:
    """Add a ``text`` column with the article in ``html``, without menus, headers, sidebars, ads, forms and comments.

    Character references are decoded, and block boundaries and whitespace collapse to single spaces. Null or empty
    pages, and those without an article, give an empty string. Long, deeply nested, unclosed or truncated markup is
    parsed in full. Rows are processed independently with no shuffle, so duplicate rows are preserved and empty input
    gives an empty result. An existing ``text`` column is replaced.
    """
    extractor = extractor or default_extractor()
    return pages.withColumn(
        "text",
        apply_text_udf(pages.sparkSession, extractor.main_texts, "string", "html"),
    )


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return a mask of the most likely node selection in which every kept node's parent is also kept.

    Parents must precede their children, and a root is its own parent. A bottom-up pass computes the maximum gain
    from keeping each node; a top-down pass keeps a node if its gain is positive and its parent is kept.
    """
    gains = list(log_odds)
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        keep_mask[node] &= keep_mask[parent]
    return keep_mask


def _contains_main_text(forest: Forest) -> np.ndarray:
    is_main = np.zeros(len(forest.parents), dtype=bool)
    for node, (parent, raw_attrs) in enumerate(zip(forest.parents, forest.attributes)):
        is_main[node] = (
            attributes(raw_attrs).get(ANNOTATION_ATTRIBUTE) == "1"
            if ANNOTATION_ATTRIBUTE in raw_attrs
            else is_main[parent]
        )
    return forest.subtree_sums(is_main * forest.chars) > 0
