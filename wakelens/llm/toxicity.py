"""Toxicity scores from a support vector machine with a subsequence string kernel and Nyström landmarks.

The classifier scores spans: single words, and words split into fragments. A text's score comes from its top few
spans, so insults are not diluted in a long document. Labels apply to sentences or documents rather than spans, so
training identifies the toxic spans by multiple-instance learning (Andrews, Tsochantaridis and Hofmann 2002).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelens.llm.span_machine import SpanClassifier, fit_span_classifier
from wakelens.llm.spans import distinct_spans, extract_spans, extract_tokens
from wakelens.llm.texts import Words, logistic, apply_text_udf, text_hash
from wakelens.scratch import materialise

THRESHOLD = 0.7
EXAMPLES_PER_CLASS = 2_000
LANDMARKS = 512

_TOP_SPANS = 3
_LOWEST_MARGIN = -1.5
_PRIOR = np.array([5.0, *[0.0] * _TOP_SPANS])


@dataclass(frozen=True)
class ToxicityModel:
    """A span classifier and the logistic calibration weights for a text's top margins (intercept last).

    ``gapped`` lists word pairs to score as a single span because they could be an insult split in two.
    """

    machine: SpanClassifier
    calibration: np.ndarray
    gapped: tuple[str, ...] = ()

    def scores(self, texts: pa.Array) -> pa.Array:
        tokens = extract_tokens(texts, self.gapped)
        spans = extract_spans(tokens.vocabulary)
        token_margins = spans.reduce(
            np.maximum, self.machine.margins(spans.vocabulary)[spans.codes], -np.inf
        )
        return pa.array(
            logistic(_largest_margins(tokens, token_margins) @ self.calibration).round(
                9
            )
        )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``per_class`` ids of each class in ``labels`` (``doc_id``, ``label``).

    Sampling the ids first bounds the broadcast size and avoids shuffling the corpus, which is scanned once, eagerly.
    """
    sample = _sample_per_class(
        labels.select("doc_id", F.col("label").cast("int")).dropna(),
        F.xxhash64("doc_id"),
        per_class,
    )
    return materialise(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("text", "label")
    )


def fit_toxicity(
    examples: DataFrame,
    per_class: int = EXAMPLES_PER_CLASS,
    n_landmarks: int = LANDMARKS,
) -> ToxicityModel:
    """Fit a model on labelled sentences or documents with columns ``text`` and ``label`` (1 = toxic, 0 = clean).

    Uses at most ``per_class`` texts of each class, without truncation. Duplicate texts count once, and other labels
    are ignored. If either class is missing, the model classifies every text as clean.
    """
    rows = examples.select(
        "text", F.col("label").cast("int"), text_hash().alias("draw")
    ).filter("label IN (0, 1)")
    bags = rows.select(
        "label",
        "draw",
        apply_text_udf(examples.sparkSession, distinct_spans, "string").alias("spans"),
    )
    sample = _sample_per_class(
        bags.dropDuplicates(["label", "draw"]), F.col("draw"), per_class
    ).toArrow()
    is_toxic = sample["label"].to_numpy() == 1
    return _train(
        Words.of(sample["spans"].combine_chunks().cast(pa.string())),
        is_toxic,
        n_landmarks,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``toxicity`` column with scores from 0 to 1, computed solely from the full ``text``.

    Null and empty texts score the same as a text with no suspect spans. Rows are scored independently, so
    duplicate rows are preserved and empty input gives an empty result.
    """
    return docs.withColumn(
        "toxicity", apply_text_udf(docs.sparkSession, model.scores, "double")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, with all columns unchanged."""
    return docs.filter(
        apply_text_udf(docs.sparkSession, model.scores, "double") < threshold
    )


def _sample_per_class(df: DataFrame, sort_key: Column, n_rows: int) -> DataFrame:
    clean, toxic = (
        df.filter(F.col("label") == label).orderBy(sort_key).limit(n_rows)
        for label in (0, 1)
    )
    return clean.unionByName(toxic)


def _largest_margins(texts: Words, margins: np.ndarray) -> np.ndarray:
    """Return one row per text: its top distinct margins in descending order, followed by 1 for the intercept."""
    values = margins.round(6)[texts.codes]
    text_indices = texts.owners
    columns = []
    for _ in range(_TOP_SPANS):
        columns.append(texts.reduce(np.maximum, values, -np.inf))
        values[values == columns[-1][text_indices]] = -np.inf
    return np.column_stack([*columns, np.ones(len(texts.counts))]).clip(
        min=_LOWEST_MARGIN
    )


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling on the top margins, regularised towards a prior that uses only the largest margin."""
    l2_reg = np.diag([0.2, *[1.0] * (_TOP_SPANS - 1), 0.5])
    # The logistic function's slope is at most 1/4, so every step with this Hessian bound lowers the loss.
    inv_hess = np.linalg.inv(margins.T @ margins / 4 + l2_reg)
    weights = _PRIOR
    for _ in range(2_000):
        weights = weights - inv_hess @ (
            margins.T @ (logistic(margins @ weights) - is_toxic)
            + l2_reg @ (weights - _PRIOR)
        )
    return weights


def _train(bags: Words, is_toxic: np.ndarray, n_landmarks: int) -> ToxicityModel:
    svm = fit_span_classifier(bags, is_toxic, n_landmarks)
    if svm is None:
        return ToxicityModel(SpanClassifier.constant(_LOWEST_MARGIN), _PRIOR)
    margins = svm.margins(bags.vocabulary)
    return ToxicityModel(
        svm,
        _calibrate(_largest_margins(bags, margins), is_toxic),
        _find_gapped_pairs(bags.vocabulary, margins),
    )


def _find_gapped_pairs(spans: pa.Array, margins: np.ndarray) -> tuple[str, ...]:
    """Return all two-way splits of toxic spans, excluding pairs of known words that could be adjacent by chance."""
    splits = [
        (span[:i], span[i:])
        for span in spans.filter(margins > 0).to_pylist()
        for i in range(1, len(span))
    ]
    known = pc.is_in(
        pa.array([part for pair in splits for part in pair], pa.string()), spans
    ).to_pylist()
    return tuple(
        " ".join(pair)
        for pair, left, right in zip(splits, known[::2], known[1::2])
        if not (left and right)
    )
