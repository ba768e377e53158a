"""Weakly supervised document quality classifier (data programming: Dawid and Skene 1979, Ratner et al. 2016).

Heuristic labelling functions vote on every document. Expectation-maximisation estimates their accuracies from their
agreement, which gives each document a posterior label. These soft labels train a linear model on hashed word
features, and only that model is used for inference.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from wakelens.llm.heuristics import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    LabellingFunction,
    TextProfile,
)
from wakelens.llm.texts import logistic, apply_text_udf, text_hash

THRESHOLD = 0.5
SAMPLE_DOCS = 6_000

_HASH_BUCKETS = 2**18
_SHAPE_BUCKETS = 2**8
_MAX_LABELLERS = 12
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the prior ``good_share`` and the confusion matrices ``rates[labeller, true class, vote]``."""

    good_share: float
    rates: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation on the distinct vote patterns and their document counts."""
        one_hot_votes = votes[:, :, None] == np.array([BAD, GOOD, ABSTAIN])
        # Each rule checks for one defect, so even a bad document passes most. Initialise as bad on two or more BAD votes.
        p_good = ((votes == BAD).sum(axis=1) < 2).astype(float)
        for _ in range(200):
            soft_counts = np.stack([1 - p_good, p_good]) * counts
            totals = np.einsum("cp,plv->lcv", soft_counts, one_hot_votes) + [
                [1.0, 1.0, 1.0],
                [0.1, 2.0, 1.0],
            ]
            model = cls(
                (soft_counts[GOOD].sum() + 1) / (counts.sum() + 2),
                totals / totals.sum(axis=2, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-7):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labeller, excluding abstentions."""
        joint = self.rates[:, :, :ABSTAIN] * [[1 - self.good_share], [self.good_share]]
        return joint.trace(axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes."""
        log_ratios = np.log(self.rates[:, GOOD] / self.rates[:, BAD])[
            np.arange(votes.shape[1]), votes
        ]
        return logistic(
            np.log(self.good_share / (1 - self.good_share)) + log_ratios.sum(axis=1)
        )


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        profile = TextProfile(texts)
        log_odds = profile.mean(
            sum(self.weights[buckets] for buckets in _hashed_features(profile))
        )
        return pa.array(np.where(profile.words.counts > 0, logistic(log_odds), 0.0))


def fit_quality(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLERS,
    sample_docs: int = SAMPLE_DOCS,
) -> QualityModel:
    """Fit a quality model on the ``text`` column of ``docs``, without ground-truth labels.

    The label model uses the votes on all documents, aggregated into at most 3 ** len(labellers) pattern counts. The
    scorer is trained on a hash-based sample of at most ``sample_docs`` deduplicated, untruncated documents. A model
    fitted on empty input scores 0.5 for every text that contains words.
    """
    if len(labellers) > _MAX_LABELLERS:
        raise ValueError(f"at most {_MAX_LABELLERS} labellers are supported")
    spark = docs.sparkSession
    votes = apply_text_udf(
        spark, partial(_compute_votes, labellers=labellers), "array<tinyint>"
    ).alias("votes")
    patterns = docs.select(votes).groupBy("votes").count().toArrow()
    counts = patterns["count"].to_numpy()
    label_model = LabelModel.fit(_to_matrix(patterns["votes"], len(labellers)), counts)

    sample_key = F.xxhash64("doc_id", text_hash())
    sampled_df = docs.filter(
        F.pmod(sample_key, max(1, int(counts.sum()))) < sample_docs
    )
    features = apply_text_udf(
        spark, _sparse_features, "array<struct<slot int, value float>>"
    ).alias("features")
    sample = (
        sampled_df.select(sample_key.alias("draw"), votes, features)
        .dropDuplicates(["draw"])
        .orderBy("draw")
    )
    sample = sample.limit(sample_docs).toArrow()
    targets = label_model.posterior(_to_matrix(sample["votes"], len(labellers)))
    return QualityModel(
        label_model, _fit_scorer(sample["features"].combine_chunks(), targets)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite the ``quality`` column with the probability that ``text`` is good.

    Null texts and texts without words score 0, and long texts are not truncated. Rows are scored independently, so
    duplicate rows are preserved and empty input gives empty output.
    """
    return docs.withColumn("quality", _score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, with all columns unchanged."""
    return docs.filter(_score_column(docs, model) >= threshold)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    return apply_text_udf(docs.sparkSession, model.scores, "double")


def _compute_votes(texts: pa.Array, labellers: Sequence[LabellingFunction]) -> pa.Array:
    profile = TextProfile(texts)
    votes = np.column_stack([labeller.vote(profile) for labeller in labellers]).astype(
        np.int8
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(labellers), votes.ravel()
    )


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _hashed_features(profile: TextProfile) -> list[np.ndarray]:
    """Return hash buckets for three features of each word occurrence: the word, its shape and its style bigram.

    The bigram combines the word's style with that of the previous word.
    """
    codes = profile.words.codes
    hashes = np.fromiter(
        map(
            xxh32_intdigest, profile.words.vocabulary.cast(pa.binary()).to_numpy(False)
        ),
        np.uint32,
    )
    vocab_styles = (
        profile.n_marks.clip(0, 3) + 4 * profile.is_("upper") + 8 * profile.is_("alpha")
    ).astype(np.uint32)
    styles = vocab_styles[codes] + np.uint32(16) * profile.echoes
    shapes = styles + 32 * (profile.n_letters // 2).clip(0, 7).astype(np.uint32)[codes]
    bigrams = _SHAPE_BUCKETS * (1 + profile.previous(styles, 32)) + styles
    # An odd multiplier spreads the small set of shapes across the buckets with no collisions between shapes.
    return [
        feature % _HASH_BUCKETS
        for feature in (
            hashes[codes],
            shapes * np.uint32(40_503),
            bigrams * np.uint32(40_503),
        )
    ]


def _sparse_features(texts: pa.Array) -> pa.Array:
    profile = TextProfile(texts)
    rows = profile.words.owners.astype(np.int64) * _HASH_BUCKETS
    flat_indices, counts = np.unique_counts(
        np.concatenate([rows + buckets for buckets in _hashed_features(profile)])
    )
    rows, buckets = np.divmod(flat_indices, _HASH_BUCKETS)
    entries = {
        "slot": buckets.astype(np.int32),
        "value": (counts / profile.words.counts[rows]).astype(np.float32),
    }
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(entries).to_struct_array())


def _fit_scorer(features: pa.ListArray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft labels, using gradient descent with momentum."""
    buckets, values = (field.to_numpy() for field in features.flatten().flatten())
    buckets = buckets.astype(np.intp)
    rows = features.value_parent_indices().to_numpy()
    weights = np.zeros(_HASH_BUCKETS)
    velocity = np.zeros(_HASH_BUCKETS)
    for _ in range(100 if len(buckets) else 0):
        errors = (
            logistic(np.bincount(rows, weights[buckets] * values, len(targets)))
            - targets
        )
        gradient = (
            np.bincount(buckets, errors[rows] * values, _HASH_BUCKETS) / len(targets)
            + _L2_PENALTY * weights
        )
        velocity = 0.95 * velocity - 4.0 * gradient
        weights += velocity
    return weights.astype(np.float32)
