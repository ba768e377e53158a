"""Span-level support vector machine (SVM) trained on document-level labels (multiple-instance learning)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wakelens.llm.subsequences import KernelSum, Nystroem, encode_ngrams
from wakelens.llm.texts import Words

_PASSES = 4
_NEW_NEGATIVES_PER_PASS = 800
_MAX_TOXIC_SPANS = 1_000
_WITNESSES_PER_TEXT = 4
# Assumed probability that a text containing a toxic span is labelled toxic.
_LABEL_RELIABILITY = 0.9
_LOG_ODDS_PER_MARGIN = 6.0
_SKETCH_SIZE = 256
_NEAR_DUPLICATE_COSINE = 0.7


@dataclass(frozen=True)
class SpanClassifier:
    kernel_sum: KernelSum
    bias: float

    @classmethod
    def constant(cls, margin: float) -> SpanClassifier:
        return cls(KernelSum(np.zeros(0, dtype=np.int64), np.zeros(0)), margin)

    def margins(self, spans: pa.Array) -> np.ndarray:
        """Return each span's signed margin: roughly >= 1 if toxic and <= -1 if non-toxic."""
        return self.kernel_sum(spans) + self.bias


def fit_span_classifier(
    bags: Words, is_toxic: np.ndarray, n_landmarks: int
) -> SpanClassifier | None:
    """Alternate between fitting the SVM and reselecting its training spans. Return None if there are none to fit on.

    ``bags`` holds each text's distinct spans. Positives are selected using both the labels of the texts containing
    them and their similarity to other toxic spans, so one mislabelled text cannot make a span positive. Hard negative
    mining adds the highest-scoring non-toxic spans to the training set.
    """
    spans = bags.vocabulary
    in_toxic_bag = is_toxic[bags.owners]
    if in_toxic_bag.all() or not in_toxic_bag.any():
        return None
    llrs = _log_likelihood_ratios(bags, is_toxic)
    positives = _select_witnesses(
        bags, in_toxic_bag, np.where(llrs > 0, _initial_span_scores(spans, llrs), 0.0)
    )
    negative_pool = np.flatnonzero(llrs < 0)
    negatives = np.random.default_rng(0).permutation(negative_pool)[
        :_NEW_NEGATIVES_PER_PASS
    ]
    classifier = None
    for passes_left in reversed(range(_PASSES)):
        if not len(positives) or not len(negatives):
            break
        classifier, loo_margins = _fit_svm(
            spans, llrs, positives, negatives, n_landmarks
        )
        if passes_left:
            margins = classifier.margins(spans)
            margins[positives] = loo_margins
            scores = np.where(llrs > 0, llrs + _LOG_ODDS_PER_MARGIN * margins, 0.0)
            positives = _select_witnesses(bags, in_toxic_bag, scores)
            hard_negatives = negative_pool[
                np.argsort(-margins[negative_pool], kind="stable")
            ][:_NEW_NEGATIVES_PER_PASS]
            negatives = np.append(
                hard_negatives, np.setdiff1d(negatives, hard_negatives)
            )
    return classifier


def _log_likelihood_ratios(bags: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return each span's log-likelihood ratio (LLR), toxic versus non-toxic, from the labels of texts containing it."""
    weights = _deduplication_weights(bags)[bags.owners]
    in_toxic_bag = is_toxic[bags.owners]
    base_rate = np.average(in_toxic_bag, weights=weights)
    rate_given_toxic = base_rate + _LABEL_RELIABILITY * (1 - base_rate)
    log_ratios = np.where(
        in_toxic_bag,
        np.log(rate_given_toxic / base_rate),
        np.log(1 - _LABEL_RELIABILITY),
    )
    return np.bincount(bags.codes, weights * log_ratios, len(bags.vocabulary))


def _deduplication_weights(bags: Words) -> np.ndarray:
    """Weight each text by the inverse of its near-duplicate count in the sample, so that each group counts once."""
    rng = np.random.default_rng(0)
    idf = np.log(
        1
        + len(bags.counts)
        / np.bincount(bags.codes, minlength=len(bags.vocabulary)).clip(1)
    )
    values = idf * rng.choice([-1, 1], len(idf))
    buckets = rng.integers(_SKETCH_SIZE, size=len(idf))
    sketches = np.zeros((len(bags.counts), _SKETCH_SIZE))
    np.add.at(sketches, (bags.owners, buckets[bags.codes]), values[bags.codes])
    sketches /= np.linalg.norm(sketches, axis=1, keepdims=True).clip(1e-9)
    blocks = np.array_split(sketches, 1 + len(sketches) // 256)
    return 1 / np.concatenate(
        [(block @ sketches.T > _NEAR_DUPLICATE_COSINE).sum(axis=1) for block in blocks]
    ).clip(1)


def _initial_span_scores(spans: pa.Array, llrs: np.ndarray) -> np.ndarray:
    """Score spans before the first fit: the highest LLR of a span or its character n-grams, minus a chance baseline."""
    max_llrs = llrs.copy()
    for size in (4, 5, 6, 7):
        ngrams, rows = encode_ngrams(spans, size)
        ngrams = np.unique_inverse(ngrams).inverse_indices
        np.maximum.at(max_llrs, rows, np.bincount(ngrams, llrs[rows])[ngrams])
    return max_llrs - min(np.log(len(spans)), max_llrs.max() / 2)


def _select_witnesses(
    bags: Words, in_toxic_bag: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the indices of the top few positive-scoring spans of each toxic text, by descending score."""
    is_candidate = in_toxic_bag & (scores[bags.codes] > 0)
    codes = bags.codes[is_candidate]
    bag_ids = bags.owners[is_candidate]
    codes = codes[np.lexsort((-scores[codes], bag_ids))]
    selected = np.unique(
        codes[
            np.arange(len(codes)) - np.searchsorted(bag_ids, bag_ids)
            < _WITNESSES_PER_TEXT
        ]
    )
    return selected[np.argsort(-scores[selected], kind="stable")][:_MAX_TOXIC_SPANS]


def _fit_svm(
    spans: pa.Array,
    llrs: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    n_landmarks: int,
) -> tuple[SpanClassifier, np.ndarray]:
    """Fit the SVM on the selected spans, using the first positives and negatives as Nystroem landmarks.

    Each toxic span is augmented with its obfuscated variants as positives and its halves as negatives. Also returns
    each toxic span's leave-one-out (LOO) margin, with its variants left out as well.
    """
    toxic_spans = spans.take(positives).to_pylist()
    confidence = abs(llrs).clip(2, 16)
    nystroem = Nystroem(
        spans.take(np.append(positives[: n_landmarks // 2], negatives)[:n_landmarks])
    )
    variants = pa.array([[span, *_obfuscated_variants(span)] for span in toxic_spans])
    halves = pa.array(
        sorted(
            {half for span in toxic_spans for half in _split_in_half(span)}
            - {*toxic_spans, ""}
        ),
        pa.string(),
    )
    sizes = variants.value_lengths().to_numpy()
    starts = variants.offsets.to_numpy()[:-1]
    features = nystroem.features(
        pa.concat_arrays([variants.flatten(), spans.take(negatives), halves])
    )
    features = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    # Give spans with a very high LLR a larger target margin, so that one alone is enough to classify a text as toxic.
    targets = np.repeat(np.log(llrs[positives] / 6).clip(1, 3), sizes)
    targets = np.pad(targets, (0, len(negatives) + len(halves)), constant_values=-1)
    costs = np.concatenate(
        [
            np.repeat(confidence[positives] / sizes, sizes),
            2 * confidence[negatives],
            [2] * len(halves),
        ]
    )
    costs[starts] *= sizes

    weights, support, inverse_hessian = _minimise_squared_hinge(
        features, targets, costs
    )
    loo_margins = np.empty(len(toxic_spans))
    for i, group in enumerate(map(slice, starts, starts + sizes)):
        influence = (
            features[group]
            @ inverse_hessian
            @ features[group].T
            * costs[group]
            * support[group]
        )
        residuals = np.linalg.solve(
            np.eye(len(influence)) - influence,
            targets[group] - features[group] @ weights,
        )
        loo_margins[i] = (targets[group] - residuals)[0]
    return (
        SpanClassifier(nystroem.linear_function(weights[:-1]), float(weights[-1])),
        loo_margins,
    )


def _obfuscated_variants(span: str) -> list[str]:
    """Return one variant of the span per character, with a filler inserted after that character."""
    return [f"{span[:i]}0{span[i:]}" for i in range(1, len(span) + 1)]


def _split_in_half(span: str) -> tuple[str, str]:
    return span[: len(span) // 2], span[len(span) // 2 :]


def _minimise_squared_hinge(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise the squared hinge loss using Newton's method in the primal (Chapelle 2007).

    Returns the weights, the support vector mask and the inverse Hessian.
    """
    violates_margin = np.ones(len(targets), dtype=bool)
    for _ in range(30):
        support = violates_margin
        rows = features[violates_margin]
        weighted = rows.T * costs[support].astype(np.float32)
        hessian = weighted @ rows + np.eye(features.shape[1])
        weights = np.linalg.solve(
            hessian, weighted @ targets[support].astype(np.float32)
        )
        violates_margin = features @ weights.astype(np.float32) / targets < 1
        if np.array_equal(violates_margin, support):
            break
    return weights, support, np.linalg.inv(hessian)
