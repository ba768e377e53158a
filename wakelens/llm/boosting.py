"""Gradient-boosted trees for binary classification (Friedman 2001), fitted on a bounded sample and applied in tasks.

The trees are oblivious: all nodes at a level share one split. Finding a leaf takes only a few vectorised comparisons,
which lets a task score a page's nodes and decode its tree in one step, with no shuffle in between.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wakelens.llm.texts import logistic

_BINS = 16
_L2_PENALTY = 0.5
_PENALTY = 2.0


@dataclass(frozen=True)
class ObliviousTree:
    """Splits of the form ``features[feature_index] > threshold``, with a leaf value per combination of outcomes."""

    tests: list[tuple[int, float]]
    values: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(features.shape[1], dtype=np.uint8)
        for feature_index, threshold in self.tests:
            leaf_ids += leaf_ids + (features[feature_index] > threshold)
        return self.values[leaf_ids]


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[ObliviousTree]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int = 50, depth: int = 6
    ) -> BoostedTrees:
        """Fit trees by Newton boosting on the logistic loss. ``features`` has shape ``(n_features, n_examples)``."""
        if not 1 <= depth <= 8:
            raise ValueError("depth must be from 1 to 8")
        bin_edges = [_compute_bin_edges(row) for row in features]
        bins = [np.searchsorted(edges, row) for edges, row in zip(bin_edges, features)]
        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probs = logistic(log_odds)
            # Skip examples with near-zero residuals, since they have a negligible effect on split gains.
            active = np.flatnonzero(abs(labels - probs) > 1e-3)
            residuals = (labels - probs)[active]
            hessians = (probs * (1 - probs))[active]
            trees.append(
                _fit_tree(
                    [row[active] for row in bins], bin_edges, residuals, hessians, depth
                )
            )
            log_odds += trees[-1](features)
        return cls(trees)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return sum(tree(features) for tree in self.trees)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    return np.unique(
        np.quantile(values, np.arange(_BINS - 1) / (_BINS - 1), method="lower")
    )


def _fit_tree(
    bins: list[np.ndarray],
    bin_edges: list[np.ndarray],
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> ObliviousTree:
    leaf_ids, splits = np.zeros(len(residuals), dtype=np.intp), []
    for level in range(depth):
        leaf_bins = [leaf_ids * _BINS + row for row in bins]
        hists = np.array(
            [
                [np.bincount(row, w, _BINS << level) for row in leaf_bins]
                for w in (residuals, hessians)
            ]
        )
        left = hists.reshape(2, len(bins), -1, _BINS).cumsum(axis=-1)
        gains = sum(
            resid**2 / (hess + _PENALTY)
            for resid, hess in (left, left[..., -1:] - left)
        ).sum(axis=1)
        gains[np.arange(_BINS) >= np.array([[len(edges)] for edges in bin_edges])] = (
            -np.inf
        )
        best_feature, best_bin = np.unravel_index(gains.argmax(), gains.shape)
        splits.append((int(best_feature), float(bin_edges[best_feature][best_bin])))
        leaf_ids += leaf_ids + (bins[best_feature] > best_bin)
    residual_sums, hessian_sums = (
        np.bincount(leaf_ids, w, 1 << depth) for w in (residuals, hessians)
    )
    return ObliviousTree(
        splits, _L2_PENALTY * residual_sums / (hessian_sums + _PENALTY)
    )
