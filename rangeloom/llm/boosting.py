"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

from rangeloom.llm.factorization import sigmoid

_BINS = 32
_LEARNING_RATE = 0.4
_LEAF_PENALTY = 1.0


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges for one feature.

    The minimum gets a single bin regardless of its frequency, so that sparse features can use the
    remaining bins for their other values.
    """
    min_value = values.min()
    above_min = values[values > min_value] if values.max() > min_value else values
    inner_edges = np.quantile(
        above_min, np.arange(_BINS - 2) / (_BINS - 2), method="lower"
    )
    return np.array([min_value, *inner_edges, np.inf], values.dtype)


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node of a level.

    Splitting at the final bin sends all rows left, and is chosen when no real split has any gain.
    """
    hist_indices = [node_ids * _BINS + feature_bins for feature_bins in binned]
    cum_grad, cum_hess = (
        np.array(
            [np.bincount(indices, weights, n_nodes * _BINS) for indices in hist_indices]
        )
        .reshape(len(binned), n_nodes, _BINS)
        .cumsum(axis=2)
        for weights in (gradients, hessians)
    )
    gain = cum_grad**2 / (cum_hess + _LEAF_PENALTY)
    gain += (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _LEAF_PENALTY
    )
    return np.divmod(gain.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1), _BINS)


@dataclass(frozen=True)
class _Tree:
    """A decision tree, stored as split features and thresholds per level, plus leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees whose leaf values sum to log-odds."""

    trees: list[_Tree]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, n_trees: int = 30, depth: int = 5
    ) -> "BoostedTrees":
        """Fit trees sequentially, each taking a Newton step on the ensemble's logistic loss."""
        bin_edges = np.array([_compute_bin_edges(column) for column in rows.T])
        binned = np.array(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
        )
        margins = np.zeros(len(rows))
        row_ids = np.arange(len(rows))
        trees = []
        for _ in range(n_trees):
            probabilities = sigmoid(margins)
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            node_ids, levels = np.zeros(len(rows), np.int64), []
            for level in range(depth):
                features, split_bins = _find_best_splits(
                    binned, node_ids, 2**level, gradients, hessians
                )
                levels.append((features, bin_edges[features, split_bins]))
                node_ids = 2 * node_ids + (
                    binned[features[node_ids], row_ids] > split_bins[node_ids]
                )
            grad_sum, hess_sum = (
                np.bincount(node_ids, weights, 2**depth)
                for weights in (gradients, hessians)
            )
            trees.append(
                _Tree(levels, -_LEARNING_RATE * grad_sum / (hess_sum + _LEAF_PENALTY))
            )
            margins += trees[-1].leaves[node_ids]
        return cls(trees)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        margins = np.zeros(len(rows))
        for tree in self.trees:
            node_ids = np.zeros(len(rows), np.int64)
            for features, thresholds in tree.levels:
                node_ids = 2 * node_ids + (
                    values[row_offsets + features[node_ids]] > thresholds[node_ids]
                )
            margins += tree.leaves[node_ids]
        return margins
