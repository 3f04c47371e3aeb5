"""NumPy training and inference for a single Gini decision tree, run by each task on binned rows."""

import io
from typing import NamedTuple

import numpy as np

_CELLS_PER_BATCH = 2**17
_LEVELS_PER_PASS = 4
_LEAF = -1


class Tree(NamedTuple):
    """A decision tree stored in level order: the children of the ``k``-th split are nodes ``2k + 1`` and ``2k + 2``.

    A row goes to the right child if its bin index for ``feature`` exceeds ``value``. For a leaf, ``value`` is a
    row index into ``shares``, which holds the class probabilities.
    """

    feature: np.ndarray
    value: np.ndarray
    shares: np.ndarray

    def pack(self) -> bytes:
        np.savez_compressed(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @classmethod
    def unpack(cls, blob: bytes) -> "Tree":
        return cls(**np.load(io.BytesIO(blob)))

    def vote(self, binned: np.ndarray) -> np.ndarray:
        """Return the class probabilities of each row's leaf."""
        return CompiledTree(self).vote(binned)


class CompiledTree:
    """A tree with precomputed lookup arrays for scoring many batches.

    Each leaf points to itself, so rows that have reached a leaf only need to be filtered out every few levels.
    """

    def __init__(self, tree: Tree):
        self.tree = tree
        self.splits = tree.feature != _LEAF
        self.feature = tree.feature.clip(0)
        self.child = np.where(
            self.splits, 2 * np.cumsum(self.splits) - 1, np.arange(len(self.splits))
        ).astype(np.int32)
        self.last_left = np.where(
            self.splits, tree.value.astype(np.int32), np.iinfo(np.int32).max
        )

    def vote(self, binned: np.ndarray) -> np.ndarray:
        """Return the class probabilities of each row's leaf."""
        flat, n_features = binned.ravel(), binned.shape[1]
        rows, node, leaves = np.arange(len(binned)), *np.zeros(
            (2, len(binned)), np.int64
        )
        while len(rows):
            offsets = rows * n_features
            for _ in range(_LEVELS_PER_PASS):
                bins = flat.take(
                    offsets + self.feature.take(node, mode="wrap"), mode="wrap"
                )
                node[:] = self.child.take(node, mode="wrap") + (
                    bins > self.last_left.take(node, mode="wrap")
                )
            leaves[rows] = node
            active = np.flatnonzero(self.splits.take(node))
            rows, node = rows.take(active), node.take(active)
        return self.tree.shares.take(self.tree.value.take(leaves), axis=0)


def grow_tree(
    binned: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    n_classes: int,
    max_features: int,
    max_depth: int,
    rng: np.random.Generator,
) -> tuple[Tree, np.ndarray]:
    """Grow a tree and return it with each feature's total decrease in Gini impurity.

    Each split considers ``max_features`` random features. ``weights`` are integer-valued bootstrap counts per row.
    """
    flat = binned.ravel()
    n_features = binned.shape[1]
    n_bins = max(2, int(binned.max()) + 1)
    rows = np.flatnonzero(weights)
    offsets, labels, weights = rows * n_features, labels[rows], weights[rows]
    counts = np.bincount(labels, weights, n_classes)[None]
    node = np.zeros(len(rows), np.int64)
    levels = []
    feature_gains = np.zeros(n_features)
    nodes_per_batch = max(1, _CELLS_PER_BATCH // (n_classes * max_features * n_bins))
    while n_nodes := len(counts):
        splittable = np.flatnonzero(
            (np.count_nonzero(counts, axis=1) > 1) & (len(levels) < max_depth)
        )
        active, bounds = _rows_by_node(node, splittable, n_nodes)
        offsets, labels, weights, sizes = (
            offsets.take(active),
            labels.take(active),
            weights.take(active),
            np.diff(bounds),
        )
        feature = np.full(n_nodes, _LEAF)
        value = np.zeros(n_nodes, np.int64)
        left_counts = np.zeros_like(counts)
        goes_right = np.empty(len(active), bool)
        for start in range(0, len(splittable), nodes_per_batch):
            nodes, n_rows = (
                splittable[start : start + nodes_per_batch],
                sizes[start : start + nodes_per_batch],
            )
            batch, n_slots = (
                slice(bounds[start], bounds[start + len(nodes)]),
                len(nodes) * n_bins,
            )
            candidates = rng.random((n_features, len(nodes))).argsort(axis=0)[
                :max_features
            ]
            slots = labels[batch] * n_slots + np.arange(0, n_slots, n_bins).repeat(
                n_rows
            )
            histograms = [
                np.bincount(
                    slots + flat.take(offsets[batch] + candidate.repeat(n_rows)),
                    weights[batch],
                    n_classes * n_slots,
                )
                for candidate in candidates
            ]
            best_candidate, threshold, gain, left_counts[nodes] = _best_splits(
                histograms, counts[nodes], n_bins
            )
            best_feature = candidates[best_candidate, np.arange(len(nodes))]
            feature[nodes], value[nodes] = (
                np.where(gain > 0, best_feature, _LEAF),
                threshold,
            )
            goes_right[batch] = flat.take(
                offsets[batch] + best_feature.repeat(n_rows)
            ) > threshold.astype(flat.dtype).repeat(n_rows)
            feature_gains += np.bincount(best_feature, gain, n_features)
        is_split = feature != _LEAF
        levels.append((feature, value, counts[~is_split]))
        counts = np.stack([left_counts, counts - left_counts], axis=1)[
            is_split
        ].reshape(-1, n_classes)
        node = (
            np.where(is_split, 2 * np.cumsum(is_split) - 2, len(counts))[
                splittable
            ].repeat(sizes)
            + goes_right
        )

    feature, value, counts = map(np.concatenate, zip(*levels, strict=True))
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    probs, value[feature == _LEAF] = np.unique(probs, axis=0, return_inverse=True)
    downcast = feature.astype(np.min_scalar_type(-n_features)), value.astype(
        np.min_scalar_type(value.max())
    )
    return Tree(*downcast, probs), feature_gains


def _rows_by_node(
    node: np.ndarray, splittable: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices grouped by ``splittable`` node, and group bounds. Earlier leaves have ``node >= n_nodes``."""
    group_ids = np.arange(
        len(splittable) + 1, dtype=np.min_scalar_type(len(splittable))
    )
    node_to_group = np.full(n_nodes + 1, group_ids[-1])
    node_to_group[splittable] = group_ids[:-1]
    row_to_group = node_to_group.take(node, mode="clip")
    order = np.argsort(row_to_group, kind="stable")
    bounds = np.searchsorted(row_to_group, group_ids, sorter=order)
    return order[: bounds[-1]], bounds


def _best_splits(
    histograms: list[np.ndarray], counts: np.ndarray, n_bins: int
) -> tuple[np.ndarray, ...]:
    """Return each node's best candidate index, threshold (last left bin), gain and left-child class counts.

    ``histograms`` holds each candidate feature's weights per (class, node, bin). Most nodes have far fewer rows
    than bins, so only non-empty bins are evaluated.
    """
    n_nodes, n_classes = counts.shape
    histograms = [hist.reshape(n_classes, -1) for hist in histograms]
    nonempty = [np.flatnonzero((hist > 0).any(axis=0)) for hist in histograms]
    weights = np.hstack(
        [
            hist.take(indices, axis=1)
            for hist, indices in zip(histograms, nonempty, strict=True)
        ]
    )
    slots = np.concatenate(
        [
            indices + candidate * n_nodes * n_bins
            for candidate, indices in enumerate(nonempty)
        ]
    )
    bounds = np.searchsorted(slots, np.arange(len(histograms) * n_nodes + 1) * n_bins)
    offsets = bounds[:-1]
    sizes = np.diff(bounds)
    totals = np.tile(counts.T, len(histograms))
    weights[:, offsets[1:]] -= totals[:, :-1]
    left_counts = weights.cumsum(axis=1)
    purity = _weighted_purity(left_counts) + _weighted_purity(
        totals.repeat(sizes, axis=1) - left_counts
    )
    max_purity = np.maximum.reduceat(purity, offsets)
    best_candidate = max_purity.reshape(-1, n_nodes).argmax(axis=0)
    max_indices = np.flatnonzero(purity == max_purity.repeat(sizes))
    best = max_indices[
        np.searchsorted(
            max_indices, offsets[best_candidate * n_nodes + np.arange(n_nodes)]
        )
    ]
    parent_purity = _weighted_purity(counts.T)
    gain = purity[best] - parent_purity
    return (
        best_candidate,
        slots[best] % n_bins,
        np.where(gain > 1e-12 * parent_purity, gain, 0),
        left_counts[:, best].T,
    )


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Compute ``total * (1 - Gini impurity)`` for each column of class counts."""
    return np.einsum("cn,cn->n", counts, counts) / np.maximum(counts.sum(axis=0), 1)
