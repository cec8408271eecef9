"""Learn a partitioning of a vector space from a bounded sample and its k-NN graph (Dong et al., 2020).

The graph is split into balanced partitions with a small edge cut. A softmax classifier then generalises those
partitions to all vectors. It is trained on the partitions of each vector's neighbours as soft labels, so it predicts
which partitions are likely to contain a query's neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# The most that a partition may grow or shrink, as a fraction of the mean partition size.
MAX_IMBALANCE = 0.1

_SEEDING_PASSES = 8
_REFINING_PASSES = 10

_TRAINING_STEPS = 300
_BATCH_ROWS = 512
_LEARNING_RATE = 0.05

# Standardised components are clipped to this limit, so that an outlier cannot overflow or dominate the classifier.
_CLIP_LIMIT = 100.0


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps vectors to partitions. The last row of `weights` holds the intercepts."""

    centre: np.ndarray
    spread: float
    weights: np.ndarray

    @property
    def parts(self) -> int:
        return self.weights.shape[1]

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return (
            _standardise(vectors, self.centre, self.spread) @ self.weights[:-1]
            + self.weights[-1]
        )

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def train_router(
    sample: np.ndarray, neighbours: np.ndarray, num_partitions: int, seed: int = 0
) -> Router:
    """Fit a router to `sample`, where `neighbours[i]` holds the indices of row i's nearest neighbours."""
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    deviations = np.abs(sample - centre).mean(axis=1)
    spread = float(np.median(deviations[deviations > 0])) if deviations.any() else 1.0
    points = _standardise(sample, centre, spread).astype(np.float32)
    labels = partition_graph(points, neighbours, num_partitions, rng)
    targets = _count_edges_by_partition(
        *_to_edge_list(neighbours), labels, num_partitions
    )
    targets[np.arange(len(points)), labels] += 1
    return Router(
        centre,
        spread,
        _fit_softmax(points, targets / targets.sum(axis=1, keepdims=True), rng),
    )


def partition_graph(
    points: np.ndarray,
    neighbours: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign nodes to balanced partitions: start from k-means, then move nodes to where most of their edges lead."""
    mean_size = len(points) / num_partitions
    min_size = math.floor(mean_size * (1 - MAX_IMBALANCE))
    max_size = math.ceil(mean_size * (1 + MAX_IMBALANCE))
    labels = _init_partitions(points, num_partitions, rng)
    nodes = np.arange(len(points))
    src, dst = _to_edge_list(neighbours)
    src, dst = np.append(src, dst), np.append(dst, src)
    for _ in range(_REFINING_PASSES):
        edge_counts = _count_edges_by_partition(src, dst, labels, num_partitions)
        best_labels = edge_counts.argmax(axis=1)
        sizes = np.bincount(labels, minlength=num_partitions)
        gains = edge_counts[nodes, best_labels] - edge_counts[nodes, labels]
        # Move only a random subset: if all nodes moved at once, neighbours would keep swapping partitions.
        to_move = np.flatnonzero((gains > 0) & (rng.random(len(nodes)) < 0.5))
        to_move = to_move[
            _select_within_capacity(
                best_labels[to_move], gains[to_move], max_size - sizes
            )
        ]
        to_move = to_move[
            _select_within_capacity(labels[to_move], gains[to_move], sizes - min_size)
        ]
        labels[to_move] = best_labels[to_move]
    return labels


def _standardise(vectors: np.ndarray, centre: np.ndarray, spread: float) -> np.ndarray:
    return (
        np.clip(vectors - centre, -_CLIP_LIMIT * spread, _CLIP_LIMIT * spread) / spread
    )


def _to_edge_list(neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.repeat(np.arange(len(neighbours)), neighbours.shape[1]),
        neighbours.ravel(),
    )


def _count_edges_by_partition(
    src: np.ndarray, dst: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Count the edges from each node into each partition."""
    edge_counts = np.zeros((len(labels), num_partitions), np.float32)
    np.add.at(edge_counts, (src, labels[dst]), 1)
    return edge_counts


def _select_within_capacity(
    groups: np.ndarray, priority: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Return the indices of the highest-priority items in each group, up to `capacity[group]` per group."""
    order = np.lexsort((-priority, groups))
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups)
        < capacity[sorted_groups]
    ]


def _init_partitions(
    points: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Run capacity-constrained k-means, assigning each point to the nearest cluster that is not full."""
    centroids = points[rng.choice(len(points), num_partitions, replace=False)]
    for _ in range(_SEEDING_PASSES):
        scores = points @ centroids.T - (centroids**2).sum(axis=1) / 2
        labels = np.full(len(points), -1)
        capacity = np.full(num_partitions, math.ceil(len(points) / num_partitions))
        while len(unassigned := np.flatnonzero(labels < 0)):
            masked_scores = np.where(capacity > 0, scores[unassigned], -np.inf)
            best_labels = masked_scores.argmax(axis=1)
            selected = _select_within_capacity(
                best_labels, masked_scores.max(axis=1), capacity
            )
            labels[unassigned[selected]] = best_labels[selected]
            capacity -= np.bincount(best_labels[selected], minlength=num_partitions)
        for partition in np.unique(labels):
            centroids[partition] = points[labels == partition].mean(axis=0)
    return labels


def _fit_softmax(
    points: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Minimise the cross-entropy with Adam, decaying the learning rate linearly to zero."""
    inputs = np.column_stack([points, np.ones(len(points), np.float32)])
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(inputs), size=_BATCH_ROWS)
        logits = inputs[batch] @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            inputs[batch].T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch])
            / _BATCH_ROWS
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        weights -= (
            learning_rate
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    return weights.astype(np.float64)
