"""Synthetic text generators and brute-force reference implementations for the similarity joins."""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np

# Three synthetic test languages, each with its own syllables.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "ol"],
    "bb": ["zür", "ich", "pf", "ein", "ung", "ße", "en"],
    "cc": ["да", "не", "ско", "ви", "ло", "ты", "ра"],
}


def words(pick: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(pick.choices(SYLLABLES[language], k=pick.randint(1, 4)))
        for _ in range(count)
    ]


def prose(pick: random.Random, count: int, language: str = "aa") -> str:
    return " ".join(words(pick, count, language))


def classes_of(
    ids: Sequence[int], adjacency: np.ndarray
) -> list[tuple[int, int, int, bool]]:
    """Find connected components and return (ID, degree, minimum ID in component, is minimum) for each node."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    labels = np.array(ids)
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        )
        if (new_labels == labels).all():
            return sorted(
                zip(
                    ids,
                    adjacency.sum(axis=1).tolist(),
                    labels.tolist(),
                    (labels == ids).tolist(),
                )
            )
        labels = new_labels
