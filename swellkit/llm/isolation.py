"""Finding unusual rows with a forest of random splits."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

#: Splits on the longest way through a tree: enough to tell 256 rows apart.
DEPTH = 8
#: Rows that go through all trees at a time.
ROWS_AT_ONCE = 4096


def usual_length(n: np.ndarray | float) -> np.ndarray:
    """The mean length of a failed search in a random binary tree of n rows, also between whole
    numbers."""
    n = np.maximum(np.asarray(n, float), 1.0)
    harmonic = np.log(n - 0.5) + np.euler_gamma + 1 / (24 * (n - 0.5) ** 2)
    return np.where(n > 1, np.maximum(2 * harmonic - 2 * (n - 1) / n, 0.0), 0.0)


@dataclass
class Forest:
    """Complete binary trees, one per row of each array. Node i splits ``features[i]`` at
    ``cuts[i]`` into nodes 2i + 1 and 2i + 2; where a way ends early, the rest of it only goes
    left. ``lengths`` holds the length of each way to the bottom."""

    features: np.ndarray
    cuts: np.ndarray
    lengths: np.ndarray

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """How early random splits part each row of ``x`` from the others: near 1 for unusual
        rows, under 0.5 for usual ones."""
        lengths = self.lengths[np.arange(len(self.features)), self.places(x, DEPTH)]
        return 2.0 ** (-lengths.mean(axis=1) / usual_length(2**DEPTH))

    def places(self, x: np.ndarray, depth: int) -> np.ndarray:
        """Where each row of ``x`` is in each tree after ``depth`` splits, from 0 at the left."""
        trees, rows = np.arange(len(self.features)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(depth):
            right = x[rows, self.features[trees, node]] >= self.cuts[trees, node]
            node = 2 * node + 1 + right
        return node - (2**depth - 1)


@dataclass
class Reached:
    """The rows at each place of each tree after some splits: how many are usual and unusual, and
    the lowest and highest value of each feature. Tables of several parts of the rows add up."""

    usual: np.ndarray
    unusual: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def nowhere(cls, trees: int, depth: int, features: int) -> Reached:
        places = trees * 2**depth
        return cls(np.zeros(places, np.int64), np.zeros(places, np.int64), np.full((features, places), np.inf), np.full((features, places), -np.inf))

    def add(self, forest: Forest, depth: int, x: np.ndarray, bad: np.ndarray) -> None:
        for start in range(0, len(x), ROWS_AT_ONCE):
            part, unusual = x[start : start + ROWS_AT_ONCE], bad[start : start + ROWS_AT_ONCE]
            place = forest.places(part, depth) + np.arange(len(forest.features)) * 2**depth
            self.usual += np.bincount(place[~unusual].ravel(), minlength=len(self.usual))
            self.unusual += np.bincount(place[unusual].ravel(), minlength=len(self.usual))
            for values, low, high in zip(part.T, self.low, self.high):
                values = np.repeat(values, place.shape[1])
                np.minimum.at(low, place.ravel(), values)
                np.maximum.at(high, place.ravel(), values)


def grow_over(reach: Callable[[Forest, int], Reached], trees: int = 100, seed: int = 1) -> Forest:
    """Trees over all rows, one split deeper at a time. ``reach`` tells which rows the splits made
    so far lead where.

    All usual rows together weigh as much as 255 rows at most, and all unusual ones as one. So a
    way ends where only unusual rows are left, however many are given.
    """
    draw = np.random.default_rng(seed)
    forest = Forest(np.zeros((trees, 2**DEPTH - 1), np.int64), np.full((trees, 2**DEPTH - 1), np.inf), np.zeros((trees, 2**DEPTH)))
    growing = np.ones((trees, 1), bool)
    for depth in range(DEPTH + 1):
        found = reach(forest, depth)
        if depth == 0:
            weights = [min(1.0, most / max(int(n[0]), 1)) for n, most in ((found.usual, 2**DEPTH - 1), (found.unusual, 1))]
        weight = (found.usual * weights[0] + found.unusual * weights[1]).reshape(trees, -1)
        low, high = (v.reshape(-1, *weight.shape) for v in (found.low, found.high))
        split = growing & (weight > 1) & (high > low).any(axis=0) & (depth < DEPTH)
        tree, place = np.nonzero(growing & ~split)
        forest.lengths[tree, place * 2 ** (DEPTH - depth)] = depth + usual_length(weight[tree, place])
        if depth == DEPTH:
            break
        tree, place = np.nonzero(split)
        low, high = low[:, tree, place], high[:, tree, place]
        feature = np.where(high > low, draw.random(low.shape), -1).argmax(axis=0)
        low, high = low[feature, np.arange(len(tree))], high[feature, np.arange(len(tree))]
        cut = low + draw.random(len(tree)) * (high - low)
        node = place + 2**depth - 1
        forest.features[tree, node], forest.cuts[tree, node] = feature, np.where(cut > low, cut, high)
        growing = np.repeat(split, 2, axis=1)
    return forest


def grow_forest(usual: np.ndarray, unusual: np.ndarray) -> Forest:
    """Trees over rows that are at hand."""
    x, bad = np.concatenate([usual, unusual]), np.arange(len(usual) + len(unusual)) >= len(usual)

    def reach(forest: Forest, depth: int) -> Reached:
        found = Reached.nowhere(len(forest.features), depth, x.shape[1])
        found.add(forest, depth, x, bad)
        return found

    return grow_over(reach)


def calibrate(scores: np.ndarray, bad: np.ndarray, rows: np.ndarray | int = 1, most_lost: float = 0.01) -> float:
    """The score above which rows are rejected: of all cuts that lose at most ``most_lost`` of
    the good rows, the one with the largest share of bad rows less the share of good ones.
    Each score stands for as many rows as ``rows`` says."""
    if not bad.any() or bad.all():
        return np.inf
    order = np.argsort(-scores, kind="stable")
    caught, lost = (np.cumsum((kind * rows)[order]) / (kind * rows).sum() for kind in (bad, ~bad))
    last = np.append(scores[order][1:] != scores[order][:-1], True)  # equal scores fall on one side
    gain = np.where(last & (lost <= most_lost), caught - lost, 0)
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return np.inf
    return float((scores[order][best] + (scores[order][best + 1] if best + 1 < len(scores) else 0)) / 2)
