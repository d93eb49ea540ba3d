"""Gradient-boosted trees over small tables of counts, applied as one SQL expression.

Candidates that look alike share a row of counts, so training works on as many rows as there are
combinations of feature values, however many candidates were counted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A leaf (``value``) or a split: ``feature <= limit`` goes to ``low``."""

    value: float = 0.0
    feature: str | None = None
    limit: int = 0
    low: Node | None = None
    high: Node | None = None

    def of(self, row: dict) -> float:
        if self.feature is None:
            return self.value
        return (self.low if row[self.feature] <= self.limit else self.high).of(row)

    def column(self, features: Column) -> Column:
        if self.feature is None:
            return F.lit(self.value)
        return F.when(features[self.feature] <= self.limit, self.low.column(features)).otherwise(
            self.high.column(features))


@dataclass(frozen=True)
class BoostedTrees:
    """Log-odds: a base value plus what each tree adds."""

    base: float
    trees: tuple[Node, ...]

    def of(self, row: dict) -> float:
        total = self.base  # added one by one like ``column``; sum() would round differently
        for tree in self.trees:
            total += tree.of(row)
        return total

    def column(self, features: Column) -> Column:
        """The log-odds as a column over a struct of the features."""
        total = F.lit(self.base)
        for tree in self.trees:
            total = total + tree.column(features)
        return total


def _tree(rows, features, depth: int, rate: float) -> Node:
    """``rows`` are ``(features, gradient, curvature)``; leaves hold damped Newton steps."""
    def gain(g, h):
        return g * g / (h + 1.0)

    g, h = sum(r[1] for r in rows), sum(r[2] for r in rows)
    best = (1e-6, None, 0)
    for name in features if depth else ():
        sums: dict[int, list[float]] = {}
        for row, a, b in rows:
            s = sums.setdefault(row[name], [0.0, 0.0])
            s[0] += a
            s[1] += b
        left_g = left_h = 0.0
        for value in sorted(sums)[:-1]:
            left_g += sums[value][0]
            left_h += sums[value][1]
            won = gain(left_g, left_h) + gain(g - left_g, h - left_h) - gain(g, h)
            if won > best[0]:
                best = (won, name, value)
    if best[1] is None:
        return Node(value=rate * g / (h + 1.0))
    _, name, limit = best
    return Node(feature=name, limit=limit,
                low=_tree([r for r in rows if r[0][name] <= limit], features, depth - 1, rate),
                high=_tree([r for r in rows if r[0][name] > limit], features, depth - 1, rate))


def boost(counts: Sequence[tuple[dict, int, int]], features: Sequence[str], trees: int = 12, depth: int = 3,
          rate: float = 0.5) -> BoostedTrees:
    """Fit to ``(features, positives, total)`` rows with whole-number features."""
    positives, total = sum(p for _, p, _ in counts), sum(n for _, _, n in counts)
    base = math.log((positives + 0.5) / (total - positives + 0.5))
    scores, found = [base] * len(counts), []
    for _ in range(trees):
        rows = []
        for (row, p, n), s in zip(counts, scores, strict=True):
            q = 1 / (1 + math.exp(-s))
            rows.append((row, p - n * q, n * q * (1 - q)))
        tree = _tree(rows, features, depth, rate)
        found.append(tree)
        scores = [max(-30.0, min(30.0, s + tree.of(row))) for (row, _, _), s in zip(counts, scores, strict=True)]
    return BoostedTrees(base, tuple(found))


def threshold(model: BoostedTrees, counts: Sequence[tuple[dict, int, int]], precision: float) -> float:
    """The lowest log-odds at which the given rows, best first, still reach ``precision``.

    One negative is counted in advance, so a few lucky rows do not open the gate; if no cut reaches
    the precision, the threshold is infinite.
    """
    ranked = sorted(((model.of(row), p, n) for row, p, n in counts), key=lambda x: -x[0])
    best, positives, total = math.inf, 0, 1
    for k, (score, p, n) in enumerate(ranked):
        positives += p
        total += n
        if positives >= precision * total and (k + 1 == len(ranked) or ranked[k + 1][0] < score):
            best = score
    return best
