"""Gradient-boosted trees for a yes-or-no question, in numpy, for small tables of features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Depth-two trees fitted to the logistic loss, with calibrated probabilities."""

    rounds: int = 60
    rate: float = 0.3
    penalty: float = 1.0
    trees: list[tuple] = field(default_factory=list)
    start: float = 0.0
    calibration: tuple[float, float] = (1.0, 0.0)

    def _split(self, x, slope, bend, rows):
        """The best (gain, feature, threshold) for these rows."""
        total = slope[rows].sum() ** 2 / (bend[rows].sum() + self.penalty)
        best = (1e-9, 0, np.inf)
        for j in range(x.shape[1]):
            values = x[rows, j]
            for cut in np.unique(np.quantile(values, np.linspace(0.05, 0.95, 12))):
                left = values <= cut
                a, b = slope[rows][left], bend[rows][left]
                rest = slope[rows].sum() - a.sum(), bend[rows].sum() - b.sum()
                gain = a.sum() ** 2 / (b.sum() + self.penalty) + rest[0] ** 2 / (rest[1] + self.penalty) - total
                if gain > best[0]:
                    best = (gain, j, cut)
        return best

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fits on four fifths of the rows and calibrates on the rest."""
        held = np.random.default_rng(1).random(len(y)) < 0.2
        mean = np.clip(y[~held].mean(), 0.01, 0.99)
        self.start = float(np.log(mean / (1 - mean)))
        a, b = x[~held], y[~held]
        score = np.full(len(b), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            slope, bend = b - p, p * (1 - p)
            _, j, cut = self._split(a, slope, bend, np.arange(len(b)))
            tree = [j, cut]
            step = np.zeros(len(b))
            for side in (a[:, j] <= cut, a[:, j] > cut):
                rows = np.flatnonzero(side)
                _, k, at = self._split(a, slope, bend, rows) if len(rows) else (0, 0, np.inf)
                leaves = []
                for part in (rows[a[rows, k] <= at], rows[a[rows, k] > at]):
                    leaf = self.rate * slope[part].sum() / (bend[part].sum() + self.penalty)
                    step[part] = leaf
                    leaves.append(float(leaf))
                tree += [k, at, *leaves]
            self.trees.append(tuple(tree))
            score += step
        self._calibrate(self.scores(x[held]), y[held])
        return self

    def _calibrate(self, score: np.ndarray, y: np.ndarray) -> None:
        """Logistic regression of the answer on the score; targets are drawn in, so it stays finite."""
        yes, no = y.sum(), (1 - y).sum()
        want = np.where(y > 0, (yes + 1) / (yes + 2), 1 / (no + 2))
        w, c = 1.0, 0.0
        for _ in range(500):
            d = want - 1 / (1 + np.exp(-(w * score + c)))
            w, c = w + 0.05 * float((d * score).mean()), c + 0.05 * float(d.mean())
        self.calibration = (w, c)

    def scores(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        for j, cut, k, at, low, high, m, to, less, more in self.trees:
            out += np.where(x[:, j] <= cut, np.where(x[:, k] <= at, low, high), np.where(x[:, m] <= to, less, more))
        return out

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        w, c = self.calibration
        return 1 / (1 + np.exp(-(w * self.scores(x) + c)))
