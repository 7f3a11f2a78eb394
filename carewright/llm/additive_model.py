"""A generalised additive model with pairwise interactions, for a yes-or-no label.

Features are cut into bins.  Boosting goes round the features again and again; each time a
tree of at most four leaves corrects a little of what is still wrong, and adds to the
feature's lookup table.  Then the pairs of features that explain most of the rest get tables
of their own.  A prediction only adds table entries, one for each feature and pair, so what the
model thinks of a feature can be read off its table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 64
COARSE = 8  # bins a side in the tables of pairs
RATE = 0.1
PENALTY = 5.0


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    base: float
    tables: np.ndarray  # features x BINS
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        """Bin numbers, features x rows."""
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, x.T)])

    def raw(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(bins.shape[1], self.base)
        for table, b in zip(self.tables, bins):
            out += table[b]
        for (i, j), table in self.pairs.items():
            out += table[bins[i] * COARSE // BINS, bins[j] * COARSE // BINS]
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of yes for rows of features."""
        return 1 / (1 + np.exp(-self.raw(self.bins(x)))) if len(x) else np.zeros(0)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain of the best cut of a row of bins, and the first bin right of it."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = gl**2 / (hl + PENALTY) + (g.sum() - gl) ** 2 / (h.sum() - hl + PENALTY) - g.sum() ** 2 / (h.sum() + PENALTY)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """What a tree of that depth over a row of bins adds to each bin."""
    gain, cut = _split(g, h) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), -g.sum() / (h.sum() + PENALTY))
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and additions of the best cross-shaped cut of a two-way table."""
    best, out = 0.0, np.zeros_like(g)
    for i in range(1, len(g)):
        for j in range(1, len(g)):
            parts = [(slice(*a), slice(*b)) for a in ((0, i), (i, None)) for b in ((0, j), (j, None))]
            sums = [(g[p].sum(), h[p].sum() + PENALTY) for p in parts]
            if (gain := sum(a * a / b for a, b in sums)) > best:
                best = gain
                for p, (a, b) in zip(parts, sums):
                    out[p] = -a / b
    return best, out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, n_pairs: int = 4) -> AdditiveModel:
    """Learn from rows of features and labels of 0 and 1; missing values count as 0."""
    x, n = np.nan_to_num(x), max(len(x), 1)
    grid = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(c, grid)) if len(x) else np.zeros(0) for c in x.T]
    start = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    model = AdditiveModel(edges, float(start), np.zeros((x.shape[1], BINS)))
    if not 0 < y.sum() < len(y):
        return model
    bins = model.bins(x)
    raw = np.full(n, model.base)
    gradients = lambda: ((p := 1 / (1 + np.exp(-raw))) - y, p * (1 - p))
    for _ in range(rounds):
        for table, b in zip(model.tables, bins):
            g, h = gradients()
            step = RATE * _tree(np.bincount(b, g, BINS), np.bincount(b, h, BINS))
            table += step
            raw += step[b]
    cells = {(i, j): bins[i] * COARSE // BINS * COARSE + bins[j] * COARSE // BINS for i, j in combinations(range(len(bins)), 2)}
    table_of = lambda c, w: np.bincount(c, w, COARSE * COARSE).reshape(COARSE, COARSE)
    g, h = gradients()
    gains = {pair: _quadrants(table_of(c, g), table_of(c, h))[0] for pair, c in cells.items()}
    chosen = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pairs = {pair: np.zeros((COARSE, COARSE)) for pair in chosen}
    for _ in range(rounds // 5):
        for pair in chosen:
            g, h = gradients()
            step = RATE * _quadrants(table_of(cells[pair], g), table_of(cells[pair], h))[1]
            model.pairs[pair] += step
            raw += step.ravel()[cells[pair]]
    return model
