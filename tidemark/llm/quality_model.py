"""Quality classifier: a generalised additive model with pairwise interactions.

Every statistic has a look-up table over its bins, and so has each of the few
pairs that explain most of what single statistics leave. The tables are grown by
cyclic boosting: in every round each statistic in turn takes one small step, a
shallow tree over its own bins, so that no statistic takes credit for another.
A document's score is the sum of the table entries its bins point to, which
also says how much each statistic has added.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.batches import map_texts
from tidemark.llm.boosting import bin_numbers, chance, prior_margin, quantile_edges, slopes, step, worth
from tidemark.llm.document_stats import count_text, features, labelled_sample

#: Labelled documents that the tables are learned from, about.
SAMPLE = 20_000


def _shallow_tree(gradient: np.ndarray, curvature: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A step for each bin from a tree with at most ``leaves`` leaves over the bins."""
    spans = [(0, len(gradient))]
    for _ in range(leaves - 1):
        best, cut = 1e-9, None
        for a, b in spans:
            g, h = np.cumsum(gradient[a:b]), np.cumsum(curvature[a:b])
            gain = worth(g[:-1], h[:-1]) + worth(g[-1] - g[:-1], h[-1] - h[:-1]) - worth(g[-1], h[-1])
            if len(gain) and gain.max() > best:
                best, cut = gain.max(), (a, a + int(gain.argmax()) + 1, b)
        if cut:
            a, middle, b = cut
            spans.remove((a, b))
            spans += [(a, middle), (middle, b)]
    out = np.zeros(len(gradient))
    for a, b in spans:
        out[a:b] = step(gradient[a:b].sum(), curvature[a:b].sum())
    return out


def _four_corners(gradient: np.ndarray, curvature: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a two-way table along both sides: its gain, and a step for each cell."""
    g, h = (np.cumsum(np.cumsum(x, 0), 1) for x in (gradient, curvature))
    total = worth(g[-1, -1], h[-1, -1])
    corners = []
    for x in (g, h):
        inner, right, below = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1]
        corners.append([inner, right - inner, below - inner, x[-1, -1] - right - below + inner])
    gain = sum(worth(a, b) for a, b in zip(*corners)) - total
    out = np.zeros(gradient.shape)
    if not gain.size:
        return 0.0, out
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    halves = (slice(None, i + 1), slice(i + 1, None)), (slice(None, j + 1), slice(j + 1, None))
    for rows in halves[0]:
        for columns in halves[1]:
            out[rows, columns] = step(gradient[rows, columns].sum(), curvature[rows, columns].sum())
    return float(gain.max()), out


class AdditiveModel:
    """Look-up tables by bin for single statistics and for pairs of them."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 64,
                 pairs: int = 5, pair_rounds: int = 60, pair_bins: int = 12):
        self.base = prior_margin(labels)
        self.edges = quantile_edges(values, bins)
        self.pair_edges = quantile_edges(values, pair_bins)
        self.tables = [np.zeros(len(edges) + 1) for edges in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if not len(labels):
            return
        binned, coarse = bin_numbers(values, self.edges), bin_numbers(values, self.pair_edges)
        margin = np.full(len(labels), self.base)
        for _ in range(rounds):
            for table, at in zip(self.tables, binned.T):
                sums = [np.bincount(at, x, len(table)) for x in slopes(margin, labels)]
                change = rate * _shallow_tree(*sums)
                table += change
                margin += change[at]

        def sums_of(a: int, b: int) -> tuple[list[np.ndarray], np.ndarray]:
            shape = len(self.pair_edges[a]) + 1, len(self.pair_edges[b]) + 1
            at = coarse[:, a] * shape[1] + coarse[:, b]
            return [np.bincount(at, x, shape[0] * shape[1]).reshape(shape) for x in slopes(margin, labels)], at

        gains = {pair: _four_corners(*sums_of(*pair)[0])[0] for pair in combinations(range(values.shape[1]), 2)}
        for pair in sorted(gains, key=gains.get, reverse=True)[:pairs]:
            self.pairs[pair] = np.zeros([len(self.pair_edges[i]) + 1 for i in pair])
        for _ in range(pair_rounds):
            for pair, table in self.pairs.items():
                sums, at = sums_of(*pair)
                change = rate * _four_corners(*sums)[1]
                table += change
                margin += change.reshape(-1)[at]

    def score(self, values: np.ndarray) -> np.ndarray:
        """The chance that each row has label 1."""
        margin = np.full(len(values), self.base)
        for table, at in zip(self.tables, bin_numbers(values, self.edges).T):
            margin += table[at]
        coarse = bin_numbers(values, self.pair_edges)
        for (a, b), table in self.pairs.items():
            margin += table[coarse[:, a], coarse[:, b]]
        return chance(margin)


def learn_quality(df: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> AdditiveModel:
    """Tables that tell documents with ``label`` 1 from those with 0."""
    return AdditiveModel(*labelled_sample(df, labels, label, sample))


def score_quality(df: DataFrame, model: AdditiveModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The key and the ``score`` (0 to 1) of every text.

    Null and empty texts are scored as texts without words. If nothing was
    labelled, every text scores 0.5. Repeated rows are scored each, other
    columns are ignored, and an empty table gives an empty result.
    """
    return map_texts(df, lambda texts: {"score": model.score(features(count_text(texts)))}, "score double", id_column, text_column)
