"""Quality rules: fixed limits, then gradient-boosted trees over document statistics.

The trees are learned from a bounded labelled sample and flattened into arrays
of nodes, level by level, so that a batch of documents is scored by a few array
look-ups for each tree. Chosen statistics are monotonic: more symbols or more
repetition never make a document better.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.batches import map_texts
from tidemark.llm.boosting import bin_numbers, chance, prior_margin, quantile_edges, slopes, step, worth
from tidemark.llm.document_stats import FEATURES, count_text, features, labelled_sample

#: Labelled documents that the trees are learned from, about.
SAMPLE = 20_000
#: Statistics that may only lower (-1) or raise (1) the verdict as they grow.
MONOTONIC = {"symbols_per_word": -1, "duplicate_lines_per_word": -1, "repeated_words": -1}

MIN_WORDS = 50
MAX_REPEATED = 0.5


class BoostedTrees:
    """Complete binary trees: node n of a tree has the children 2n + 1 and 2n + 2."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
                 rate: float = 0.25, bins: int = 64):
        self.depth = depth
        self.base = prior_margin(labels)
        inner = 2**depth - 1
        self.feature = np.zeros((trees, inner), np.int64)
        self.threshold = np.full((trees, inner), np.inf)
        self.leaf = np.zeros((trees, inner + 1))
        edges = quantile_edges(values, bins)
        binned = bin_numbers(values, edges)
        margin = np.full(len(labels), self.base)
        for tree in range(trees if len(labels) else 0):
            gradient, curvature = slopes(margin, labels)
            node = np.zeros(len(labels), np.int64)
            limits = {0: (-np.inf, np.inf)}
            for number in range(inner):
                rows = np.flatnonzero(node == number)
                low, high = limits[number]
                limits[2 * number + 1] = limits[2 * number + 2] = (low, high)
                cut = self._best_cut(binned[rows], gradient[rows], curvature[rows], edges, directions, low, high)
                if cut:
                    column, place, left, right = cut
                    self.feature[tree, number], self.threshold[tree, number] = column, edges[column][place]
                    middle = (left + right) / 2
                    if directions[column] > 0:
                        limits[2 * number + 1], limits[2 * number + 2] = (low, middle), (middle, high)
                    elif directions[column] < 0:
                        limits[2 * number + 1], limits[2 * number + 2] = (middle, high), (low, middle)
                    node[rows] = 2 * number + 1 + (binned[rows, column] > place)
                else:
                    node[rows] = 2 * number + 1
            leaf = node - inner
            sums = [np.bincount(leaf, x, inner + 1) for x in (gradient, curvature)]
            bounds = np.array([limits[inner + i] for i in range(inner + 1)])
            self.leaf[tree] = rate * np.clip(step(*sums), bounds[:, 0], bounds[:, 1])
            margin += self.leaf[tree][leaf]

    @staticmethod
    def _best_cut(binned, gradient, curvature, edges, directions, low, high):
        """(column, cut, left step, right step) with the greatest gain that keeps the directions."""
        best, found = 1e-6, None
        whole = worth(gradient.sum(), curvature.sum())
        for column, cuts in enumerate(edges):
            if not len(cuts):
                continue
            left = [np.cumsum(np.bincount(binned[:, column], x, len(cuts) + 1))[:-1] for x in (gradient, curvature)]
            right = [x.sum() - part for x, part in zip((gradient, curvature), left)]
            steps = np.clip(step(*left), low, high), np.clip(step(*right), low, high)
            gain = worth(*left) + worth(*right) - whole
            gain[(steps[1] - steps[0]) * directions[column] < 0] = -np.inf
            place = int(gain.argmax())
            if gain[place] > best:
                best, found = gain[place], (column, place, float(steps[0][place]), float(steps[1][place]))
        return found

    def score(self, values: np.ndarray) -> np.ndarray:
        """The chance that each row has label 1."""
        margin, rows = np.full(len(values), self.base), np.arange(len(values))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(values), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (values[rows, feature[node]] > threshold[node])
            margin += leaf[node - len(feature)]
        return chance(margin)


def learn_rules(df: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> BoostedTrees:
    """Trees that tell documents with ``label`` 1 from those with 0."""
    values, known = labelled_sample(df, labels, label, sample)
    return BoostedTrees(values, known, [MONOTONIC.get(name, 0) for name in FEATURES])


def apply_rules(
    df: DataFrame, trees: BoostedTrees, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The key, the counts behind the fixed limits, and the verdict on every text.

    ``base_failed``: fewer than 50 words, or over half of them in repeated runs
    of three. ``kept``: not failed, and the trees' ``score`` reaches
    ``threshold``. Null and empty texts have no words and fail. If nothing was
    labelled, the trees keep everything. Repeated rows are judged each, other
    columns are ignored, and an empty table gives an empty result.
    """

    def judge(texts: list[bytes | None]) -> dict[str, object]:
        counts = count_text(texts)
        score = trees.score(features(counts))
        failed = (counts["words"] < MIN_WORDS) | (counts["repeated_words"] > MAX_REPEATED * counts["words"])
        return {
            "n_words": counts["words"],
            "word_chars": counts["code_points"],
            "n_symbols": counts["symbols"],
            "n_dup_lines": counts["duplicate_lines"],
            "n_repeat_words": counts["repeated_words"],
            "base_failed": failed,
            "score": score,
            "kept": ~failed & (score >= threshold),
        }

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, score double, kept boolean"
    )
    return map_texts(df, judge, fields, id_column, text_column)
