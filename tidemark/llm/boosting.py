"""What both boosted models share: quantile bins, the logistic loss and the gain of a cut."""

from __future__ import annotations

import numpy as np

#: Keeps leaves with little evidence near zero.
SHRINKAGE = 1.0


def quantile_edges(values: np.ndarray, bins: int) -> list[np.ndarray]:
    """Up to ``bins - 1`` cut points for each column; a value above k of them is in bin k."""
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(column, cuts, method="lower")) if len(column) else np.zeros(0) for column in values.T]


def bin_numbers(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value, column by column."""
    return np.column_stack([np.searchsorted(cuts, column, side="left") for cuts, column in zip(edges, values.T)])


def chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def prior_margin(labels: np.ndarray) -> float:
    """The log-odds of label 1 before anything is known of a document."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def slopes(margin: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the logistic loss."""
    p = chance(margin)
    return p - labels, np.maximum(p * (1 - p), 1e-6)


def step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return -gradient / (curvature + SHRINKAGE)


def worth(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """How much the loss falls if rows with these sums take their best step."""
    return gradient**2 / (curvature + SHRINKAGE)
