"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Scores are inner products of vectors cut to whole numbers, so they are exact and
ties are real. Anchors are scored against blocks of vectors. Within a block they
form a spanning tree of shortest distances, and are taken from the root down: a
vector scores with an anchor what it scores with the anchor's parent, give or
take the distance between the two anchors times the vector's length. Only
vectors whose bounds reach the scores that are asked for are scored anew.

Two passes over the blocks find first each anchor's positives, and then the
negatives in the window below each positive's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.vector_blocks import matrix, meet_in_blocks, usable
from tidemark.session import materialize

#: Numbers in a block of anchors and in a block of vectors; a task holds the bounds of all pairs of the two.
ANCHOR_VALUES = 1 << 15
ROW_VALUES = 1 << 20
#: Squared lengths from here on could make sums of products inexact in double precision.
INEXACT = 2.0**53


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """Anchors from the root down, each with its parent (-1 for the root) and its distance from it."""
    squares = (anchors**2).sum(axis=1)
    near, parent = np.full(len(anchors), np.inf), np.full(len(anchors), -1)
    near[0] = 0.0
    order, waiting = [], np.ones(len(anchors), bool)
    for _ in range(len(anchors)):
        at = int(np.argmin(np.where(waiting, near, np.inf)))
        order.append((at, int(parent[at]), float(near[at])))
        waiting[at] = False
        distance = np.sqrt(np.maximum(squares + squares[at] - 2 * anchors @ anchors[at], 0))
        closer = waiting & (distance < near)
        near[closer], parent[closer] = distance[closer], at
    return order


class BoundedScores:
    """Scores of a block's vectors with one anchor after the other, exact only where they are asked for."""

    def __init__(self, anchors: np.ndarray, vectors: np.ndarray) -> None:
        self.anchors, self.vectors = anchors, vectors
        self.lengths = np.sqrt((vectors**2).sum(axis=1))
        self.rescored = 0

    def walk(self) -> Iterator[int]:
        """The anchors in turn; ``low`` and ``high`` then bound the scores with the present one."""
        tree = spanning_tree(self.anchors)
        children = np.bincount([parent + 1 for _, parent, _ in tree], minlength=len(tree) + 1)[1:]
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for self.at, parent, distance in tree:
            if parent < 0:
                self.low = np.full(len(self.vectors), -np.inf)
                self.high = -self.low
            else:
                slack = distance * self.lengths * (1 + 1e-9) + 1e-6  # for what rounding may take from either
                low, high = bounds[parent]
                self.low, self.high = low - slack, high + slack
                children[parent] -= 1
                if not children[parent]:
                    del bounds[parent]
            yield self.at
            if children[self.at]:
                bounds[self.at] = self.low, self.high

    def exact(self, wanted: np.ndarray) -> np.ndarray:
        """The scores of the vectors at ``wanted``, which their bounds then equal."""
        scores = self.vectors[wanted] @ self.anchors[self.at]
        self.low[wanted] = self.high[wanted] = scores
        self.rescored += len(wanted)
        return scores


def top_scores(bounded: BoundedScores, among: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best of the vectors at ``among``."""
    if len(among) > k:
        reached = np.partition(bounded.low[among], -k)[-k]
        among = among[bounded.high[among] >= reached]
    scores = bounded.exact(among)
    order = np.lexsort((ids[among], -scores))[:k]
    return among[order], scores[order]


def mine_hard_negatives(
    df: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best negatives that score a little below the positive.

    ``is_anchor`` is a condition on ``df`` that picks the anchors. Scores are
    inner products of vectors whose components are multiplied by ``scale`` and
    cut down to whole numbers. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores. Negatives have another label and
    a score within ``window``, in hundredths of the positive's score. Ties go to
    the smaller id; where fewer rows fit, all are returned. One row each:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without id, label or vector take no part, nor do vectors that hold null
    or non-finite numbers or are, scaled, longer than 2**26.5, where scores would
    not be exact. Of anchors that share an id only the least counts, and rows
    with the anchor's id are neither positives nor negatives. Only vectors of
    equal length are compared.
    """
    vector, named = F.col(vector_column), F.col(id_column).isNotNull() & F.col(label_column).isNotNull()
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double"))
    exact = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < INEXACT
    rows = df.where(usable(vector) & named).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), whole.alias("vector"), F.expr(is_anchor).alias("anchor")
    )
    rows = materialize(rows.where(exact), "whole_vectors")
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("least")).select("id", "least.*")
    rows = rows.drop("anchor")
    kind = rows.schema["id"].dataType.simpleString()

    def per_anchor(find, columns: str):
        """A step over two blocks that yields, anchor by anchor, what ``find`` returns."""
        arrow = to_arrow_schema(T.StructType.fromDDL(columns))

        def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            if not anchors.num_rows or not rows.num_rows:
                return arrow.empty_table()
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            bounded = BoundedScores(matrix(anchors["vector"]), matrix(rows["vector"]))
            own = anchors.drop_columns(["vector"]).to_pylist()
            tables = [pa.table(find(own[at], bounded, ids, labels)) for at in bounded.walk()]
            return pa.concat_tables([t.select(arrow.names).cast(arrow) for t in tables])

        return run

    def find_positives(anchor: dict, bounded: BoundedScores, ids: np.ndarray, labels: np.ndarray) -> dict:
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        at, scores = top_scores(bounded, same, ids, positives)
        return {"anchor_id": [anchor["id"]] * len(at), "positive_id": ids[at], "positive_score": scores}

    def find_negatives(anchor: dict, bounded: BoundedScores, ids: np.ndarray, labels: np.ndarray) -> dict:
        others = (labels != anchor["label"]) & (ids != anchor["id"])
        marks = np.array([p["positive_score"] for p in anchor["positives"]], float)
        least, most = (share * marks for share in window)  # in hundredths, as whole numbers
        open_ = least <= most
        low, high = (least[open_].min(), most[open_].max()) if open_.any() else (1.0, 0.0)
        at = np.flatnonzero(others & (100 * bounded.high >= low) & (100 * bounded.low <= high))
        scores = bounded.exact(at)
        order = np.lexsort((ids[at], -scores))
        at, scores = at[order], scores[order]
        found = [np.flatnonzero((100 * scores >= a) & (100 * scores <= b))[:negatives] for a, b in zip(least, most)]
        picked = np.concatenate(found)
        place = np.repeat(np.arange(len(found)), [len(f) for f in found]).tolist()
        return {
            "anchor_id": [anchor["id"]] * len(picked), "positive_id": [anchor["positives"][i]["positive_id"] for i in place],
            "positive_score": marks[place], "negative_id": ids[at[picked]], "negative_score": scores[picked],
        }

    def step(anchors: DataFrame, find, columns: str) -> DataFrame:
        return meet_in_blocks(anchors, rows, per_anchor(find, columns), columns, ANCHOR_VALUES, ROW_VALUES)

    def best(found: DataFrame, group: list[str], side: str, k: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(f"{side}_score"), f"{side}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    columns = f"anchor_id {kind}, positive_id {kind}, positive_score long"
    chosen = best(step(anchors, find_positives, columns), ["anchor_id"], "positive", positives)
    listed = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")  # at most as many as asked for
    )
    asked = materialize(anchors.join(listed, "id"), "anchors")
    found = step(asked, find_negatives, f"{columns}, negative_id {kind}, negative_score long")
    ranked = best(found, ["anchor_id", "positive_id", "positive_score"], "negative", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
