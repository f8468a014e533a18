"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

The rows of a block are packed into an R-tree: sorted and tiled by one coordinate after another, so
that each leaf holds rows that lie together. The bounding box of a leaf, or of several, gives an
interval for every coordinate, and so one for the inner product with an anchor. A queue opens the
boxes with the highest possible score first. Boxes outside the wanted scores, or strictly below the
last row found, are never opened.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwise.llm.vector_blocks import BLOCK, matrix, quantized, search_blocks
from linkwise.session import materialize

POSITIVES = 5
NEGATIVES = 10
#: A hard negative's score, in percent of the positive's.
WINDOW = (30, 90)
LEAF = 128
FANOUT = 8
#: Coordinates by which rows are tiled, those that vary most.
TILED = 3


def tiled(values: np.ndarray, rows: np.ndarray, axes: list[int]) -> np.ndarray:
    """``rows`` in an order that keeps rows near in ``axes`` in the same leaf (sort-tile-recursive packing)."""
    rows = rows[np.argsort(values[rows, axes[0]], kind="stable")]
    leaves = -(-len(rows) // LEAF)
    if len(axes) == 1 or leaves <= 1:
        return rows
    slabs = int(np.ceil(leaves ** (1 / len(axes))))
    step = -(-leaves // slabs) * LEAF
    return np.concatenate([tiled(values, rows[a:a + step], axes[1:]) for a in range(0, len(rows), step)])


class PackedTree:
    """``boxes`` has the lowest and highest coordinates of every level's nodes, leaves first; nodes ``FANOUT`` i and following belong to node i above."""

    def __init__(self, values: np.ndarray):
        axes = np.argsort(-values.std(axis=0), kind="stable")[:TILED].tolist()
        self.rows = tiled(values, np.arange(len(values)), axes) if axes else np.arange(len(values))
        self.values = values[self.rows]
        low = high = self.values
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []
        step = LEAF
        while not self.boxes or len(low) > 1:
            starts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.boxes.append((low, high))
            step = FANOUT

    def intervals(self, query: np.ndarray) -> list[tuple[list[int], list[int]]]:
        """The lowest and highest inner product that each box allows, by level."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        return [((low @ up + high @ down).tolist(), (high @ up + low @ down).tolist()) for low, high in self.boxes]


class Search:
    """Best rows of a tree for one anchor; scores of leaves are kept for the next window."""

    def __init__(self, tree: PackedTree, ids: np.ndarray, allowed: np.ndarray, query: np.ndarray):
        self.tree, self.query = tree, query
        self.ids, self.allowed = ids[tree.rows], allowed[tree.rows]
        self.intervals = tree.intervals(query)
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def leaf(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if i not in self.leaves:
            part = slice(i * LEAF, (i + 1) * LEAF)
            fit = self.allowed[part]
            self.leaves[i] = self.tree.values[part][fit] @ self.query, self.ids[part][fit]
        return self.leaves[i]

    def best(self, most: int, low: float = -np.inf, high: float = np.inf) -> list[tuple[int, int]]:
        """Score and id of the ``most`` highest allowed rows with a score from ``low`` to ``high``; ties go to the smaller id."""
        top = len(self.intervals) - 1
        found: list[tuple[int, int]] = []  # negative scores, so that the best come first
        queue = [(-self.intervals[top][1][i], top, i) for i in range(len(self.intervals[top][0]))]
        heapq.heapify(queue)
        while queue:
            bound, level, i = heapq.heappop(queue)
            if -bound < low or len(found) == most and bound > found[-1][0]:
                break
            if self.intervals[level][0][i] > high:
                continue
            if level:
                below = self.intervals[level - 1][1]
                for child in range(i * FANOUT, min(len(below), (i + 1) * FANOUT)):
                    heapq.heappush(queue, (-below[child], level - 1, child))
                continue
            scores, ids = self.leaf(i)
            fit = (scores >= (low if len(found) < most else max(low, -found[-1][0]))) & (scores <= high)
            if fit.any():
                found = heapq.nsmallest(most, [*found, *zip((-scores[fit]).tolist(), ids[fit].tolist(), strict=True)])
        return [(-s, i) for s, i in found]


def columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, PackedTree]:
    return rows["id"].to_numpy(), rows["label"].to_numpy(), PackedTree(matrix(rows))


def find_positives(most: int, anchors: pa.Table, rows: pa.Table) -> Iterator[list[tuple]]:
    ids, labels, tree = columns(rows)
    for anchor, label, query in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors), strict=True):
        found = Search(tree, ids, (labels == label) & (ids != anchor), query).best(most)
        yield [(anchor, i, score) for score, i in found]


def find_negatives(most: int, window: tuple[int, int], anchors: pa.Table, rows: pa.Table) -> Iterator[list[tuple]]:
    ids, labels, tree = columns(rows)
    for anchor, label, positives, query in zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")), matrix(anchors), strict=True):
        search = Search(tree, ids, labels != label, query)
        for positive in positives:
            score = positive["score"]
            low, high = -(-window[0] * score // 100), window[1] * score // 100
            yield [(anchor, positive["id"], score, i, s) for s, i in search.best(most, low, high)]


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, block: int = BLOCK) -> DataFrame:
    """Hard negatives of every row where ``anchors`` (a condition on ``id``) holds.

    Scores are inner products of components floor(256 x). An anchor's positives are the ``positives`` other rows of its
    label with the highest scores. For each of them come the ``negatives`` highest rows of other labels whose score lies
    within ``window`` percent of the positive's, both ends included: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the smaller id. The search is exact.

    Rows take no part if the id, label or vector is null, or a component is null, not finite, or beyond 2^18. Only
    vectors of the same length are compared. An anchor's own id is never a positive. Of repeated ids every row can be
    found, while the one with the smallest vector is the anchor. Empty tables give an empty result.
    """
    labelled = vectors.select(F.col(id_col).alias("__id"), F.col(vector_col).alias("__vector"), F.col(label_col).cast("long").alias("label"))
    rows = quantized(labelled.where("label IS NOT NULL"), "__id", "__vector", "label")
    asked = rows.where(anchors).groupBy("id").agg(F.min(F.struct("vector", "label")).alias("a")).select("id", "a.vector", "a.label")
    found = search_blocks(asked, rows, lambda a, b: find_positives(positives, a, b), "anchor_id long, id long, score long", block)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
    found = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))  # few for each anchor
    asked = materialize(asked.join(found, "id"), "positives")
    found = search_blocks(asked, rows, lambda a, b: find_negatives(negatives, window, a, b),
                          "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", block)
    best = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
