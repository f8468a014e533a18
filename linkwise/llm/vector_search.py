"""Nearest neighbours by cosine, through binary codes with a multi-index.

Vectors turn into binary codes by a learnt rotation that keeps them near the corners of a cube
(iterative quantization). A code is split into substrings of eight bits, each with its own index.
If two codes differ in at most r bits, some substring differs in at most r / substrings of them, so
looking up all such values of every substring finds every code within the radius. Those are ranked
by their original vectors.

Queries and candidates meet block by block: no task holds more than one block of each, and a query
leaves a block with its few best candidates only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEAREST = 5
#: Vectors that the rotation and the radius are learnt from, chosen by a hash.
SAMPLE = 6000
PROBES = 300
#: Share of true neighbours in the sample that the radius must reach. Whole tables are denser, so their neighbours lie nearer.
REACHED = 0.995
BLOCK = 16_384
BITS = 8

NEAR = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None, :])


class Codes:
    """A learnt rotation to binary codes, and the radius that holds nearly all nearest neighbours."""

    def __init__(self, sample: np.ndarray, nearest: int, rounds: int = 30, seed: int = 3):
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.mean = unit.mean(axis=0)
        centred = unit - self.mean
        size = max(1, unit.shape[1] // BITS) * BITS
        _, axes = np.linalg.eigh(centred.T @ centred)
        axes = axes[:, ::-1][:, :size]
        axes = np.pad(axes, ((0, 0), (0, size - axes.shape[1])))
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        flat = centred @ axes
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        self.rotation = axes @ turn
        codes = self.encode(sample)
        reach = [0]
        for i in range(min(PROBES, len(unit))):
            score = unit @ unit[i]
            score[i] = -2
            best = np.argsort(-score)[:min(nearest, len(unit) - 1)]
            reach += np.bitwise_count(codes[best] ^ codes[i]).sum(axis=1).tolist()
        self.radius = int(np.quantile(reach, REACHED, method="higher"))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((unit - self.mean) @ self.rotation >= 0, axis=1)


class MultiIndex:
    """For each substring of the codes, the rows in order of its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.at = [np.searchsorted(c[o], np.arange(257)).tolist() for c, o in zip(codes.T, self.order, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        for value, order, at in zip(code.tolist(), self.order, self.at, strict=True):
            for v in np.flatnonzero(NEAR[value] <= radius // len(code)).tolist():
                found[order[at[v]:at[v + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors times powers of two that bring their largest components near 1, so that no square overflows or vanishes."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and double vectors that have a direction."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: F.Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    nearest: int = NEAREST, block: int = BLOCK) -> DataFrame:
    """The ``nearest`` other rows by cosine for every row where ``queries`` (a condition on ``id``) holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision; ties go to the
    smaller id. The search is approximate: it may miss a neighbour whose code lies beyond the learnt radius. Blocks that
    hold fewer codes within it are searched farther, so a query gets ``nearest`` rows if the table has them.

    Rows take no part if the id or the vector is null, or the vector is zero or holds nulls or non-finite values. Only
    vectors of the same length are compared; those of unusual lengths are few, so they are compared one by one, without
    codes. A query's own id is never its neighbour. Of repeated ids every row is a candidate, while the one with the
    smallest vector asks. Empty tables give an empty result; other columns aren't used.
    """
    rows = usable(vectors, id_col, vector_col)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usual = size[0] if size else 0
    sample = rows.where(F.size("vector") == usual).orderBy(F.xxhash64("id"), "vector").limit(SAMPLE)
    sample = [r[0] for r in sample.select("vector").collect()]
    learnt = Codes(scaled(np.array(sample)), nearest) if sample else None
    asked = rows.where(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    n_rows = max(1, math.ceil(rows.count() / block))
    n_asked = max(1, math.ceil(asked.count() / block))

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        table = table.withColumn(own, F.pmod(F.xxhash64("id", "vector"), F.lit(n_own)).cast("int"))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))).groupBy("asked_block", "row_block")

    def candidates(code: np.ndarray, index: MultiIndex, others: np.ndarray) -> np.ndarray:
        """Rows of ``others`` within the learnt radius of ``code``, or a wider one if they are too few."""
        enough = min(nearest, int(others.sum()))
        for radius in range(learnt.radius, 8 * len(code) + len(code), len(code)):
            found = index.within(code, radius)
            found = found[others[found]]
            if len(found) >= enough:
                break
        return found

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        sizes = [pc.list_value_length(t["vector"]).to_numpy() for t in (asked, rows)]
        for size in np.intersect1d(*sizes).tolist():
            one, other = (t.filter(n == size) for t, n in zip((asked, rows), sizes, strict=True))
            questions, vectors = (scaled(t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)) for t in (one, other))
            ids, norms = other["id"].to_numpy(), np.sqrt((vectors * vectors).sum(axis=1))
            if size == usual:
                index, codes = MultiIndex(learnt.encode(vectors)), learnt.encode(questions)
            for i, (query, vector) in enumerate(zip(one["id"].to_pylist(), questions, strict=True)):
                others = ids != query
                found = candidates(codes[i], index, others) if size == usual else np.flatnonzero(others)
                # Row by row sums, unlike a matrix product, give equal vectors equal scores.
                score = (vectors[found] * vector).sum(axis=1) / (norms[found] * np.sqrt((vector * vector).sum()))
                if len(found) > nearest:
                    best = score >= np.partition(score, -nearest)[-nearest]
                    found, score = found[best], score[best]
                top = np.lexsort((ids[found], -score))[:nearest]
                out += [(query, i, s) for i, s in zip(ids[found[top]].tolist(), score[top].tolist(), strict=True)]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    found = dealt(asked, "asked_block", n_asked, "row_block", n_rows).cogroup(
        dealt(rows, "row_block", n_rows, "asked_block", n_asked)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("id") % 50 == 0)
