"""Exact top-k search by inner product over a bit-sliced index.

Components become whole numbers, and each of their bits is a bitmap over the rows of a block: a
slice. A query's inner product with all rows at once is a sum of slices, weighted by the bits of the
query's own components, and is computed by adders made of bitmap operations. The sum is again a
stack of slices. Read from the most significant one down, it tells the top rows: those with the bit
set come first, and where they are too many, the next slice decides among them. Rows that no slice
tells apart have equal scores, and their ids decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkwise.llm.vector_blocks import BLOCK, matrix, quantized, search_blocks

HIGHEST = 5


def bitmap(marks: np.ndarray) -> np.ndarray:
    """The last axis of truth values as bits, in 64-bit words."""
    packed = np.packbits(marks, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of numbers held as slices (..., bits, words), with one bit more than the longer ones."""
    if a.shape[-2] < b.shape[-2]:
        a, b = b, a
    out = np.empty((*a.shape[:-2], a.shape[-2] + 1, a.shape[-1]), np.uint64)
    carry = np.zeros_like(a[..., 0, :])
    for i in range(a.shape[-2]):
        x = a[..., i, :]
        if i < b.shape[-2]:
            y = b[..., i, :]
            half = x ^ y
            out[..., i, :] = half ^ carry
            carry = x & y | half & carry
        else:
            out[..., i, :] = x ^ carry
            carry = x & carry
    out[..., -1, :] = carry
    return out


class SlicedIndex:
    """Slices of every component of some rows, counted from the component's smallest value."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.low = values.min(axis=0)
        above = (values - self.low).T
        self.bits = int(above.max(initial=1)).bit_length()
        self.slices = bitmap(above[:, None, :] >> np.arange(self.bits)[:, None] & 1)

    def products(self, query: np.ndarray) -> np.ndarray:
        """Slices of every row's inner product with ``query``, less a constant that makes all of them positive."""
        # A negative weight counts what a component lacks to its largest value, which is its slices inverted.
        terms = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        total = np.zeros((1, self.slices.shape[-1]), np.uint64)
        for bit in reversed(range(int(np.abs(query).max(initial=0)).bit_length())):
            total = np.concatenate([np.zeros_like(total[:1]), total])  # twice as much
            part = terms[np.abs(query) >> bit & 1 == 1]
            while len(part) > 1:
                odd = part[len(part) & ~1:]
                part = add(part[0:len(part) & ~1:2], part[1::2])
                if len(odd):
                    part = np.concatenate([part, np.pad(odd, ((0, 0), (0, 1), (0, 0)))])
            if len(part):
                total = add(total, part[0])
        return total

    def top(self, products: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that are surely among the ``most`` highest of the ``allowed``, and rows with one equal score that compete for the rest."""
        sure, tied = np.zeros_like(allowed), allowed
        for part in products[::-1]:
            more = sure | tied & part
            if np.bitwise_count(more).sum() > most:
                tied = tied & part
            else:
                sure, tied = more, tied & ~part
        return self.rows(sure), self.rows(tied)

    def rows(self, marks: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(marks.view(np.uint8), count=self.n, bitorder="little"))


def search(highest: int, asked: pa.Table, rows: pa.Table) -> Iterator[list[tuple[int, int, int]]]:
    """The ``highest`` other rows of a block for every query."""
    ids, values = rows["id"].to_numpy(), matrix(rows)
    index = SlicedIndex(values)
    for query, weights in zip(asked["id"].to_pylist(), matrix(asked), strict=True):
        sure, tied = index.top(index.products(weights), bitmap(ids != query), highest)
        found = np.append(sure, tied[np.argsort(ids[tied], kind="stable")][:highest - len(sure)])
        yield [(query, *r) for r in zip(ids[found].tolist(), (values[found] @ weights).tolist(), strict=True)]


def highest_products(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", highest: int = HIGHEST,
                     block: int = BLOCK) -> DataFrame:
    """The ``highest`` other rows by inner product for every row where ``queries`` (a condition on ``id``) holds.

    Every component x counts as floor(256 x). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id. The search is exact.

    Rows take no part if the id or the vector is null, or a component is null, not finite, or beyond 2^18, where sums
    might not fit in 64 bits. Only vectors of the same length are compared. A query's own id is never found. Of repeated
    ids every row can be found, while the one with the smallest vector asks. Empty tables give an empty result; other
    columns aren't used.
    """
    rows = quantized(vectors, id_col, vector_col)
    asked = rows.where(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    found = search_blocks(asked, rows, lambda a, b: search(highest, a, b), "query_id long, vec_id long, score long", block)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= highest).select("query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The five embeddings with the highest inner product, for every fiftieth one."""
    return highest_products(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("id") % 50 == 0)
