"""Searches of whole-number vectors, in which blocks of queries meet blocks of rows.

No task holds more than one block of each, and a query leaves a block with its few best rows only.
Rows are dealt to blocks by a hash, so equal vectors don't gather in one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps into which a component's unit is divided.
SCALE = 256
#: Beyond this size of a component, sums over a vector may leave 64 bits.
LARGEST = float(1 << 18)
BLOCK = 16_384


def quantized(vectors: DataFrame, id_col: str, vector_col: str, *keep: str) -> DataFrame:
    """``id``, ``vector`` with every component x as floor(256 x), and the columns ``keep``.

    Rows go if the id or the vector is null, or a component is null, not finite, or beyond ``LARGEST``.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *keep)
    rows = rows.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST)))
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE)))


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of rows that are equally long."""
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(table), len(flat) // max(1, len(table)))


def equally_long(asked: pa.Table, rows: pa.Table) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Both tables cut to vectors of one length, for each length that both have."""
    sizes = [pc.list_value_length(t["vector"]).to_numpy() for t in (asked, rows)]
    for size in np.intersect1d(*sizes).tolist():
        yield tuple(t.filter(n == size) for t, n in zip((asked, rows), sizes, strict=True))


def search_blocks(asked: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], Iterator[list[tuple]]], schema: str, block: int = BLOCK) -> DataFrame:
    """What ``search`` finds for queries ``asked`` among ``rows``: lists of ``schema``'s rows for two tables of equally long vectors."""
    n_rows, n_asked = (max(1, math.ceil(t.count() / block)) for t in (rows, asked))
    columns = asked.sparkSession.createDataFrame([], schema).schema

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        table = table.withColumn(own, F.pmod(F.xxhash64("id", "vector"), F.lit(n_own)).cast("int"))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))).groupBy("asked_block", "row_block")

    names, types = columns.names, [{"int": pa.int32(), "bigint": pa.int64()}[f.dataType.simpleString()] for f in columns]

    def meet(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = [r for pair in equally_long(asked, rows) for some in search(*pair) for r in some]
        values = zip(*found, strict=True) if found else [()] * len(names)
        return pa.table([pa.array(v, t) for v, t in zip(values, types, strict=True)], names)

    return dealt(asked, "asked_block", n_asked, "row_block", n_rows).cogroup(
        dealt(rows, "row_block", n_rows, "asked_block", n_asked)).applyInArrow(meet, schema)
