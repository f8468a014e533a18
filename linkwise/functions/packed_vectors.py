"""Count vectors in a few bytes, for jobs that compare very many pairs of papers.

A packed vector names the term of each occurrence in ascending order, as the step from the term before: one byte
for each 255 terms that are skipped whole, and one for the rest. So it is about a byte for each word of the text,
whatever the vocabulary's size. Distances of a whole batch of pairs are computed at once, in whole numbers.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tasks get these functions with the job, so executors need numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKIP = 255
#: Pairs whose distances are computed at once; their terms fit into a processor's cache.
PAIRS = 512


def lists(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The items of a column of lists, one after another, and each row's number of items; null is an empty list."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def packed(terms: pa.Array, counts: pa.Array) -> pa.Array:
    """The packed form of count vectors, given as lists of terms and of counts."""
    (term, sizes), (count, _) = lists(terms, np.int64), lists(counts, np.int64)
    row, term = np.repeat(np.repeat(np.arange(len(sizes)), sizes), count), np.repeat(term, count)
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    step = np.diff(term, prepend=0)
    first = np.flatnonzero(np.diff(row, prepend=-1))
    step[first] = term[first]
    skips, rest = np.divmod(step, SKIP)
    ends = np.cumsum(skips + 1)
    data = np.full(ends[-1] if len(ends) else 0, SKIP, np.uint8)
    data[ends - 1] = rest
    at = np.append(0, np.cumsum(np.bincount(row, skips + 1, len(sizes)))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(at), pa.py_buffer(data)]).cast(pa.binary())


def unpacked(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the term of every occurrence in packed vectors."""
    vectors = vectors.cast(pa.large_binary())
    at = np.frombuffer(vectors.buffers()[1], np.int64)[vectors.offset:vectors.offset + len(vectors) + 1]
    held = vectors.buffers()[2]
    data = np.frombuffer(held, np.uint8)[at[0]:at[-1]] if held else np.zeros(0, np.uint8)
    at = at - at[0]
    total = np.append(0, np.cumsum(data, dtype=np.int64))
    row, real = np.repeat(np.arange(len(vectors)), np.diff(at)), data != SKIP
    return row[real], (total[1:] - total[at[:-1]][row])[real]


def squared_distances(a: pa.Array, b: pa.Array) -> pa.Array:
    """The sum of squared differences between the counts of two packed vectors, for every row; a null vector is empty."""
    (row_a, term_a), (row_b, term_b) = unpacked(a), unpacked(b)
    width = int(max(term_a.max(initial=0), term_b.max(initial=0))) + 1
    keys, counts = [], []
    for row, term in ((row_a, term_a), (row_b, term_b)):
        key = row * width + term  # ascending, so equal ones are neighbours
        first = np.flatnonzero(np.diff(key, prepend=-1))
        keys.append(key[first])
        counts.append(np.diff(first, append=len(key)))
    key, count = np.concatenate(keys), np.concatenate([counts[0], -counts[1]])
    squares = np.bincount(key // width, count * count, len(a))
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    both = np.flatnonzero(key[1:] == key[:-1])
    return pa.array(squares + np.bincount(key[both] // width, 2 * count[both] * count[both + 1], len(a)), pa.float64())


def pack_vector(vector: Column | str) -> Column:
    """A ``map<int, int>`` count vector in packed form."""
    def pack(terms: pa.Array, counts: pa.Array) -> pa.Array:
        return packed(terms, counts)
    return F.arrow_udf(pack, "binary")(F.map_keys(vector), F.map_values(vector))


def packed_distance(a: Column | str, b: Column | str) -> Column:
    """As :func:`linkwise.functions.vectors.squared_distance`, for packed vectors. A null vector is empty."""
    def distance(a: pa.Array, b: pa.Array) -> pa.Array:
        parts = [squared_distances(a[i:i + PAIRS], b[i:i + PAIRS]) for i in range(0, len(a), PAIRS)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.float64())
    return F.arrow_udf(distance, "double")(a, b)
