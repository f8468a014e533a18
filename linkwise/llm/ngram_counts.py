"""How often every n-gram occurs in the corpus, told back to the texts that hold it.

Texts are dealt into blocks by a hash. Each block sends its distinct n-gram hashes, in order and
with their counts, to hash ranges (buckets); a bucket adds up equal ones and answers every block
with one byte for each hash it sent. A row is a whole run of hashes, not one n-gram, which keeps
the shuffle near six bytes an n-gram. An n-gram that fills the corpus reaches its bucket once for
each block, so no bucket grows with one common passage.

A block sends to a few thousand buckets at most. Where the corpus needs more, blocks form teams:
a team adds up its members' hashes in each bucket and sends them on to finer buckets, as if it
were one block. Work stays in proportion to the text, however many blocks there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 8 << 20
#: A block, or a team of blocks, sends at most two to this power rows.
FAN_BITS = 12
SENT = "bucket long, block int, hashes binary, counts binary"
TOLD = "bucket long, block int, levels binary"
Grams = Callable[[pa.Table], np.ndarray]


def into_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Id, text and block of every row, and the number of blocks, each of about ``block_bytes`` of text."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    return rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int")), n


def pack(hashes: np.ndarray) -> bytes:
    """Ascending hashes as differences, byte plane by byte plane: high planes are mostly zero and compress."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def level(count: np.ndarray) -> np.ndarray:
    """A count as one byte: 0 for one, rising with its logarithm."""
    return np.minimum(np.ceil(8 * np.log2(count)), 255).astype(np.uint8)


def in_ranges(hashes: np.ndarray, counts: np.ndarray, block: int, depth: int) -> pa.Table:
    """Ascending hashes as one row for each bucket: the hashes that share their first ``depth`` bits.

    Counts are told up to 255, which is enough to tell common n-grams from rare ones.
    """
    bucket = (hashes >> np.uint64(64 - depth)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    runs = list(zip(first, np.append(first[1:], len(hashes)), strict=True)) if len(first) else []
    counts = np.minimum(counts, 255).astype(np.uint8)
    return pa.table({
        "bucket": pa.array(bucket[first], pa.int64()),
        "block": pa.array(np.full(len(first), block), pa.int32()),
        "hashes": pa.array([pack(hashes[a:b]) for a, b in runs], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for a, b in runs], pa.binary()),
    })


def added_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes of all rows in order, their summed counts, and which of them each hash is."""
    hashes = np.concatenate([unpack(x) for x in table["hashes"].to_pylist()])
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    place = np.empty(len(hashes), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new)), place


def answers(table: pa.Table, levels: np.ndarray) -> pa.Table:
    """The rows' own ``levels``, one byte for each hash they brought."""
    cuts = np.cumsum([0, *map(len, table["counts"].to_pylist())])
    return pa.table({"bucket": table["bucket"], "block": table["block"], "levels": pa.array(
        [levels[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})


def in_order(told: pa.Table) -> np.ndarray:
    """Levels of all buckets, in the order of their hashes."""
    return np.frombuffer(b"".join(told.sort_by("bucket")["levels"].to_pylist()), np.uint8)


def count_levels(sent: DataFrame, n_blocks: int, bits: int, depth: int) -> DataFrame:
    """Answer rows of ``n_blocks`` blocks, whose buckets are ``depth`` bits deep, with corpus-wide levels."""

    def total(table: pa.Table) -> pa.Table:
        _, sums, place = added_up(table)
        return answers(table, level(sums)[place])

    def gather(table: pa.Table) -> pa.Table:
        hashes, sums, _ = added_up(table)
        return in_ranges(hashes, sums, table["block"][0].as_py() >> bits, depth + bits)

    def spread(table: pa.Table, told: pa.Table) -> pa.Table:
        return answers(table, in_order(told)[added_up(table)[2]])

    if n_blocks <= 1 << bits:
        return sent.groupBy("bucket").applyInArrow(total, TOLD)
    teams = sent.groupBy("bucket", F.shiftright("block", bits))
    told = count_levels(teams.applyInArrow(gather, SENT), math.ceil(n_blocks / (1 << bits)), bits, depth + bits)
    return teams.cogroup(told.groupBy(F.shiftright("bucket", bits), "block")).applyInArrow(spread, TOLD)


def with_levels(blocks: DataFrame, n_blocks: int, grams: Grams, finish: Callable[[pa.Table, np.ndarray], pa.Table],
                schema: str | StructType) -> DataFrame:
    """Call ``finish`` for each block with the corpus-wide count level of every hash that ``grams`` gives for it.

    ``grams`` must give the same hashes, in the same order, for the same rows; the order of rows
    in a block may differ between its two calls.
    """
    all_bits = max(1, (n_blocks - 1).bit_length())  # about as many buckets as blocks
    bits = math.ceil(all_bits / math.ceil(all_bits / FAN_BITS))

    def send(table: pa.Table) -> pa.Table:
        hashes, counts = np.unique(grams(table), return_counts=True)
        return in_ranges(hashes, counts, table["block"][0].as_py(), bits)

    def merge(table: pa.Table, told: pa.Table) -> pa.Table:
        _, inverse = np.unique(grams(table), return_inverse=True)
        return finish(table, in_order(told)[inverse])

    told = count_levels(blocks.groupBy("block").applyInArrow(send, SENT), n_blocks, bits, bits)
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(merge, schema)
