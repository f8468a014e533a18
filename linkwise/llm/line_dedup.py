"""Drop lines that many documents share, keeping each in one document.

Line hashes are range-partitioned together with their documents and sorted by hash, document and
position. One pass over a partition then sees a line's documents one after another. It returns a
compressed bitmap of kept lines for each document, so text never takes part in that shuffle. A
line found in a large part of the corpus spreads over several partitions; the few keys that lie on
a partition's edge are counted beforehand.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.llm.components import cut
from linkwise.llm.words import Batch, chunks, span_hashes, text_bytes
from linkwise.session import materialize

MIN_CHARS = 20
MIN_DOCS = 3


def line_keys(texts: list[bytes], min_chars: int) -> Iterator[tuple[int, int, int]]:
    """(text, line number, hash) of lines with ``min_chars`` code points or more, stripped and in lower case."""
    for a, b in chunks(texts):
        batch = Batch(texts[a:b], lower=True)
        start, end, doc = batch.lines()
        first = np.searchsorted(batch.start, start)
        last = np.searchsorted(batch.start, end)
        number = np.arange(len(start)) - np.searchsorted(doc, doc)
        some = last > first
        start, end = batch.start[first[some]], batch.end[last[some] - 1]
        letters = np.append(0, np.cumsum((batch.buf & 0xC0) != 0x80))
        long = letters[end] - letters[start] >= min_chars
        hashes = span_hashes(batch.buf, start[long], end[long]).view(np.int64)
        yield from zip((doc[some][long] + a).tolist(), number[some][long].tolist(), hashes.tolist(), strict=True)


def dropped_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``id``, ``row`` (a hash of the text) and ``keep``, a compressed bitmap, for documents that lose lines."""
    kind = dict(docs.dtypes)["id"]
    schema = f"id {kind}, row long, line int, key long"

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(line_keys(text_bytes(batch["text"]), min_chars))
            at = pa.array([x[0] for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(at), batch["row"].take(at), pa.array([x[1] for x in found], pa.int32()),
                 pa.array([x[2] for x in found], pa.int64())], ["id", "row", "line", "key"])

    order = [F.col("key"), F.col("id").desc_nulls_last(), F.col("row"), F.col("line")]
    # Range partitioning reads its input twice, first for a sample, so the hashes are stored before it.
    hashed = materialize(docs.mapInArrow(keys, schema), "line-hashes")
    ranged = cut(hashed.repartitionByRange(*order).sortWithinPartitions(*order))
    edge = ranged.groupBy(F.spark_partition_id()).agg(F.array(F.min("key"), F.max("key")).alias("k"))
    edge = edge.select(F.explode("k").alias("key")).distinct()  # two rows a partition at most
    shared = ranged.join(F.broadcast(edge), "key", "left_semi").groupBy("key", "id").agg(F.lit(1))
    shared = {r[0]: (r[1], r[2]) for r in shared.groupBy("key").agg(F.count("*"), F.max("id")).collect()}

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = last = None
        seen, waiting = 0, []
        for batch in batches:
            gone = []
            for line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                doc, _, _, k = line
                if k in shared:
                    if shared[k][0] >= min_docs and doc != shared[k][1]:
                        gone.append(line)
                    continue
                if k != key:
                    key, last, seen, waiting = k, doc, 1, []
                elif doc != last:
                    last, seen = doc, seen + 1
                if seen >= min_docs:
                    gone += waiting
                    gone.append(line)
                    waiting = []
                elif seen > 1:
                    waiting.append(line)
            yield pa.RecordBatch.from_pylist([{"id": x[0], "row": x[1], "line": x[2]} for x in gone],
                                             pa.schema([batch.schema.field(i) for i in range(3)]))

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for lines in batch["lines"].to_pylist():
                bits = np.ones((max(lines) // 8 + 1) * 8, bool)
                bits[lines] = False
                keep.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row"], pa.array(keep, pa.binary())], ["id", "row", "keep"])

    gone = ranged.mapInArrow(stream, f"id {kind}, row long, line int").groupBy("id", "row")
    return gone.agg(F.collect_set("line").alias("lines")).mapInArrow(bitmaps, f"id {kind}, row long, keep binary")


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_docs: int = MIN_DOCS) -> DataFrame:
    r"""Texts without the lines that ``min_docs`` documents or more share, except in the largest id that holds each.

    Lines end at ``\n`` and are compared without ASCII white space at both ends and with A-Z in
    lower case; shorter ones than ``min_chars`` code points always stay. Returns one row per
    input row with all its columns, the text replaced by what is left, and ``n_lines`` and
    ``n_dropped`` added (columns of these names are replaced).

    A null or empty text is one empty line and becomes an empty text. Rows with the same id are one document; all
    rows with a null id are one, smaller than any other. An empty table gives an empty result.
    """
    rows = docs.withColumns({"__row": F.xxhash64(text_col)})
    keep = dropped_lines(rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col("__row").alias("row")),
                         min_chars, min_docs)
    keep = keep.select(F.col("id").alias("__id"), F.col("row").alias("__keep_row"), F.col("keep").alias("__keep"))
    joined = rows.join(keep, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__row") == F.col("__keep_row")), "left")
    joined = joined.drop("__id", "__keep_row", "__row", "n_lines", "n_dropped")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch[text_col])
            n_lines = [t.count(b"\n") + 1 for t in texts]
            n_dropped = [0] * len(texts)
            for i, data in enumerate(batch["__keep"].to_pylist()):
                if data is not None:
                    gone = np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(data), np.uint8)) == 0)
                    gone = set(gone[gone < n_lines[i]].tolist())
                    texts[i] = b"\n".join([x for k, x in enumerate(texts[i].split(b"\n")) if k not in gone])
                    n_dropped[i] = len(gone)
            columns = {name: batch[name] for name in batch.schema.names if name != "__keep"}
            columns |= {text_col: pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(n_lines, pa.int64()),
                        "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([*joined.drop("__keep").schema]).add("n_lines", "long").add("n_dropped", "long")
    return joined.mapInArrow(rebuild, schema)


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the lines it shares with others, as a digest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
