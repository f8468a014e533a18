"""Remove passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash, the hashes are counted over the
whole corpus, and windows that occur again merge into maximal intervals, whose words go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.llm.ngram_counts import BLOCK_BYTES, into_blocks, with_levels
from linkwise.llm.words import Batch, chunks, covered, text_bytes

WINDOW = 35


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Texts without the words of any ``window``-word sequence that starts anywhere else too.

    Returns one row per input row: the id, ``n_words``, ``spans`` (the removed intervals as
    word numbers, end excluded) and ``kept_text`` (the other words, joined by one space).
    All occurrences go, the first included; windows are judged on the input.

    A null or empty text has no words and an empty result. Texts shorter than a window stay
    whole. Repeated rows are repeats of each other. Ids may be null or repeat, an empty table
    gives an empty result, and columns other than the two named ones are not used.
    Equality is that of 64-bit hashes.
    """
    blocks, n = into_blocks(docs, id_col, text_col, block_bytes)
    kind = dict(blocks.dtypes)["id"]

    def grams(table: pa.Table) -> np.ndarray:
        texts = text_bytes(table["text"])
        found = [np.zeros(0, np.uint64)]
        for a, b in chunks(texts):
            batch = Batch(texts[a:b])
            found.append(batch.windows(batch.hashes(), window)[1])
        return np.concatenate(found)

    def finish(table: pa.Table, levels: np.ndarray) -> pa.Table:
        texts = text_bytes(table["text"])
        n_words, spans, kept = [], [], []
        for a, b in chunks(texts):
            batch = Batch(texts[a:b])
            n_all = len(batch.start)
            same = batch.doc[:max(0, n_all - window + 1)] == batch.doc[window - 1:]
            at = np.flatnonzero(same)
            gone = covered(at[levels[:len(at)] > 0], window, n_all)
            levels = levels[len(at):]
            kept += without_words(batch, gone)
            n_words += batch.n_words.tolist()
            spans += intervals(batch, gone)
        return pa.table({"id": table["id"], "n_words": pa.array(n_words, pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    out = with_levels(blocks, n, grams, finish,
                      f"id {kind}, n_words long, spans array<struct<start int, end int>>, kept_text string")
    return out.withColumnRenamed("id", id_col)


def without_words(batch: Batch, gone: np.ndarray) -> list[bytes]:
    """Each text's words that aren't ``gone``, joined by one space."""
    keep = ~gone
    start, end = batch.start[keep], batch.end[keep] + 1
    buf = batch.buf.copy()
    buf[end - 1] = 32
    data = buf[covered(start, end - start, len(buf))].tobytes()
    size = np.bincount(batch.doc[keep], weights=end - start, minlength=len(batch.n_words)).astype(np.int64)
    cuts = np.append(0, np.cumsum(size)).tolist()
    return [data[a:max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def intervals(batch: Batch, gone: np.ndarray) -> list[list[dict]]:
    """Maximal runs of words that are ``gone``, by text, as word numbers of that text."""
    edge = np.append(True, batch.doc[1:] != batch.doc[:-1]) if len(gone) else gone
    start = np.flatnonzero(gone & (edge | ~np.append(False, gone[:-1]))) if len(gone) else np.zeros(0, np.int64)
    stop = np.flatnonzero(gone & np.append(edge[1:] | ~gone[1:], True)) + 1 if len(gone) else start
    out: list[list[dict]] = [[] for _ in batch.n_words]
    doc = batch.doc[start]
    base = batch.first[doc]
    for d, a, b in zip(doc.tolist(), (start - base).tolist(), (stop - base).tolist(), strict=True):
        out[d].append({"start": a, "end": b})
    return out


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without its repeated passages of 35 words or more, as a digest."""
    found = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"),
                        F.size("spans").alias("n_spans"))
