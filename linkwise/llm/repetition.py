"""Quality rules on repetition inside a document.

A suffix array of a text's words puts equal passages next to each other. The longest common
prefixes of neighbours tell the longest repeat that starts at every word; their spans together are
all words of maximal repeated passages. A document fails if these cover too much of it, or if one
of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkwise.llm.words import INVERSE, SPACE, Batch, chunks, covered, mix, powers, running, span_hashes, text_bytes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Shorter repeats are ordinary phrases.
MIN_REPEAT = 10
MAX_COVERED = 0.4
MAX_LONGEST = 200

SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, covered double, longest long"


def suffix_ranks(values: np.ndarray) -> np.ndarray:
    """Place of every suffix in sorted order, by prefix doubling over those that still tie."""
    n = len(values)
    rank = np.zeros(n, np.int64)
    tied, key, step = np.arange(n), values, 1
    while len(tied):
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        old = rank[tied]
        place = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
        new = np.append(True, key[1:] != key[:-1])
        rank[tied] = old + np.maximum.accumulate(np.where(new, place, 0)) - group
        tied = tied[~(new & np.append(new[1:], True))]
        after = tied + step
        key = rank[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        step *= 2
    return rank


def longest_repeats(values: np.ndarray) -> np.ndarray:
    """For every place, the length of the longest passage from there that starts anywhere else too."""
    n = len(values)
    suffixes = np.empty(n, np.int64)
    suffixes[suffix_ranks(values)] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    near = values[a] == values[b]
    a, b = a[near], b[near]
    sums, shift = running(values), powers(INVERSE, n + 1)
    common = np.zeros(len(a), np.int64)
    step = 1 << n.bit_length()
    while step := step >> 1:
        i, j = a + common, b + common
        at = np.flatnonzero(np.maximum(i, j) + step <= n)
        i, j = i[at], j[at]
        same = (sums[i + step] - sums[i]) * shift[i] == (sums[j + step] - sums[j]) * shift[j]
        common[at[same]] += step
    out = np.zeros(n, np.int64)
    np.maximum.at(out, a, common)
    np.maximum.at(out, b, common)
    return out


def measures(texts: list[bytes]) -> dict[str, np.ndarray]:
    batch = Batch(texts)
    n, total = len(texts), len(batch.start)
    per_text = lambda marked: np.bincount(batch.doc[marked], minlength=n)
    # A word counts as another one in each text, so that no repeat reaches over a text's end.
    words = mix(batch.hashes() ^ mix(batch.doc.astype(np.uint64) + np.uint64(1)))
    at, grams = batch.windows(words, 3)
    _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
    start, end, doc = batch.lines()
    wordy = np.searchsorted(batch.start, end) > np.searchsorted(batch.start, start)
    lines = span_hashes(batch.buf, start, end)[wordy] ^ mix(doc[wordy].astype(np.uint64) + np.uint64(1))
    _, first = np.unique(lines, return_index=True)
    repeats = longest_repeats(words)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, batch.doc, repeats)
    long = np.flatnonzero(repeats >= MIN_REPEAT)
    return {
        "n_words": batch.n_words,
        "word_chars": batch.count(((batch.buf & 0xC0) != 0x80) & ~SPACE[batch.buf]),
        "n_symbols": batch.count(SYMBOL[batch.buf]),
        "n_dup_lines": np.bincount(doc[wordy], minlength=n) - np.bincount(doc[wordy][first], minlength=n),
        "n_repeat_words": per_text(covered(at[times[which] > 1], 3, total)),
        "covered": per_text(covered(long, repeats[long], total)) / np.maximum(batch.n_words, 1),
        "longest": longest,
    }


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_covered: float = MAX_COVERED,
                     max_longest: int = MAX_LONGEST) -> DataFrame:
    """Counts and a verdict for every row: the id, five counts, ``base_failed``, ``kept``, ``covered`` and ``longest``.

    ``base_failed``: fewer than 50 words, or over half of them in 3-word windows found twice.
    ``covered`` is the share of words in passages of 10 words or more that occur again in the same text,
    ``longest`` the longest repeated passage in words. ``kept`` needs all rules to hold.

    A null, empty or blank text has zeros and fails. Ids may be null or repeat; rows don't affect each
    other. Columns other than the two named ones aren't used.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            for a, b in chunks(texts):
                m = measures(texts[a:b])
                m["base_failed"] = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
                m["kept"] = ~m["base_failed"] & (m["covered"] <= max_covered) & (m["longest"] <= max_longest)
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(a, b - a)} | {
                    c: pa.array(m[c]) for c in (*COUNTS, "base_failed", "kept", "covered", "longest")})

    rows = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    return rows.mapInArrow(judge, f"id {dict(rows.dtypes)['id']}, {SCHEMA}").withColumnRenamed("id", id_col)


def repetition_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts of every document, and whether it passes the repetition rules."""
    return repetition_rules(spark.read.parquet(f"{tables}/documents.parquet"))
