"""Near-duplicate documents: an exact Jaccard join on word shingles, told as connected groups.

A grouped prefix join. Shingles are ordered from rare to frequent over the corpus. Two sets that
are similar enough share a shingle within a short prefix of that order, and most documents have
only unique shingles there, so they leave the join at once. Documents with the same set are one
entry; entries with the same prefix and size form a group. Group leaders are compared through
shared prefix shingles, groups are expanded, and every link is verified on whole sets.

Comparing everyone with everyone in a large group of near copies isn't needed to know its
members. Each shared shingle first links its documents to the one that holds the fewest rarer
shingles. Only pairs that these links leave in different components are compared after that.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.llm.components import components, cut
from linkwise.llm.ngram_counts import BLOCK_BYTES, into_blocks, with_levels
from linkwise.llm.words import Batch, chunks, text_bytes, window_hashes
from linkwise.session import materialize

SHINGLE = 5
PERCENT = 75
#: Counting needs fewer bits than comparing: equal leading bits only make a shingle look more frequent.
COUNTED_BITS = np.uint64(0xFFFFFFFFFF000000)
TOKENS = pa.list_(pa.struct([("token", pa.int64()), ("pos", pa.int32())]))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Ascending distinct hashes of each text's ``width``-word shingles; a shorter text is one shingle."""
    out = []
    for a, b in chunks(texts):
        batch = Batch(texts[a:b], lower=True)
        words = batch.hashes()
        grams = window_hashes(words, width)
        for lo, n in zip(batch.first.tolist(), batch.n_words.tolist(), strict=False):
            out.append(np.unique(grams[lo:lo + n - width + 1]) if n >= width else window_hashes(words[lo:lo + n], n) if n else grams[:0])
    return out


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE,
                    percent: int = PERCENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (set size) and ``component_id``, the
    smallest id reachable over links. Words are split at ASCII white space, A-Z lower-cased.

    A null, empty or blank text has an empty set and is linked with nothing. Rows with a null id take part and
    get the smallest id of their component, which is null if no member has one. Rows that repeat
    are links of each other. An empty table gives an empty result; other columns aren't used.
    """
    blocks, n_blocks = into_blocks(docs, id_col, text_col, block_bytes)
    schema = T.StructType.fromDDL("n long, entry long, prefix long, tokens array<struct<token long, pos int>>, shingles array<long>")

    def grams(table: pa.Table) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *shingle_sets(text_bytes(table["text"]), width)]) & COUNTED_BITS

    def finish(table: pa.Table, levels: np.ndarray) -> pa.Table:
        size, entry, prefix, tokens, sets = [], [], [], [], []
        at = 0
        for s in shingle_sets(text_bytes(table["text"]), width):
            n = len(s)
            level = levels[at:at + n]
            at += n
            order = np.argsort(level, kind="stable")[:n + 1 - -(-percent * n // 100)]
            shared = np.flatnonzero(level[order])
            size.append(n)
            entry.append(int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if n else None)
            prefix.append(int.from_bytes(hashlib.blake2b(s[order].tobytes(), digest_size=8).digest(), "little", signed=True) if n else None)
            keys = s.view(np.int64)
            tokens.append([{"token": t, "pos": p} for t, p in zip(keys[order[shared]].tolist(), shared.tolist(), strict=True)] or None)
            sets.append(keys if len(shared) else None)
        return pa.table({"id": table["id"], "n": pa.array(size, pa.int64()), "entry": pa.array(entry, pa.int64()),
                         "prefix": pa.array(prefix, pa.int64()), "tokens": pa.array(tokens, TOKENS),
                         "shingles": pa.array(sets, pa.list_(pa.int64()))})

    found = materialize(with_levels(blocks, n_blocks, grams, finish, T.StructType([blocks.schema["id"], *schema])), "shingle-sets")
    roots = components(links_between(found.where("tokens is not null"), percent))
    members = found.select("id", "n", "entry").join(roots.withColumnRenamed("node", "entry"), "entry", "left")
    members = members.select("id", "n", F.coalesce("root", "entry").alias("root"))
    smallest = members.where("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    return members.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id"))


def links_between(found: DataFrame, percent: int) -> DataFrame:
    """Verified links (a, b) that connect the entries of ``found`` exactly as all their links would."""
    values = ("n", "prefix", "tokens", "shingles")
    entries = cut(found.groupBy("entry").agg(*(F.any_value(c).alias(c) for c in values)))
    groups = entries.groupBy("prefix", "n").agg(F.min("entry").alias("leader"))
    postings = entries.select("entry", "n", "prefix", F.inline("tokens"))

    # Overlap that a similarity of `percent` needs, against what is left of both sets from this shingle on.
    def reachable(a: str, b: str) -> F.Column:
        left = F.least(F.col(f"{a}.n") - F.col(f"{a}.pos"), F.col(f"{b}.n") - F.col(f"{b}.pos"))
        return left * (100 + percent) >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))

    led = postings.join(groups.select(F.col("leader").alias("entry")), "entry", "left_semi")
    first = led.groupBy("token").agg(F.min(F.struct("pos", "entry", "n")).alias("p"), F.count("*").alias("k"))
    first = first.where("k > 1").select("token", "p.*").alias("a")
    stars = led.alias("b").join(first, "token").where(reachable("a", "b"))
    stars = stars.select(F.col("a.entry").alias("a"), F.col("b.entry").alias("b"))
    grouped = entries.join(groups, ["prefix", "n"]).select(F.col("leader").alias("a"), F.col("entry").alias("b"))
    links = cut(verified(stars.union(grouped), entries, percent))

    placed = postings.join(components(links).withColumnRenamed("node", "entry"), "entry", "left")
    placed = cut(placed.select("token", "pos", "entry", "n", F.coalesce("root", "entry").alias("root")))
    mixed = placed.groupBy("token").agg(F.min("root").alias("lo"), F.max("root").alias("hi"),
                                        F.min(F.struct("pos", "entry", "root"))["root"].alias("main"))
    mixed = placed.join(mixed.where("lo <> hi").select("token", "main"), "token")
    others = mixed.where("root <> main").alias("a").join(mixed.alias("b"), "token").where(
        (F.col("a.root") != F.col("b.root")) & ((F.col("b.root") == F.col("b.main")) | (F.col("a.entry") < F.col("b.entry")))
        & reachable("a", "b"))
    others = others.select(F.col("a.entry").alias("a"), F.col("b.entry").alias("b"))
    return links.union(verified(others, entries, percent))


def verified(pairs: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs`` (a, b) whose whole sets are similar enough."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(entries.select(F.col("entry").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    both = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.where(both * (100 + percent) >= percent * (F.size("a_set") + F.size("b_set"))).select("a", "b")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document: 5-word shingles, similarity of 75 % or more."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
