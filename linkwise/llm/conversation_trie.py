"""A trie of conversations, to find shared openings and what caching them saves.

Conversations that start with the same turns share a path. Paths without a branch or an end are
compacted into one edge, and each edge is hashed by its prefix at one depth: the depth on the edge
that the largest power of two divides (a z-fast trie). A conversation finds the edge where it
leaves the trie by a binary search over such depths, in a number of joins that grows with the
logarithm of its length.

Conversations are inserted in batches. Those of a batch that leave the trie by the same turn agree
on the longest of them, whose rest becomes an edge, and compare themselves with that. Finally the
edges are expanded to one node for every depth. Prefixes are equal if their 128-bit hashes are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwise.llm.source_mix import word_count
from linkwise.operators.joins import hot_keys, salted_join
from linkwise.session import materialize

#: The first batch has one of so many conversations. Popular openings are then in the trie when the rest arrives.
FIRST_BATCH = 16
#: Ids of a node's conversations are hashed in pieces that span so many ids, so that no row holds them all.
PIECE = 256
ROOT = ""

EDGE = "top string, handle string, end string, parent string, low int, high int, path array<string>, words array<long>"


def gather_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: the id and ``turns``, its (role, text) in order of the turn number, null first.

    Null roles and texts become empty. Turns with the same number follow each other by role and text.
    """
    said = F.struct(F.col(turn_col), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy(id_col).agg(ordered.alias("turns"))


def prefix_keys(conversations: DataFrame, id_col: str) -> DataFrame:
    """Of every conversation: ``keys``, a hash of its first 1, 2, ... turns, and ``words``, the words in its first 0, 1, ... turns."""
    digest = F.transform("turns", lambda t: F.md5(F.concat_ws("\x00", F.octet_length(t["role"]), t["role"], t["text"])))
    rows = conversations.select(F.col(id_col).alias("conv_id"), digest.alias("digests"), F.transform("turns", lambda t: word_count(t["text"])).alias("sizes"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, words = [], []
            for digests, sizes in zip(batch["digests"].to_pylist(), batch["sizes"].to_pylist(), strict=True):
                state, own, total = hashlib.blake2b(digest_size=16), [], [0]
                for digest, size in zip(digests, sizes, strict=True):
                    state.update(digest.encode())
                    own.append(state.hexdigest())
                    total.append(total[-1] + size)
                keys.append(own)
                words.append(total)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(keys, pa.list_(pa.string())), pa.array(words, pa.list_(pa.int64()))], ["conv_id", "keys", "words"])

    return rows.mapInArrow(chain, f"conv_id {dict(rows.dtypes)['conv_id']}, keys array<string>, words array<long>")


def look_up(rows: DataFrame, key: Column, table: DataFrame, table_key: str) -> DataFrame:
    """``rows`` with the row of ``table`` whose unique ``table_key`` is ``key``, if any. Rows that share a key are dealt over several tasks."""
    # Rows with nothing to look up get a key of their own, which matches nothing and lets them stay spread.
    rows = rows.withColumn("__key", F.coalesce(key, F.concat(F.lit("-"), "end")))
    return salted_join(rows, "__key", table, table_key, "left", hot_keys(rows, "__key")).drop("__key")


def fattest(low: str, high: str) -> Column:
    """The number above ``low``, up to ``high``, that the largest power of two divides."""
    return F.expr(f"{high} - {high} % shiftleft(1, length(bin({low} ^ {high})) - 1)")


def at_depth(depth: Column | str) -> Column:
    return F.try_element_at("keys", depth if isinstance(depth, Column) else F.col(depth))


def locate(batch: DataFrame, edges: DataFrame) -> DataFrame:
    """Where each conversation leaves the trie: ``batch`` with the edge's ``top`` and ``high``, and the depth ``shared`` up to which it follows.

    Fat binary search: the edge whose handle is the conversation's prefix at the fattest depth between two bounds either
    lies on its path, so the lower bound moves to the edge's end, or is where it leaves. If there is none, the upper
    bound moves below that depth. Then the key of the next turn names the edge that it enters last.
    """
    deepest = edges.agg(F.max("high")).first()[0] or 0
    handles = edges.select("handle", F.col("high").alias("__high"), F.col("end").alias("__end"), F.col("top").alias("__top"))
    found = batch.withColumns({"a": F.lit(0), "b": F.least("n", F.lit(deepest)), "within": F.lit(None).cast("string")})
    for _ in range(deepest.bit_length()):
        found = found.withColumn("f", F.when(F.col("a") < F.col("b"), fattest("a", "b")))
        hit = F.col("handle").isNotNull()
        whole = hit & F.coalesce(at_depth("__high") == F.col("__end"), F.lit(False))
        found = look_up(found, at_depth("f"), handles, "handle").select(
            *batch.columns, F.when(whole, F.col("__high")).otherwise(F.col("a")).alias("a"),
            F.when(hit & ~whole, F.col("a")).when(hit | F.col("f").isNull(), F.col("b")).otherwise(F.col("f") - 1).alias("b"),
            F.when(hit & ~whole, F.col("__top")).otherwise(F.col("within")).alias("within"))
        found = materialize(found, "trie-search")
    last = look_up(found, F.coalesce("within", at_depth(F.col("a") + 1)), edges.select("top", "low", "high", "path"), "top")
    shared = F.when(F.col("top").isNull(), F.col("a")).otherwise(F.col("low") + F.size(F.array_intersect("path", "keys")))
    return materialize(last.select(*batch.columns, "top", "high", shared.alias("shared")), "trie-exits")


def edge(low: Column, high: Column, path: Column, words: Column, parent: Column) -> list[Column]:
    """Columns of the edge between two depths, with the keys of its turns and the words up to each depth, ``low`` included."""
    return [low.cast("int").alias("low"), high.cast("int").alias("high"), path.alias("path"), words.alias("words"), parent.alias("parent")]


def with_names(edges: DataFrame) -> DataFrame:
    """Add to edges the keys that name them: of their first turn, their last turn and their handle."""
    return edges.withColumns({"top": F.element_at("path", 1), "end": F.element_at("path", -1),
                              "handle": F.element_at("path", fattest("low", "high") - F.col("low"))})


def split(edges: DataFrame, cuts: DataFrame) -> DataFrame:
    """Edges cut at the depths ``at`` that ``cuts`` names for their ``top``."""
    cuts = cuts.groupBy(F.col("top").alias("__top")).agg(F.collect_set("at").alias("at"))  # no more than an edge has turns
    parts = edges.join(cuts, F.col("top") == F.col("__top"), "left").withColumn(
        "ends", F.array_sort(F.concat(F.array("low", "high"), F.coalesce("at", F.array().cast("array<int>")))))
    parts = parts.withColumn("i", F.explode(F.sequence(F.lit(1), F.size("ends") - 1)))
    a, b = F.element_at("ends", F.col("i")), F.element_at("ends", F.col("i") + 1)
    parent = F.when(a == F.col("low"), F.col("parent")).otherwise(F.try_element_at("path", a - F.col("low")))
    return with_names(parts.select(*edge(a, b, F.slice("path", a - F.col("low") + 1, b - a), F.slice("words", a - F.col("low") + 1, b - a + 1), parent)))


def insert(edges: DataFrame, batch: DataFrame) -> DataFrame:
    """The trie with a batch of distinct conversations (``end``, ``n``, ``keys``, ``words``) added."""
    pending = locate(batch, edges)
    cuts, added = [pending.where("shared < high").select("top", F.col("shared").alias("at"))], [edges]
    pending = pending.drop("top", "high").where("shared < n")
    while not pending.isEmpty():
        pending = pending.withColumn("next", at_depth(F.col("shared") + 1))
        chosen = pending.groupBy("next").agg(F.max(F.struct("n", "end", "shared", "keys", "words")).alias("c"))
        low, n = F.col("c.shared"), F.col("c.n")
        parent = F.when(low > 0, F.try_element_at("c.keys", low)).otherwise(F.lit(ROOT))
        new = materialize(with_names(chosen.select(*edge(low, n, F.slice("c.keys", low + 1, n - low), F.slice("c.words", low + 1, n - low + 1), parent))), "trie-edges")
        added.append(new)
        follow = look_up(pending.drop("shared"), F.col("next"), new.select("top", "low", "high", "path"), "top")
        shared = (F.col("low") + F.size(F.array_intersect("path", "keys"))).alias("shared")
        follow = materialize(follow.select(*batch.columns, "top", "high", shared), "trie-follows")
        cuts.append(follow.where("shared < high").select("top", F.col("shared").alias("at")))
        pending = follow.drop("top", "high").where("shared < n")
    union = lambda tables: reduce(DataFrame.unionByName, tables)
    return materialize(split(union(added), union(cuts)), "trie")


def above(edges: DataFrame) -> DataFrame:
    """``node`` and ``above``: the ends of all edges between an edge's end and the root, nearest first, by doubling."""
    paths = materialize(edges.select(F.col("end"), F.array("parent").alias("above")), "trie-above")
    while not paths.where(F.element_at("above", -1) != ROOT).isEmpty():
        last = F.element_at("above", -1)
        further = look_up(paths, F.when(last != ROOT, last), paths.select(F.col("end").alias("via"), F.col("above").alias("further")), "via")
        paths = materialize(further.select("end", F.concat("above", F.coalesce("further", F.array().cast("array<string>"))).alias("above")), "trie-above")
    return paths.withColumnRenamed("end", "node")


def conversation_trie(conversations: DataFrame, id_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The trie of ``conversations``: an id and ``turns``, an array of (role, text), as :func:`gather_turns` gives.

    Returns the nodes and the conversations' ends. A node stands for the first ``depth`` turns that some conversations
    share: ``node`` (a key), ``conv_id`` (their smallest), ``depth``, ``parent_conv_id`` (the parent's; null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included) and
    ``saved_tokens``: the words that need no second reading if each node of the subtree is read once. The ends have
    ``conv_id`` and the ``node`` of the whole conversation.

    A conversation without turns ends at the root. Rows with a null id or null turns count as such; a repeated id counts
    as often as it stands there. Without rows there are no nodes. Other columns aren't used.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = prefix_keys(conversations.withColumn("turns", turns), id_col)
    paths = materialize(paths.withColumns({"n": F.size("keys"), "end": F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(ROOT))}), "conversations")
    different = materialize(paths.groupBy("end").agg(F.count("*").alias("here"), F.min("conv_id").alias("first"), F.max("n").alias("n"),
                                                     F.any_value("keys").alias("keys"), F.any_value("words").alias("words")), "different-conversations")
    edges = conversations.sparkSession.createDataFrame([], EDGE)
    first = F.pmod(F.xxhash64("end"), F.lit(FIRST_BATCH)) == 0
    for part in (first, ~first):
        edges = insert(edges, different.where(part & (F.col("n") > 0)).select("end", "n", "keys", "words"))
    return expand(edges, different), paths.select("conv_id", F.col("end").alias("node"))


def expand(edges: DataFrame, different: DataFrame) -> DataFrame:
    """One node for every depth, with sums over its subtree.

    Let W be the words up to a depth. The words that n conversations below a depth need are the sum of W at their ends
    less n times W before that depth; the subtree's own words are the sum over its edges. Both are summed by edge.
    """
    root = edges.sparkSession.createDataFrame([(None, None, ROOT, None, 0, 0, [], [0])], EDGE)
    nodes = edges.unionByName(root).withColumnRenamed("end", "node")
    children = edges.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("branches"))
    ends = different.select(F.col("end").alias("node"), "here", "first")
    nodes = nodes.join(ends, "node", "left").join(children, "node", "left").join(above(edges), "node", "left")
    nodes = materialize(nodes.drop("top", "handle", "path").fillna(0, ["here", "branches"]), "trie-nodes")
    upto = F.element_at("words", -1)
    lines = F.concat(F.array("node"), F.coalesce("above", F.array().cast("array<string>")))
    sums = nodes.select(F.explode(lines).alias("node"), "here", "first", (F.col("here") * upto).alias("needed"),
                        (upto - F.element_at("words", 1)).alias("own"), (F.col("branches") == 0).cast("long").alias("leaf"))
    sums = sums.groupBy("node").agg(F.min("first").alias("conv_id"), F.sum("here").alias("n_convs"), F.sum("needed").alias("needed"),
                                    F.sum("own").alias("own"), F.sum("leaf").alias("n_leaves"))
    sums = materialize(sums.where("n_convs > 0"), "trie-sums")
    nodes = nodes.drop("here", "first", "above").join(sums, "node").withColumnRenamed("node", "end")
    nodes = look_up(nodes, F.col("parent"), sums.select(F.col("node").alias("__parent"), F.col("conv_id").alias("parent_conv_id")), "__parent")
    nodes = nodes.withColumn("depth", F.explode(F.sequence(F.least(F.col("low") + 1, F.col("high")), "high")))
    i = F.col("depth") - F.col("low")
    before = F.when(F.col("depth") > 0, F.element_at("words", F.greatest(i, F.lit(1)))).otherwise(0)
    saved = F.col("needed") - F.col("n_convs") * before - (F.col("own") - (before - F.element_at("words", 1)))
    inner = F.col("depth") < F.col("high")
    return nodes.select(
        F.when(~inner, F.col("end")).alias("node"), "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(i > 1, F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(inner, 1).otherwise(F.col("branches")).cast("long").alias("n_children"), "n_leaves", saved.alias("saved_tokens"))


def ending_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, a digest of the sorted, comma-joined ids of the conversations that end there.

    Ids arrive in sorted pieces and are hashed one piece after another, so a node may have any number of them.
    """
    piece = F.expr(f"conv_id div {PIECE}").alias("piece")
    pieces = ends.groupBy("node", piece).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    pieces = pieces.repartition("node").sortWithinPartitions("node", "piece")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if node == last:
                    state.update(b",")
                elif state:
                    nodes.append(last)
                    digests.append(state.hexdigest())
                if node != last:
                    last, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return pieces.select("node", "ids").mapInArrow(digest, "node string, ends_sha256 string")
