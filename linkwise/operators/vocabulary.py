"""Term statistics and vocabulary fitting for the title and abstract fields.

A vocabulary keeps the terms found in at least ``min_df`` documents and, of
those, the ``vocab_size`` with the highest total count, ordered by count
descending then term ascending in code-point order (Spark compares strings
by their UTF-8 bytes, which is code-point order). The index of a term is its
0-based position in that order.

Term statistics never shuffle per-document data: each document's occurrences
and distinct terms are expanded in place, and the only shuffle carries the
partial per-term sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwise.functions.text import tokenize
from linkwise.operators.topk import collect_bounded

FIELDS = ("title", "abstract")
SIDES = ("source", "target")

def token_columns(fields=FIELDS) -> dict[str, Column]:
    """The tokenizer applied to each text field, keyed by field name."""
    return {f: tokenize(f) for f in fields}


def term_items(tokens: Column) -> Column:
    """One struct per token occurrence (occ=1) and one per distinct token (doc=1).

    Used where a single generator per document is needed (streams); the batch
    statistics below use the cheaper positional form.
    """
    occ = F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc")))
    doc = F.transform(F.array_distinct(tokens),
                      lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc")))
    return F.concat(occ, doc)


def _occurrences_and_distinct(docs: DataFrame, fields: Mapping[str, Column], carry: Sequence[str]) -> DataFrame:
    """Rows ``*carry, field, term, occ, doc`` without a per-document shuffle.

    Each document's tokens are followed by its distinct tokens in one array; a
    position before the token count marks an occurrence, a later one a distinct
    term. Only built-in array functions and a generator are used, so the whole
    expansion runs in generated code.
    """
    toks = docs.select(*carry, *[tok.alias(f"__t_{name}") for name, tok in fields.items()])
    per_field = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"__t_{name}").alias("tokens"))
                          for name in fields])
    rows = toks.select(*carry, F.inline(per_field))
    expanded = rows.select(*carry, "field", F.size("tokens").alias("__n"),
                           F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias("__pos", "term"))
    is_occ = F.col("__pos") < F.col("__n")
    return expanded.select(*carry, "field", "term", is_occ.cast("long").alias("occ"),
                           (~is_occ).cast("long").alias("doc"))


def term_statistics(docs: DataFrame, fields: Mapping[str, Column] | None = None,
                    weights: Mapping[str, Column] | None = None) -> DataFrame:
    """Per (field, term): total occurrences and number of documents holding it.

    ``fields`` maps a field name to its token-array column (the tokenizer over
    the same-named text column by default). With ``weights`` (name -> numeric
    column), each document counts ``weight`` times, and the result has a
    ``side`` column holding the weight name: this is how a paper that appears in
    many pair rows counts once per row without copying its text per row.
    """
    fields = dict(fields or token_columns())
    carry = [f"__w_{n}" for n in (weights or {})]
    docs = docs.select("*", *[w.alias(f"__w_{n}") for n, w in (weights or {}).items()])
    items = _occurrences_and_distinct(docs, fields, carry)
    if not weights:
        return items.groupBy("field", "term").agg(
            F.sum("occ").cast("bigint").alias("term_count"),
            F.sum("doc").cast("bigint").alias("doc_freq"),
        )
    sums = []
    for n in weights:
        w = F.col(f"__w_{n}").cast("bigint")
        sums += [F.sum(F.col("occ") * w).alias(f"{n}__count"), F.sum(F.col("doc") * w).alias(f"{n}__df")]
    wide = items.groupBy("field", "term").agg(*sums)
    sides = [F.struct(F.lit(n).alias("side"), F.col(f"{n}__count").alias("term_count"),
                      F.col(f"{n}__df").alias("doc_freq")) for n in weights]
    return (wide.select("field", "term", F.inline(F.array(*sides)))
            .where(F.col("doc_freq") > 0)
            .select("side", "field", "term", F.col("term_count").cast("bigint"), F.col("doc_freq").cast("bigint")))


def select_vocabulary(stats: DataFrame, min_df: int = 10, vocab_size: int = 1000,
                      group_cols=("field",), groups: Sequence[tuple] | None = None) -> DataFrame:
    """Keep terms with ``doc_freq >= min_df`` and the ``vocab_size`` most frequent per group.

    ``groups`` lists the values of ``group_cols`` to fit (all fields, or all
    side and field combinations, by default). Each group's top ``vocab_size``
    is a distributed top-k (every task keeps its own best ``vocab_size`` rows),
    and all groups share one shuffle of the statistics. The result, at most
    ``vocab_size`` rows per group, is indexed on the driver and returned as a
    small local DataFrame ``*group_cols, idx, term, term_count, doc_freq``,
    ready to broadcast.
    """
    group_cols = tuple(group_cols)
    if groups is None:
        groups = [(f,) for f in FIELDS] if group_cols == ("field",) else [
            (side, f) for side in SIDES for f in FIELDS]
    # The kept statistics feed one top-k per group; they are held in executor
    # storage while the (small) vocabulary is collected, then released.
    kept = stats.where(F.col("doc_freq") >= min_df).persist(StorageLevel.MEMORY_AND_DISK)
    order = [F.col("term_count").desc(), F.col("term").asc()]
    parts = []
    for values in groups:
        cond = F.lit(True)
        for c, v in zip(group_cols, values):
            cond = cond & (F.col(c) == v)
        parts.append(kept.where(cond).orderBy(*order).limit(vocab_size)
                     .select(*group_cols, "term", "term_count", "doc_freq"))
    top = parts[0]
    for p in parts[1:]:
        top = top.unionByName(p)
    try:
        rows = collect_bounded(top, vocab_size * len(groups), "vocabulary")
    finally:
        kept.unpersist()
    by_group: dict[tuple, list] = {}
    for r in rows:
        by_group.setdefault(tuple(r[c] for c in group_cols), []).append(r)
    out = []
    for key in sorted(by_group):
        # Python orders strings by code point, as Spark orders them by UTF-8 bytes.
        ranked = sorted(by_group[key], key=lambda r: (-r["term_count"], r["term"]))
        out += [(*key, i, r["term"], r["term_count"], r["doc_freq"]) for i, r in enumerate(ranked)]
    schema = ", ".join([f"{c} string" for c in group_cols] +
                       ["idx int", "term string", "term_count bigint", "doc_freq bigint"])
    return stats.sparkSession.createDataFrame(out, schema)


def fit_vocabularies(papers: DataFrame, min_df: int = 10, vocab_size: int = 1000,
                     fields=FIELDS, tokens: Mapping[str, Column] | None = None) -> DataFrame:
    """Shared vocabularies fitted on papers, each paper counting once.

    ``tokens`` maps each field to a ready token-array column (the tokenizer
    over the text column by default).
    """
    stats = term_statistics(papers, dict(tokens) if tokens is not None else token_columns(fields))
    return select_vocabulary(stats, min_df, vocab_size, groups=[(f,) for f in fields])


def vocabulary_of(vocab: DataFrame, field: str) -> DataFrame:
    """The rows of one field, in index order: ``idx, term, term_count, doc_freq``."""
    return vocab.where(F.col("field") == field).select("idx", "term", "term_count", "doc_freq")
