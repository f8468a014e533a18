"""Raw term-count vectors of papers over fitted vocabularies.

Each paper is tokenized and counted once, before any pair join, so a paper
that sits in many pairs is not re-tokenized per pair. The vocabulary is a small
bounded table (``vocab_size`` rows per field) and is always broadcast.
Counts are 32-bit (a document holds far fewer than 2^31 tokens), which keeps
the vectors that travel with each pair through the endpoint joins small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwise.operators.topk import collect_bounded
from linkwise.operators.vocabulary import FIELDS, SIDES, token_columns

# Vocabularies are small by definition; a longer one isn't meant to be held whole.
MAX_TERMS = 1_000_000


def count_vectors_long(papers: DataFrame, vocab: DataFrame, id_col: str = "paper_id",
                       fields: Sequence[str] = FIELDS, tokens: Mapping[str, Column] | None = None) -> DataFrame:
    """Long form ``id, field, idx, n``: one row per paper, field and vocabulary term present.

    Tokens outside the vocabulary are ignored; no weighting or normalising. The rows are those of
    :func:`paper_vectors`, expanded where the paper is, so nothing is shuffled.
    """
    vectors = paper_vectors(papers, vocab, id_col, fields, (), tokens)
    by_field = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}_vec").alias("vec")) for f in fields])
    return vectors.select(id_col, F.inline(by_field)).select(id_col, "field", F.explode("vec").alias("idx", "n"))


def paper_vectors(papers: DataFrame, vocab: DataFrame, id_col: str = "paper_id",
                  fields: Sequence[str] = FIELDS, keep: Sequence[str] = ("year",),
                  tokens: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per paper: ``id, *keep, <field>_vec`` with ``map<int, int>`` count vectors.

    Every paper is present; a paper without vocabulary terms in a field gets an
    empty map. MLlib counts each row's terms where the row is, so nothing is
    shuffled. The vocabulary (``vocab_size`` terms a field and side, indices from 0
    without gaps) goes to the tasks. ``tokens`` maps each field to a ready
    token-array column (the tokenizer over the text column by default).

    When ``vocab`` has a ``side`` column (per-side vocabularies), every side's
    vectors are built in the same pass, as ``<side>_<field>_vec``.
    """
    cols = dict(tokens) if tokens is not None else token_columns(fields)
    sides = list(SIDES) if "side" in vocab.columns else [None]
    side = F.col("side") if "side" in vocab.columns else F.lit(None).cast("string")
    terms: dict[tuple, list[str]] = {}
    for row in sorted(collect_bounded(vocab.select(side.alias("side"), "field", "idx", "term"), MAX_TERMS, "vocabulary"),
                      key=lambda r: r["idx"]):
        terms.setdefault((row["side"], row["field"]), []).append(row["term"])
    none = F.array().cast("array<string>")
    out = papers.select(id_col, *keep, *[F.coalesce(cols[f], none).alias(f"__{f}") for f in fields])
    maps = []
    for s in sides:
        for f in fields:
            name = f"{f}_vec" if s is None else f"{s}_{f}_vec"
            if (s, f) not in terms:
                maps.append(F.map_from_arrays(F.array(), F.array()).cast("map<int,int>").alias(name))
                continue
            out = CountVectorizerModel.from_vocabulary(terms[s, f], f"__{f}", f"__{name}").transform(out)
            vector = F.unwrap_udt(f"__{name}")
            maps.append(F.map_from_arrays(vector["indices"], vector["values"].cast("array<int>")).alias(name))
    return out.select(id_col, *keep, *maps)


def drop_empty_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Keep rows whose count vector has at least one entry."""
    return df.where(F.size(F.col(vector_col)) > 0)
