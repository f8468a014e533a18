"""The three pair features: abstract distance, title distance and year gap.

Two vocabulary modes:

``shared``
    One vocabulary per field, fitted once on papers (each paper counting once)
    and used for both endpoints, so distances are symmetric and a paper is at
    distance 0 from itself.
``per_side``
    Four vocabularies (source and target side, title and abstract) fitted on
    the pair rows themselves, each paper counting once per pair row in which it
    appears on that side. Source counts are indexed by the source vocabulary and
    target counts by the target vocabulary, and the two are compared index by
    index even where an index means different words.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.functions.packed_vectors import pack_vector, packed_distance
from linkwise.functions.vectors import squared_distance, year_gap
from linkwise.session import materialize
from linkwise.operators.joins import hot_keys_of, prefixed, salted_join
from linkwise.operators.vectors import paper_vectors
from linkwise.operators.vocabulary import (FIELDS, fit_vocabularies, select_vocabulary, term_statistics,
                                           token_columns)

FEATURES = ("abstract_dist", "title_dist", "year_diff")


class UnknownEndpointError(ValueError):
    """Raised when pairs name papers that do not exist and rejection was requested."""


def pair_hot_keys(pairs: DataFrame, src: str = "source_id", dst: str = "target_id") -> tuple[dict, dict]:
    """Hot source and target ids of a pair table, from its key columns alone (one job)."""
    found = hot_keys_of(pairs, [src, dst])
    return found[src], found[dst]


def check_endpoints(pairs: DataFrame, paper_ids: DataFrame, on_missing: str,
                    src: str = "source_id", dst: str = "target_id", id_col: str = "paper_id") -> None:
    """Raise when ``on_missing == "error"`` and some pair names an unknown paper."""
    if on_missing == "drop":
        return
    if on_missing != "error":
        raise ValueError("on_missing must be 'drop' or 'error'")
    ids = paper_ids.select(F.col(id_col).alias("__id"))
    endpoints = pairs.select(F.col(src).alias("e")).union(pairs.select(F.col(dst).alias("e"))).distinct()
    missing = endpoints.join(ids, F.col("e") == F.col("__id"), "left_anti").limit(5).collect()
    if missing:
        raise UnknownEndpointError(f"pairs name unknown papers, for example {[r['e'] for r in missing]}")


def packed_vectors(vectors: DataFrame) -> DataFrame:
    """Paper vectors in packed form: less to move with each pair, and distances in a fraction of the time.

    Packing and distances run in Python workers, so it pays where pairs are far more than papers.
    """
    return vectors.select(*[pack_vector(c).alias(c) if c.endswith("_vec") else c for c in vectors.columns])


def features_from_vectors(pairs: DataFrame, src_vectors: DataFrame, dst_vectors: DataFrame,
                          src: str = "source_id", dst: str = "target_id", id_col: str = "paper_id",
                          hot: tuple[Mapping, Mapping] | None = None) -> DataFrame:
    """Join both endpoints' vectors to the pairs (inner) and compute the features.

    Pairs keep all their own columns; the three feature columns are appended.
    Pairs whose source or target has no vector row are dropped. Vectors can be maps or, on both
    sides, packed (from :func:`packed_vectors`).
    """
    distance = packed_distance if dict(src_vectors.dtypes)["abstract_vec"] == "binary" else squared_distance
    hot_src, hot_dst = hot or ({}, {})
    value_cols = [c for c in src_vectors.columns if c != id_col]
    s = prefixed(src_vectors, "src_", id_col, value_cols)
    d = prefixed(dst_vectors, "dst_", id_col, value_cols)
    joined = salted_join(pairs, src, s, "src_key", "inner", hot_src)
    joined = salted_join(joined, dst, d, "dst_key", "inner", hot_dst)
    return joined.select(
        *pairs.columns,
        distance("src_abstract_vec", "dst_abstract_vec").alias("abstract_dist"),
        distance("src_title_vec", "dst_title_vec").alias("title_dist"),
        year_gap("src_year", "dst_year").alias("year_diff"),
    )


def pair_features(pairs: DataFrame, papers: DataFrame, vocab: DataFrame | None = None,
                  vectors: DataFrame | None = None, min_df: int = 10, vocab_size: int = 1000,
                  on_missing: str = "drop", src: str = "source_id", dst: str = "target_id",
                  hot: tuple[Mapping, Mapping] | None = None) -> DataFrame:
    """Shared-vocabulary features for every pair whose two papers are known.

    Pass ``vocab`` (from :func:`fit_vocabularies`) or ready ``vectors`` (from
    :func:`paper_vectors`) to reuse them across pair tables; otherwise the
    vocabulary is fitted on ``papers`` here. Repeated pairs and self-pairs are
    kept. ``on_missing="error"`` raises instead of dropping pairs with an
    unknown endpoint.
    """
    check_endpoints(pairs, papers, on_missing, src, dst)
    if vectors is None:
        vocab = vocab if vocab is not None else fit_vocabularies(papers, min_df, vocab_size)
        vectors = paper_vectors(papers, vocab)
    hot = hot if hot is not None else pair_hot_keys(pairs, src, dst)
    return features_from_vectors(pairs, vectors, vectors, src, dst, hot=hot)


def known_pairs(pairs: DataFrame, papers: DataFrame, src: str = "source_id", dst: str = "target_id",
                id_col: str = "paper_id", hot: tuple[Mapping, Mapping] | None = None) -> DataFrame:
    """The pair rows whose source and target both name papers (repeats kept)."""
    hot_src, hot_dst = hot or ({}, {})
    ids = papers.select(F.col(id_col).alias("__sid"))
    kept = salted_join(pairs, src, ids, "__sid", "left_semi", hot_src)
    ids = papers.select(F.col(id_col).alias("__did"))
    return salted_join(kept, dst, ids, "__did", "left_semi", hot_dst)


def side_weights(pairs: DataFrame, src: str = "source_id", dst: str = "target_id") -> DataFrame:
    """Per paper: the number of pair rows naming it as source and as target."""
    ends = pairs.select(F.col(src).alias("paper_id"), F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
        pairs.select(F.col(dst).alias("paper_id"), F.lit(0).alias("s"), F.lit(1).alias("t")))
    return ends.groupBy("paper_id").agg(F.sum("s").cast("bigint").alias("w_source"),
                                         F.sum("t").cast("bigint").alias("w_target"))


def per_side_vocabularies(pair_rows: DataFrame, papers: DataFrame, min_df: int = 10, vocab_size: int = 1000,
                          src: str = "source_id", dst: str = "target_id", fields=FIELDS,
                          tokens: dict | None = None) -> DataFrame:
    """The four per-side vocabularies over ``pair_rows`` (already restricted to known papers).

    A paper's tokens count once per pair row naming it on that side. Instead of
    copying text into every pair row, each paper is joined to its two pair
    counts and its terms are weighted by them, so the text is read once.
    ``tokens`` maps fields to ready token-array columns of ``papers``.
    Returns ``side, field, idx, term, term_count, doc_freq``.
    """
    weights = side_weights(pair_rows, src, dst)
    # Texts are as they were when they are joined, and tokens come after. Hashing the weights spares sorting the texts.
    weighted = papers.join(weights.hint("shuffle_hash"), "paper_id")
    stats = term_statistics(weighted, dict(tokens) if tokens is not None else token_columns(fields),
                            weights={"source": F.col("w_source"), "target": F.col("w_target")})
    return select_vocabulary(stats, min_df, vocab_size, group_cols=("side", "field"))


def per_side_vectors(rows: DataFrame, papers: DataFrame, min_df: int = 10, vocab_size: int = 1000,
                     src: str = "source_id", dst: str = "target_id",
                     vocab: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Source-side and target-side paper vectors over per-side vocabularies of ``rows``.

    Papers are tokenized once for the four vocabularies and once for all four
    vectors. Tokens take several times the room of their text, so they aren't
    kept in between. The vectors are packed, since one goes along with each pair.
    """
    vocab = vocab if vocab is not None else per_side_vocabularies(rows, papers, min_df, vocab_size, src, dst)
    both = materialize(packed_vectors(paper_vectors(papers, vocab)), "per-side-vectors")

    def side(name: str) -> DataFrame:
        return both.select("paper_id", "year", *[F.col(f"{name}_{f}_vec").alias(f"{f}_vec") for f in FIELDS])
    return side("source"), side("target")


def pair_features_per_side(pairs: DataFrame, papers: DataFrame, min_df: int = 10, vocab_size: int = 1000,
                           src: str = "source_id", dst: str = "target_id",
                           vocab: DataFrame | None = None) -> DataFrame:
    """Features with per-side vocabularies, compared index by index.

    The vocabularies are fitted on the known pair rows of ``pairs`` itself
    unless ``vocab`` (from :func:`per_side_vocabularies`) is given.
    """
    hot = pair_hot_keys(pairs, src, dst)
    rows = materialize(known_pairs(pairs, papers, src, dst, hot=hot), "known-pairs")
    src_vectors, dst_vectors = per_side_vectors(rows, papers, min_df, vocab_size, src, dst, vocab)
    return features_from_vectors(rows, src_vectors, dst_vectors, src, dst, hot=hot)
