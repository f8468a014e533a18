"""Golden five-paper graph: vocabularies and distances in both modes, and unknown endpoints."""

import random

import pytest
from pyspark.sql import functions as F

from linkwise.functions import vectors
from linkwise.operators.features import (UnknownEndpointError, known_pairs, pair_features,
                                         pair_features_per_side, per_side_vocabularies)
from linkwise.operators.vectors import count_vectors_long, paper_vectors
from linkwise.operators.vocabulary import fit_vocabularies, term_statistics
from linkwise.plans.features import shared_vectors

# A made-up five-paper network (id;year;title;authors;journal;abstract).
PAPERS = [
    (1, 1995, "string theory", "A. Ada", "J1", "string duality string"),
    (2, 1997, "string duality", "B. Bo", None, "duality brane"),
    (3, 2003, "black hole", "C. Cy,D. Di", "J2", "black hole entropy"),
    (4, 1993, "brane theory", "E. Ed", None, "brane string"),
    (5, 2000, "lone paper", "F. Fa", "J1", "unused text"),
]
PAIRS = [(2, 1, 1), (3, 1, 0), (3, 2, 0), (2, 4, 1), (1, 4, 1), (3, 4, 0)]
# source, target -> year_diff, shared abstract, shared title, per-side abstract, per-side title
EXPECTED = {
    (2, 1): (2, 5, 2, 6, 1),
    (3, 1): (8, 8, 4, 1, 2),
    (3, 2): (6, 5, 4, 2, 3),
    (2, 4): (4, 2, 4, 1, 3),
    (1, 4): (2, 3, 2, 1, 3),
    (3, 4): (10, 5, 4, 2, 0),
}


@pytest.fixture()
def graph(spark):
    papers = spark.createDataFrame(PAPERS, "paper_id bigint, year int, title string, authors string, "
                                           "journal string, abstract string")
    pairs = spark.createDataFrame(PAIRS, "source_id bigint, target_id bigint, label int")
    return papers, pairs


def test_shared_vocabularies(graph):
    papers, _ = graph
    vocab = fit_vocabularies(papers, min_df=1, vocab_size=1000)
    got = {f: [r["term"] for r in vocab.where(F.col("field") == f).orderBy("idx").collect()]
           for f in ("title", "abstract")}
    assert got["abstract"] == ["string", "brane", "duality", "black", "entropy", "hole", "text", "unused"]
    assert got["title"] == ["string", "theory", "black", "brane", "duality", "hole", "lone", "paper"]


def test_per_side_vocabularies(graph):
    papers, pairs = graph
    vocab = per_side_vocabularies(known_pairs(pairs, papers), papers, min_df=1, vocab_size=3)
    got = {(r["side"], r["field"]): [] for r in vocab.collect()}
    for r in vocab.orderBy("side", "field", "idx").collect():
        got[(r["side"], r["field"])].append(r["term"])
    assert got[("source", "abstract")] == ["black", "duality", "entropy"]
    assert got[("source", "title")] == ["black", "hole", "string"]
    assert got[("target", "abstract")] == ["string", "brane", "duality"]
    assert got[("target", "title")] == ["theory", "brane", "string"]


def test_shared_and_per_side_distances(graph):
    papers, pairs = graph
    shared = {(r["source_id"], r["target_id"]): r for r in
              pair_features(pairs, papers, min_df=1, vocab_size=1000).collect()}
    per_side = {(r["source_id"], r["target_id"]): r for r in
                pair_features_per_side(pairs, papers, min_df=1, vocab_size=3).collect()}
    assert set(shared) == set(EXPECTED) == set(per_side)
    for key, (gap, sa, st, pa, pt) in EXPECTED.items():
        assert (shared[key]["year_diff"], shared[key]["abstract_dist"], shared[key]["title_dist"]) == (gap, sa, st)
        assert (per_side[key]["abstract_dist"], per_side[key]["title_dist"]) == (pa, pt)


def test_unknown_endpoints_drop_or_raise(graph, spark):
    papers, pairs = graph
    dirty = pairs.unionByName(spark.createDataFrame([(9, 2, 1), (1, 8, 0)], pairs.schema))
    rows = pair_features(dirty, papers, min_df=1).collect()
    assert {(r["source_id"], r["target_id"]) for r in rows} == set(EXPECTED)
    with pytest.raises(UnknownEndpointError):
        pair_features(dirty, papers, min_df=1, on_missing="error")


def test_shared_features_symmetric_and_zero_on_self(graph, spark):
    papers, _ = graph
    both = spark.createDataFrame([(a, b, 1) for a in range(1, 6) for b in range(1, 6)],
                                 "source_id bigint, target_id bigint, label int")
    rows = {(r["source_id"], r["target_id"]): r for r in pair_features(both, papers, min_df=1).collect()}
    for (a, b), r in rows.items():
        other = rows[(b, a)]
        assert (r["abstract_dist"], r["title_dist"]) == (other["abstract_dist"], other["title_dist"])
        if a == b:
            assert r["abstract_dist"] == 0 and r["title_dist"] == 0


def test_repeats_kept_and_partitioning_free(graph, spark):
    papers, pairs = graph
    doubled = pairs.unionByName(pairs).repartition(5)
    a = sorted(tuple(r) for r in pair_features(doubled, papers, min_df=1).collect())
    b = sorted(tuple(r) for r in pair_features(pairs.coalesce(1), papers, min_df=1).collect())
    assert a == sorted(b + b)


def test_distance_matches_mllib(graph):
    from pyspark.ml.linalg import Vectors

    papers, _ = graph
    vocab = fit_vocabularies(papers, min_df=1)
    vec = {r["paper_id"]: r for r in paper_vectors(papers, vocab).collect()}
    size = 8
    for a in vec:
        for b in vec:
            va = Vectors.sparse(size, dict(vec[a]["abstract_vec"]))
            vb = Vectors.sparse(size, dict(vec[b]["abstract_vec"]))
            want = Vectors.squared_distance(va, vb)
            assert want == sum((vec[a]["abstract_vec"].get(i, 0) - vec[b]["abstract_vec"].get(i, 0)) ** 2
                               for i in range(size))


def test_count_vectors_match_count_vectorizer(graph):
    from pyspark.ml.feature import CountVectorizerModel

    papers, _ = graph
    vocab = fit_vocabularies(papers, min_df=1)
    terms = [r["term"] for r in vocab.where("field = 'abstract'").orderBy("idx").collect()]
    long = {(r["paper_id"], r["idx"]): r["n"] for r in
            count_vectors_long(papers, vocab).where("field = 'abstract'").collect()}
    toks = papers.select("paper_id", F.split(F.lower("abstract"), " ").alias("t"))
    model = CountVectorizerModel.from_vocabulary(terms, inputCol="t", outputCol="v")
    for r in model.transform(toks).collect():
        v = r["v"]
        assert {(r["paper_id"], int(i)): int(x) for i, x in zip(v.indices, v.values)} == {
            k: n for k, n in long.items() if k[0] == r["paper_id"]}


def test_term_statistics_laws(graph):
    papers, _ = graph
    stats = term_statistics(papers).collect()
    for r in stats:
        assert 1 <= r["doc_freq"] <= r["term_count"]
    assert sum(r["term_count"] for r in stats if r["field"] == "abstract") == 12


def test_tokens_are_not_kept(graph, monkeypatch):
    """They take several times the room of the papers' text."""
    papers, pairs = graph
    kept, persist = [], type(papers).persist
    monkeypatch.setattr(type(papers), "persist", lambda df, *level: kept.append(dict(df.dtypes)) or persist(df, *level))
    assert pair_features_per_side(pairs, papers, min_df=1, vocab_size=3).count() > 0
    shared_vectors(papers)
    assert kept and not any("array<string>" in types.values() for types in kept)


def test_distances_of_many_and_wide_vectors(spark):
    """Far indices, empty and missing vectors."""
    rng = random.Random(6)
    rows = [tuple({rng.choice([rng.randrange(40), 9_999]): rng.randint(1, 9) for _ in range(rng.randrange(6))} for _ in "ab") for _ in range(200)]
    df = spark.createDataFrame([*rows, (None, {1: 1}), ({1: 1}, None)], "a map<int,int>, b map<int,int>").coalesce(1)
    want = [sum((a.get(k, 0) - b.get(k, 0)) ** 2 for k in a.keys() | b.keys()) for a, b in rows]
    assert [r[0] for r in df.select(vectors.squared_distance("a", "b")).collect()] == [*want, None, None]
