"""Bounded summaries against exact answers."""

import random
from collections import Counter

from pyspark.sql import functions as F

from linkwise.operators.sketches import distinct_terms_estimate, frequent_terms, score_quantiles


def test_frequent_terms_bounds(spark):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(3000)]
    docs = [rng.choices(vocab, weights, k=rng.randint(0, 60)) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for d in docs for t in d], "term string").repartition(7)
    exact = Counter(t for d in docs for t in d)
    total = sum(exact.values())
    got = {r["term"]: r["est_count"] for r in frequent_terms(df, "term", 0.001).collect()}
    for term, n in exact.items():
        if n >= 0.001 * total:
            assert term in got
    for term, est in got.items():
        assert exact[term] >= 0.0005 * total
        assert exact[term] <= est <= exact[term] + 0.0005 * total


def test_distinct_terms_estimate(spark):
    papers = spark.createDataFrame([(i, f"t{i % 700} x", " ".join(f"a{j}" for j in range(i % 50, i % 50 + 40)))
                                    for i in range(3000)], "paper_id bigint, title string, abstract string")
    got = {r["field"]: r["distinct_terms"] for r in distinct_terms_estimate(papers).collect()}
    assert abs(got["title"] - 701) / 701 <= 0.05
    assert abs(got["abstract"] - 89) / 89 <= 0.05


def test_score_quantiles_rank_error(spark):
    rng = random.Random(9)
    scores = [rng.random() ** 3 for _ in range(20000)] + [None] * 10
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    vals = sorted(s for s in scores if s is not None)
    n = len(vals)
    for r in score_quantiles(df).collect():
        below = sum(1 for v in vals if v < r["score"])
        at_or_below = sum(1 for v in vals if v <= r["score"])
        assert below <= (r["q"] + 0.01) * n and at_or_below >= (r["q"] - 0.01) * n
        assert r["score"] in set(vals)
    assert score_quantiles(df.where(F.col("score").isNull())).count() == 0
