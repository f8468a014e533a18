"""Approximate jobs on real tables, checked against the exact answers they approximate."""

import math

import pandas as pd

from linkwise.plans import scoring, text


def test_approx_distinct_terms_within_five_percent(spark, sf001):
    est = {r["field"]: r["distinct_terms"] for r in text.approx_distinct_terms(spark, sf001).collect()}
    exact = text.term_statistics(spark, sf001).groupBy("field").count().toPandas()
    for _, r in exact.iterrows():
        assert abs(est[r["field"]] - r["count"]) / r["count"] <= 0.05


def test_approx_term_counts_bounds(spark, sf001):
    stats = text.term_statistics(spark, sf001).where("field = 'abstract'").toPandas()
    total = int(stats["term_count"].sum())
    exact = dict(zip(stats["term"], stats["term_count"]))
    got = {r["term"]: r["est_count"] for r in text.approx_term_counts(spark, sf001).collect()}
    for term, n in exact.items():
        if n >= 0.001 * total:
            assert term in got, term
    for term, est in got.items():
        assert exact[term] >= 0.0005 * total
        assert exact[term] <= est <= exact[term] + 0.0005 * total


def test_approx_score_quantiles_rank_error(spark, sf001):
    scores = sorted(r["score"] for r in scoring.score_candidates(spark, sf001).collect() if r["score"] is not None)
    n = len(scores)
    rows = scoring.approx_score_quantiles(spark, sf001).collect()
    assert len(rows) == 9
    for r in rows:
        below = sum(1 for s in scores if s < r["score"])
        at_or_below = sum(1 for s in scores if s <= r["score"])
        assert below <= (r["q"] + 0.01) * n and at_or_below >= (r["q"] - 0.01) * n


def test_approx_f1_curve_rows_are_exact_and_spaced(spark, sf001):
    full = scoring.f1_by_threshold(spark, sf001).toPandas().set_index("threshold")
    thin = scoring.approx_f1_curve(spark, sf001).toPandas()
    counts = scoring.score_pairs(spark, sf001).where("label is not null and score is not null").selectExpr(
        "round(score, 6) AS s").toPandas()["s"]
    n = len(counts)
    assert 1 <= len(thin) <= 1000 and thin["threshold"].max() == full.index.max()
    for _, r in thin.iterrows():
        assert tuple(full.loc[r["threshold"]]) == (r["tp"], r["fp"], r["fn"], r["tn"], r["f1"])
    kept = sorted(thin["threshold"])
    bound = math.ceil(2 * n / 1000)
    for lo, hi in zip(kept, kept[1:]):
        assert ((counts > lo) & (counts < hi)).sum() <= bound
    assert (counts < kept[0]).sum() <= bound


def test_pr_auc_matches_curve(spark, sf001):
    got = {r["split"]: r for r in scoring.pr_auc_by_split(spark, sf001).collect()}
    for split, curve in (("train", scoring.f1_by_threshold(spark, sf001)),
                         ("test", scoring.test_f1_by_threshold(spark, sf001))):
        c = curve.toPandas().sort_values("threshold", ascending=False)
        recall = c["tp"] / (c["tp"] + c["fn"])
        precision = c["tp"] / (c["tp"] + c["fp"])
        pts = [(0.0, precision.iloc[0])] + list(zip(recall, precision))
        want = sum((r2 - r1) * (p1 + p2) / 2 for (r1, p1), (r2, p2) in zip(pts, pts[1:]))
        assert got[split]["points"] == len(c)
        assert math.isclose(got[split]["auc"], want, rel_tol=1e-9)
    assert isinstance(pd.__version__, str)
