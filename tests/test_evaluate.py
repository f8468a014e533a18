"""Exact curves, areas, thinning and ground-truth labels, against brute force on small rows."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from linkwise.operators.evaluate import (accuracy, best_threshold, f1_curve, label_pairs, pr_auc, roc_auc,
                                         thinned_curve)

GOLDEN = [(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 1), (0.2, 0), (0.2, 0)]
GOLDEN_CURVE = {0.9: (1, 0, 2, 3, 0.5), 0.8: (2, 1, 1, 2, 0.666667), 0.4: (3, 1, 0, 2, 0.857143),
                0.2: (3, 3, 0, 0, 0.666667)}


def _frame(spark, rows):
    return spark.createDataFrame(rows, "score double, label int")


def r6(x: float) -> float:
    """Round to 6 places, half away from zero, on the shortest decimal form of ``x``."""
    return float(Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


def _brute_curve(rows):
    s = [(r6(x), y) for x, y in rows if x is not None and y is not None]
    out = {}
    for t in {x for x, _ in s}:
        tp = sum(1 for x, y in s if x >= t and y == 1)
        fp = sum(1 for x, y in s if x >= t and y != 1)
        fn = sum(1 for x, y in s if x < t and y == 1)
        tn = sum(1 for x, y in s if x < t and y != 1)
        d = 2 * tp + fp + fn
        out[t] = (tp, fp, fn, tn, 0.0 if d == 0 else 2 * tp / d)
    return out


def test_golden_curve(spark):
    got = {r["threshold"]: (r["tp"], r["fp"], r["fn"], r["tn"], round(r["f1"], 6))
           for r in f1_curve(_frame(spark, GOLDEN)).collect()}
    assert got == GOLDEN_CURVE


def _random_rows(n, seed, null_every=17):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        score = round(rng.random(), rng.choice([2, 3, 7]))
        rows.append((None if i % null_every == 0 else score, rng.choice([0, 1, None] if i % 11 == 0 else [0, 1])))
    return rows + [(0.0, 1), (1.0, 0), (0.0005, 1), (0.9995, 0)]


def test_curve_matches_brute_force_and_laws(spark):
    rows = _random_rows(3000, 1)
    got = {r["threshold"]: (r["tp"], r["fp"], r["fn"], r["tn"], r["f1"])
           for r in f1_curve(_frame(spark, rows)).collect()}
    want = _brute_curve(rows)
    assert got.keys() == want.keys()
    for t in want:
        assert got[t][:4] == want[t][:4] and math.isclose(got[t][4], want[t][4], abs_tol=1e-12)
    ordered = sorted(got.items(), reverse=True)
    for (t1, a), (t2, b) in zip(ordered, ordered[1:]):
        assert b[0] >= a[0] and b[1] >= a[1]
        assert a[0] + a[2] == b[0] + b[2] and a[1] + a[3] == b[1] + b[3]
    assert ordered[-1][1][2] == 0 and ordered[-1][1][3] == 0


def test_best_threshold(spark):
    best = best_threshold(f1_curve(_frame(spark, GOLDEN))).collect()
    assert len(best) == 1 and best[0]["threshold"] == 0.4
    assert best_threshold(f1_curve(_frame(spark, []))).count() == 0


def test_roc_auc_brute_force(spark):
    rows = _random_rows(800, 2)
    clean = [(r6(x), y) for x, y in rows if x is not None and y is not None]
    pos = [x for x, y in clean if y == 1]
    neg = [x for x, y in clean if y == 0]
    want = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    got = roc_auc(f1_curve(_frame(spark, rows), keep_counts=True)).collect()[0]
    assert (got["n_pos"], got["n_neg"]) == (len(pos), len(neg))
    assert math.isclose(got["auc"], want, rel_tol=1e-12)
    empty = roc_auc(f1_curve(_frame(spark, [(0.5, 1)]), keep_counts=True)).collect()[0]
    assert empty["auc"] is None


def test_pr_auc_brute_force(spark):
    rows = _random_rows(500, 3)
    curve = sorted(_brute_curve(rows).items(), reverse=True)
    pts = [(c[0] / (c[0] + c[2]), c[0] / (c[0] + c[1])) for _, c in curve]
    pts = [(0.0, pts[0][1])] + pts
    want = sum((r2 - r1) * (p1 + p2) / 2 for (r1, p1), (r2, p2) in zip(pts, pts[1:]))
    got = pr_auc(f1_curve(_frame(spark, rows), keep_counts=True)).collect()[0]
    assert got["points"] == len(curve)
    assert math.isclose(got["auc"], want, rel_tol=1e-9)


def test_thinned_curve_bounds(spark):
    rows = [(round(i / 5000, 6), i % 3 == 0) for i in range(5000)] + [(0.5, 1)] * 400
    rows = [(x, int(y)) for x, y in rows]
    full = {r["threshold"]: tuple(r) for r in f1_curve(_frame(spark, rows)).collect()}
    thin = [tuple(r) for r in thinned_curve(f1_curve(_frame(spark, rows), keep_counts=True), 1000).collect()]
    n = len(rows)
    bound = math.ceil(2 * n / 1000)
    assert 1 <= len(thin) <= 1000
    kept = sorted(r[0] for r in thin)
    assert kept[-1] == max(full)
    for r in thin:
        assert full[r[0]] == r
    scores = sorted(r6(x) for x, _ in rows)
    for lo, hi in zip(kept, kept[1:]):
        assert sum(1 for s in scores if lo < s < hi) <= bound
    assert sum(1 for s in scores if s < kept[0]) <= bound


def test_label_pairs_and_accuracy(spark):
    pairs = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (1, 3, 0.0), (1, 2, 0.0), (9, 9, None)],
                                  "source_id bigint, target_id bigint, prediction double")
    edges = spark.createDataFrame([(1, 2), (1, 2), (3, 1)], "citing_id bigint, cited_id bigint")
    got = sorted(tuple(r) for r in label_pairs(pairs, edges).collect())
    assert got == sorted([(1, 2, 1.0, 1.0, 1.0), (2, 1, 1.0, 0.0, 1.0), (1, 3, 0.0, 0.0, 1.0),
                          (1, 2, 0.0, 1.0, 1.0), (9, 9, None, 0.0, 0.0)], key=lambda t: tuple(
                              (x is None, x) for x in t))
    acc = accuracy(label_pairs(pairs, edges)).collect()[0]
    assert (acc["n"], acc["correct"], acc["correct_undirected"]) == (4, 2, 2)
    none = accuracy(label_pairs(pairs.where("prediction is null"), edges)).collect()[0]
    assert none["n"] == 0 and none["accuracy"] is None


def test_areas_and_penalties_without_usable_rows(spark, monkeypatch):
    from linkwise.operators.evaluate import f1_curve, pr_auc
    from linkwise.plans import features

    rows = spark.createDataFrame([(0.2, 0), (0.7, 0)], "score double, label int")
    assert pr_auc(f1_curve(rows, keep_counts=True)).collect()[0]["auc"] is None
    none = spark.createDataFrame([], "label int, abstract_dist double, title_dist double, year_diff int")
    monkeypatch.setattr(features, "labelled_features", lambda *_: none)
    got = features.penalty_check(spark, "").collect()
    assert len(got) == 3 and all(r["corr"] is None and r["passes"] is False for r in got)
