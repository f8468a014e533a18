"""Scoring and evaluation jobs with a stored link model.

The stored model is a fixed set of coefficients (as a fitted model would be
loaded from storage); scoring is a Column expression over the pair features.
Candidate pairs are labelled from the ground-truth citation network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.operators import bootstrap
from linkwise.operators.evaluate import (accuracy, best_threshold, f1_curve, label_pairs, pr_auc, roc_auc,
                                         thinned_curve)
from linkwise.operators.model import LinkModel
from linkwise.operators.sketches import score_quantiles
from linkwise.operators.features import pair_features as _pair_features, pair_hot_keys
from linkwise.plans.features import CANDIDATE_PAIR_FEATURES_SQL, PAIR_FEATURES_SQL, shared_features, shared_vectors
from linkwise.sources.sinks import read_predictions, write_predictions as _write_predictions
from linkwise.session import new_output_path, run_concurrently
from linkwise.sources.tables import read_table

# Coefficients of the stored model: abstract distance, title distance, year gap; intercept.
STORED_MODEL = LinkModel(intercept=0.7, coefficients=(-0.004, -0.08, -0.13))

# The stored model as SQL over the feature columns, for the reference queries below.
LINEAR_SQL = "(-0.004 * abstract_dist + -0.08 * title_dist + -0.13 * year_diff + 0.7)"
SCORE_SQL = f"1 / (1 + exp(-{LINEAR_SQL}))"
PREDICTION_SQL = f"CASE WHEN {LINEAR_SQL} IS NULL THEN NULL WHEN {LINEAR_SQL} > 0 THEN 1.0 ELSE 0.0 END"

SCORE_PAIRS_SQL = f"""
SELECT source_id, target_id, label, {SCORE_SQL} AS score, {PREDICTION_SQL} AS prediction
FROM ({PAIR_FEATURES_SQL}) f
"""
SCORE_CANDIDATES_SQL = f"""
SELECT source_id, target_id, {SCORE_SQL} AS score, {PREDICTION_SQL} AS prediction
FROM ({CANDIDATE_PAIR_FEATURES_SQL}) f
"""
LABEL_CANDIDATES_SQL = """
SELECT t.source_id, t.target_id,
       CASE WHEN EXISTS (SELECT 1 FROM citations c WHERE c.citing_id = t.source_id AND c.cited_id = t.target_id)
            THEN 1.0 ELSE 0.0 END AS label,
       CASE WHEN EXISTS (SELECT 1 FROM citations c WHERE (c.citing_id = t.source_id AND c.cited_id = t.target_id)
                                                      OR (c.citing_id = t.target_id AND c.cited_id = t.source_id))
            THEN 1.0 ELSE 0.0 END AS label_undirected
FROM test_pairs t
"""
LABELLED_CANDIDATE_SCORES_SQL = f"""
SELECT s.source_id, s.target_id, s.score, s.prediction,
       CASE WHEN EXISTS (SELECT 1 FROM citations c WHERE c.citing_id = s.source_id AND c.cited_id = s.target_id)
            THEN 1.0 ELSE 0.0 END AS label,
       CASE WHEN EXISTS (SELECT 1 FROM citations c WHERE (c.citing_id = s.source_id AND c.cited_id = s.target_id)
                                                      OR (c.citing_id = s.target_id AND c.cited_id = s.source_id))
            THEN 1.0 ELSE 0.0 END AS label_undirected
FROM ({SCORE_CANDIDATES_SQL}) s
"""


def curve_sql(rows_sql: str) -> str:
    """Exact confusion counts and F1 at every distinct rounded score of ``rows_sql`` (score, label)."""
    return f"""
WITH r AS (SELECT round(score, 6) AS s, label FROM ({rows_sql}) x WHERE score IS NOT NULL AND label IS NOT NULL),
c AS (SELECT s, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
      FROM r GROUP BY s),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM c),
k AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp FROM c)
SELECT k.s AS threshold, k.tp::BIGINT AS tp, k.fp::BIGINT AS fp, (t.p - k.tp)::BIGINT AS fn,
       (t.n - k.fp)::BIGINT AS tn,
       CASE WHEN 2 * k.tp + k.fp + (t.p - k.tp) = 0 THEN 0.0
            ELSE 2.0 * k.tp / (2 * k.tp + k.fp + (t.p - k.tp)) END AS f1
FROM k, t
"""


F1_BY_THRESHOLD_SQL = curve_sql(SCORE_PAIRS_SQL)
TEST_F1_BY_THRESHOLD_SQL = curve_sql(LABELLED_CANDIDATE_SCORES_SQL)
BEST_F1_THRESHOLD_SQL = f"""
SELECT threshold, f1, tp, fp, fn, tn FROM ({F1_BY_THRESHOLD_SQL}) c ORDER BY f1 DESC, threshold DESC LIMIT 1
"""


def roc_sql(rows_sql: str, split: str) -> str:
    return f"""
SELECT '{split}' AS split, coalesce(sum(pos), 0)::BIGINT AS n_pos, coalesce(sum(neg), 0)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM (SELECT s, pos, neg, sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
      FROM (SELECT round(score, 6) AS s, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
                   sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
            FROM ({rows_sql}) x WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY 1) c) w
"""


ROC_AUC_SQL = f"{roc_sql(SCORE_PAIRS_SQL, 'train')} UNION ALL {roc_sql(LABELLED_CANDIDATE_SCORES_SQL, 'test')}"

def pr_sql(curve: str, split: str) -> str:
    """Trapezoid precision-recall area over a curve, points by threshold descending from (0, first precision)."""
    return f"""
SELECT '{split}' AS split, count(*)::BIGINT AS points,
       CASE WHEN max(tp + fn) > 0 THEN sum((r - r0) * (p + coalesce(p0, p)) / 2) END AS auc
FROM (SELECT tp, fn, r, p, lag(r, 1, 0.0) OVER (ORDER BY threshold DESC) AS r0,
             lag(p, 1, NULL) OVER (ORDER BY threshold DESC) AS p0
      FROM (SELECT threshold, tp, fn, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS r,
                   tp / (tp + fp) AS p FROM ({curve}) c) x) w
"""


PR_AUC_SQL = f"{pr_sql(F1_BY_THRESHOLD_SQL, 'train')} UNION ALL {pr_sql(TEST_F1_BY_THRESHOLD_SQL, 'test')}"

GROUND_TRUTH_ACCURACY_SQL = f"""
SELECT count(*)::BIGINT AS n, coalesce(sum(CASE WHEN prediction = label THEN 1 ELSE 0 END), 0)::BIGINT AS correct,
       CASE WHEN count(*) > 0 THEN sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) END AS accuracy,
       coalesce(sum(CASE WHEN prediction = label_undirected THEN 1 ELSE 0 END), 0)::BIGINT AS correct_undirected,
       CASE WHEN count(*) > 0 THEN sum(CASE WHEN prediction = label_undirected THEN 1 ELSE 0 END) / count(*) END
         AS accuracy_undirected
FROM ({LABELLED_CANDIDATE_SCORES_SQL}) x WHERE prediction IS NOT NULL
"""
WRITE_PREDICTIONS_SQL = f"""
SELECT source_id, target_id, prediction FROM ({SCORE_CANDIDATES_SQL}) x WHERE prediction IS NOT NULL
"""
SINGLE_COLUMN_PREDICTIONS_SQL = f"""
SELECT prediction FROM ({SCORE_CANDIDATES_SQL}) x WHERE prediction IS NOT NULL
"""


def _scored(spark: SparkSession, tables_dir: str, pairs: str) -> DataFrame:
    papers = read_table(spark, tables_dir, "papers")
    return STORED_MODEL.score(shared_features(papers, read_table(spark, tables_dir, pairs)))


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link probability and 0/1 prediction of every labelled pair under the stored model."""
    return _scored(spark, tables_dir, "train_pairs").select("source_id", "target_id", "label", "score", "prediction")


def score_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link probability and 0/1 prediction of every candidate pair under the stored model."""
    return _scored(spark, tables_dir, "test_pairs").select("source_id", "target_id", "score", "prediction")


def label_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate pair labelled from the citation network, directed and undirected."""
    pairs = read_table(spark, tables_dir, "test_pairs")
    edges = read_table(spark, tables_dir, "citations")
    return label_pairs(pairs.select("source_id", "target_id"), edges)


def _label(spark: SparkSession, tables_dir: str, scored: DataFrame) -> DataFrame:
    return label_pairs(scored.select("source_id", "target_id", "score", "prediction"),
                       read_table(spark, tables_dir, "citations"))


def labelled_candidate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored candidates with their ground-truth labels."""
    return _label(spark, tables_dir, _scored(spark, tables_dir, "test_pairs"))


def _both_splits(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scored labelled pairs and scored, ground-truth-labelled candidates over one set of paper vectors.

    The vectors and the hot-key passes of both pair tables run side by side.
    """
    papers = read_table(spark, tables_dir, "papers")
    train = read_table(spark, tables_dir, "train_pairs")
    test = read_table(spark, tables_dir, "test_pairs")
    vectors, hot_train, hot_test = run_concurrently(
        lambda: shared_vectors(papers), lambda: pair_hot_keys(train), lambda: pair_hot_keys(test))
    train_scored = STORED_MODEL.score(_pair_features(train, papers, vectors=vectors, hot=hot_train))
    test_scored = STORED_MODEL.score(_pair_features(test, papers, vectors=vectors, hot=hot_test))
    return train_scored, _label(spark, tables_dir, test_scored)


def f1_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact confusion counts and F1 at every distinct (rounded) score of the labelled pairs."""
    return f1_curve(score_pairs(spark, tables_dir))


def test_f1_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact F1 curve of the candidates, labelled by the citation network."""
    return f1_curve(labelled_candidate_scores(spark, tables_dir))


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score threshold with the highest F1 on the labelled pairs."""
    return best_threshold(f1_by_threshold(spark, tables_dir))


def approx_f1_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most 1,000 exact rows of the labelled pairs' F1 curve, evenly spaced by rank."""
    return thinned_curve(f1_curve(score_pairs(spark, tables_dir), keep_counts=True), 1000)


def roc_auc_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the stored model on labelled pairs ('train') and labelled candidates ('test')."""
    train, test = _both_splits(spark, tables_dir)
    parts = [roc_auc(f1_curve(rows, keep_counts=True)).select(F.lit(name).alias("split"), "*")
             for name, rows in (("train", train), ("test", test))]
    return parts[0].unionByName(parts[1])


def pr_auc_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall area of the stored model on labelled pairs and labelled candidates."""
    train, test = _both_splits(spark, tables_dir)
    parts = [pr_auc(f1_curve(rows, keep_counts=True)).select(F.lit(name).alias("split"), "*")
             for name, rows in (("train", train), ("test", test))]
    return parts[0].unionByName(parts[1])


def ground_truth_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the candidate predictions against the citation network, directed and undirected."""
    return accuracy(labelled_candidate_scores(spark, tables_dir))


def accuracy_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and F1 of the candidate predictions, each with the interval that chance leaves open."""
    return bootstrap.accuracy_intervals(labelled_candidate_scores(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the candidate scores (rank error well under 1%)."""
    return score_quantiles(score_candidates(spark, tables_dir))


def write_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the candidate predictions with their ids to a new CSV folder and read it back."""
    path = new_output_path(spark, "predictions")
    _write_predictions(score_candidates(spark, tables_dir), path)
    return read_predictions(spark, path)


def write_single_column_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the candidate predictions as headerless single-column files, in parallel, and read them back."""
    path = new_output_path(spark, "predictions-only")
    _write_predictions(score_candidates(spark, tables_dir), path, with_ids=False)
    return read_predictions(spark, path, with_ids=False)
