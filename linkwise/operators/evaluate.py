"""Evaluation of scored pairs: exact F1 curves, ROC and PR areas, ground-truth labels, accuracy.

Curves are exact at every distinct score rounded to 6 places. Scores are first
summed per rounded value (at most 1,000,001 values for probabilities, whatever
the row count), then cumulated from the top without a global sort: values are
grouped into fixed-width buckets of 0.001, each bucket holding at most 1,000
distinct values, a running sum runs inside each bucket in parallel, and the
totals of the buckets above (a table of at most 1,001 rows) are added as
offsets. Nothing passes through one task except those bucket totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkwise.functions.scoring import rounded_score

BUCKETS = 1000


def score_label_counts(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                       places: int = 6) -> DataFrame:
    """Per rounded score ``s``: the number of positive and negative rows (nulls skipped)."""
    rows = scored.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    return (rows.groupBy(rounded_score(score_col, places).alias("s"))
            .agg(F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
                 F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).cast("bigint").alias("neg")))


def cumulative_from_top(counts: DataFrame) -> DataFrame:
    """Add ``tp`` and ``fp``: positives and negatives with a score at or above ``s``,
    and ``n_pos``, ``n_neg``: the totals. Input: ``s, pos, neg`` with distinct ``s``.
    """
    bucket = F.least(F.greatest(F.floor(F.col("s") * BUCKETS), F.lit(0)), F.lit(BUCKETS)).cast("int")
    keyed = counts.withColumn("bucket", bucket)
    totals = keyed.groupBy("bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    # At most BUCKETS + 1 rows: small enough for one task and for a broadcast.
    above = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("bpos").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("bneg").over(above), F.lit(0)).alias("neg_above"),
        F.sum("bpos").over(everything).alias("n_pos"),
        F.sum("bneg").over(everything).alias("n_neg"))
    within = Window.partitionBy("bucket").orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (keyed.join(F.broadcast(offsets), "bucket")
            .select("s", "pos", "neg",
                    (F.col("pos_above") + F.sum("pos").over(within)).cast("bigint").alias("tp"),
                    (F.col("neg_above") + F.sum("neg").over(within)).cast("bigint").alias("fp"),
                    F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint")))


def f1_curve(scored: DataFrame, score_col: str = "score", label_col: str = "label",
             keep_counts: bool = False) -> DataFrame:
    """Exact confusion counts and F1 at every distinct rounded score.

    A row counts as predicted positive at threshold ``t`` when its rounded score
    is at least ``t``; label 1 is positive. ``f1 = 2tp / (2tp + fp + fn)``, 0
    when the denominator is 0.
    """
    cum = cumulative_from_top(score_label_counts(scored, score_col, label_col))
    fn = F.col("n_pos") - F.col("tp")
    tn = F.col("n_neg") - F.col("fp")
    denom = 2 * F.col("tp") + F.col("fp") + fn
    f1 = F.when(denom == 0, F.lit(0.0)).otherwise(2.0 * F.col("tp") / denom)
    cols = [F.col("s").cast("double").alias("threshold"), "tp", "fp", fn.cast("bigint").alias("fn"),
            tn.cast("bigint").alias("tn"), f1.cast("double").alias("f1")]
    if keep_counts:
        cols += ["pos", "neg", "n_pos", "n_neg"]
    return cum.select(*cols)


def best_threshold(curve: DataFrame) -> DataFrame:
    """The curve row with the highest F1, the highest threshold among ties (a distributed top-1)."""
    return (curve.orderBy(F.col("f1").desc(), F.col("threshold").desc()).limit(1)
            .select("threshold", "f1", "tp", "fp", "fn", "tn"))


def thinned_curve(curve: DataFrame, max_points: int = 1000) -> DataFrame:
    """At most ``max_points`` exact rows of a curve, spaced by rank so no score range is skipped.

    A threshold is kept when the number of rows at or above it crosses a
    multiple of ``step = ceil(N / (max_points - 1))``, and the top threshold is
    always kept, so at most ``step - 1`` rows fall strictly between two kept
    thresholds or below the lowest one. Input needs ``pos`` and ``neg``
    (``f1_curve(keep_counts=True)``).
    """
    n = F.col("n_pos") + F.col("n_neg")
    step = F.greatest(F.ceil(n / F.lit(max_points - 1)), F.lit(1))
    at_or_above = F.col("tp") + F.col("fp")
    above = at_or_above - F.col("pos") - F.col("neg")
    crosses = F.floor(at_or_above / step) > F.floor(above / step)
    is_top = above == 0
    return (curve.where(crosses | is_top)
            .select("threshold", "tp", "fp", "fn", "tn", "f1"))


def roc_auc(curve: DataFrame) -> DataFrame:
    """Area under the ROC curve from a counted curve (``f1_curve(keep_counts=True)``).

    The probability that a positive row scores above a negative one, ties
    counting one half: ``sum(pos_s * (negatives below s + neg_s / 2)) / (P * N)``.
    One row: ``n_pos, n_neg, auc`` (auc null when either class is empty).
    """
    below = F.col("n_neg") - F.col("fp")
    part = F.col("pos") * (below + 0.5 * F.col("neg"))
    agg = curve.agg(F.sum(part).alias("u"), F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"))
    return agg.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("u") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def pr_auc(curve: DataFrame) -> DataFrame:
    """Trapezoid area under the precision-recall points of a counted curve.

    Points run by threshold descending; the point (0, precision of the first
    row) comes first. The previous point of each row follows from its own
    counts (``tp - pos``, ``fp - neg``), so no ordering pass is needed. One
    row: ``points, auc`` (auc null without positives).
    """
    tp, fp = F.col("tp"), F.col("fp")
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    recall = F.try_divide(tp, "n_pos")  # null without positives
    precision = tp / (tp + fp)
    prev_recall = F.try_divide(prev_tp, "n_pos")
    prev_precision = F.when(prev_tp + prev_fp == 0, precision).otherwise(prev_tp / (prev_tp + prev_fp))
    area = (recall - prev_recall) * (precision + prev_precision) / 2.0
    agg = curve.agg(F.count(F.lit(1)).alias("points"), F.sum(area).alias("a"), F.max("n_pos").alias("n_pos"))
    return agg.select(F.col("points").cast("bigint"),
                      F.when(F.col("n_pos") > 0, F.col("a")).cast("double").alias("auc"))


def edge_flags(edges: DataFrame, citing: str = "citing_id", cited: str = "cited_id") -> DataFrame:
    """Ordered id pairs linked in either direction: ``a, b, directed`` (1 when a cites b)."""
    both = edges.select(F.col(citing).alias("a"), F.col(cited).alias("b"), F.lit(1).alias("d")).unionByName(
        edges.select(F.col(cited).alias("a"), F.col(citing).alias("b"), F.lit(0).alias("d")))
    return both.groupBy("a", "b").agg(F.max("d").alias("directed"))


def label_pairs(pairs: DataFrame, edges: DataFrame | None = None, src: str = "source_id",
                dst: str = "target_id", flags: DataFrame | None = None) -> DataFrame:
    """Add ``label`` (the source cites the target) and ``label_undirected`` (a link either way).

    One join on the composite pair key against the deduplicated edges, so a
    heavily cited paper does not concentrate rows in one task. Pass ready
    ``flags`` (from :func:`edge_flags`) to label many pair tables against one
    network.
    """
    flags = flags if flags is not None else edge_flags(edges)
    joined = pairs.join(flags, (F.col(src) == F.col("a")) & (F.col(dst) == F.col("b")), "left")
    return joined.select(
        *pairs.columns,
        F.when(F.col("directed") == 1, 1.0).otherwise(0.0).alias("label"),
        F.when(F.col("a").isNotNull(), 1.0).otherwise(0.0).alias("label_undirected"))


def accuracy(labelled: DataFrame, prediction_col: str = "prediction", label_col: str = "label",
             undirected_col: str = "label_undirected") -> DataFrame:
    """Accuracy of predictions against directed and undirected labels (null predictions skipped)."""
    rows = labelled.where(F.col(prediction_col).isNotNull())
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col(prediction_col) == F.col(label_col), 1).otherwise(0)).alias("correct"),
        F.sum(F.when(F.col(prediction_col) == F.col(undirected_col), 1).otherwise(0)).alias("correct_undirected"))
    n = F.col("n")
    return agg.select(
        n.cast("bigint").alias("n"),
        F.coalesce(F.col("correct"), F.lit(0)).cast("bigint").alias("correct"),
        F.when(n > 0, F.col("correct") / n).cast("double").alias("accuracy"),
        F.coalesce(F.col("correct_undirected"), F.lit(0)).cast("bigint").alias("correct_undirected"),
        F.when(n > 0, F.col("correct_undirected") / n).cast("double").alias("accuracy_undirected"))
