"""Feature jobs: the three pair features in both vocabulary modes, and feature diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.operators.features import (known_pairs, packed_vectors, pair_features as _pair_features, pair_features_per_side as
                                         _pair_features_per_side, pair_hot_keys, per_side_vocabularies)
from linkwise.operators.model import FEATURES
from linkwise.operators.vectors import paper_vectors
from linkwise.operators.vocabulary import fit_vocabularies
from linkwise.plans.text import COUNT_VECTORS_SQL, MIN_DF, VOCAB_SIZE, tokens_sql
from linkwise.session import materialize, run_concurrently
from linkwise.sources.tables import read_table


def features_sql(pairs_sql: str, extra_cols: str = "", cv_src: str | None = None, cv_dst: str | None = None) -> str:
    """Features of the known pairs of ``pairs_sql``, repeats kept.

    ``cv_src`` and ``cv_dst`` give the long-form count vectors ``(paper_id,
    field, idx, n)`` used for sources and targets (the shared vectors by
    default). Squared distance is ``|s|^2 + |t|^2 - 2 s.t``, where ``s.t`` pairs
    equal index numbers. ``extra_cols`` lists further pair columns to carry,
    with a leading comma.
    """
    cv_src = cv_src or COUNT_VECTORS_SQL
    cv_dst = cv_dst or COUNT_VECTORS_SQL
    return f"""
WITH cvs AS ({cv_src}), cvt AS ({cv_dst}),
ns AS (SELECT paper_id, field, sum(n * n) AS nn FROM cvs GROUP BY paper_id, field),
nt AS (SELECT paper_id, field, sum(n * n) AS nn FROM cvt GROUP BY paper_id, field),
kp AS (SELECT p.* FROM ({pairs_sql}) p
       WHERE p.source_id IN (SELECT paper_id FROM papers) AND p.target_id IN (SELECT paper_id FROM papers)),
dp AS (SELECT DISTINCT source_id, target_id FROM kp),
dots AS (SELECT dp.source_id, dp.target_id, s.field, sum(s.n * t.n) AS dot
         FROM dp JOIN cvs s ON s.paper_id = dp.source_id
         JOIN cvt t ON t.paper_id = dp.target_id AND t.field = s.field AND t.idx = s.idx
         GROUP BY dp.source_id, dp.target_id, s.field),
f AS (SELECT source_id, target_id, 'title' AS field FROM dp
      UNION ALL SELECT source_id, target_id, 'abstract' AS field FROM dp),
dist AS (SELECT f.source_id, f.target_id, f.field,
                (coalesce(a.nn, 0) + coalesce(b.nn, 0) - 2 * coalesce(d.dot, 0))::DOUBLE AS dist
         FROM f
         LEFT JOIN ns a ON a.paper_id = f.source_id AND a.field = f.field
         LEFT JOIN nt b ON b.paper_id = f.target_id AND b.field = f.field
         LEFT JOIN dots d ON d.source_id = f.source_id AND d.target_id = f.target_id AND d.field = f.field)
SELECT kp.source_id, kp.target_id{extra_cols},
       da.dist AS abstract_dist, dt.dist AS title_dist,
       abs(ps.year - pt.year)::INTEGER AS year_diff
FROM kp
JOIN papers ps ON ps.paper_id = kp.source_id
JOIN papers pt ON pt.paper_id = kp.target_id
JOIN dist da ON da.source_id = kp.source_id AND da.target_id = kp.target_id AND da.field = 'abstract'
JOIN dist dt ON dt.source_id = kp.source_id AND dt.target_id = kp.target_id AND dt.field = 'title'
"""


def per_side_vocabularies_sql(pairs_sql: str) -> str:
    """The four per-side vocabularies, counted literally over the known pair rows of ``pairs_sql``."""
    return f"""
WITH kp AS (SELECT row_number() OVER () AS rid, source_id, target_id FROM ({pairs_sql}) p
            WHERE source_id IN (SELECT paper_id FROM papers) AND target_id IN (SELECT paper_id FROM papers)),
sides AS (SELECT rid, 'source' AS side, source_id AS paper_id FROM kp
          UNION ALL SELECT rid, 'target' AS side, target_id AS paper_id FROM kp),
tok AS (SELECT paper_id, 'title' AS field, {tokens_sql('title')} AS toks FROM papers
        UNION ALL SELECT paper_id, 'abstract' AS field, {tokens_sql('abstract')} AS toks FROM papers),
occ AS (SELECT s.side, s.rid, t.field, unnest(t.toks) AS term FROM sides s JOIN tok t ON t.paper_id = s.paper_id),
st AS (SELECT side, field, term, count(*)::BIGINT AS term_count, count(DISTINCT rid)::BIGINT AS doc_freq
       FROM occ GROUP BY side, field, term)
SELECT side, field, (row_number() OVER (PARTITION BY side, field ORDER BY term_count DESC, term) - 1)::INTEGER
         AS idx, term, term_count, doc_freq
FROM st WHERE doc_freq >= 10
QUALIFY idx < 1000
"""


def per_side_count_vectors_sql(vocab_sql: str, side: str) -> str:
    """Long-form count vectors of every paper over the ``side`` vocabularies of ``vocab_sql``."""
    return f"""
SELECT t.paper_id, t.field, v.idx, count(*)::BIGINT AS n
FROM (SELECT paper_id, 'title' AS field, unnest({tokens_sql('title')}) AS term FROM papers
      UNION ALL SELECT paper_id, 'abstract' AS field, unnest({tokens_sql('abstract')}) AS term FROM papers) t
JOIN ({vocab_sql}) v ON v.side = '{side}' AND v.field = t.field AND v.term = t.term
GROUP BY t.paper_id, t.field, v.idx
"""


def per_side_features_sql(pairs_sql: str, extra_cols: str = "") -> str:
    vocab = per_side_vocabularies_sql(pairs_sql)
    return features_sql(pairs_sql, extra_cols, per_side_count_vectors_sql(vocab, "source"),
                        per_side_count_vectors_sql(vocab, "target"))


PAIR_FEATURES_SQL = features_sql("SELECT * FROM train_pairs", ", kp.label")
CANDIDATE_PAIR_FEATURES_SQL = features_sql("SELECT * FROM test_pairs")
VOCABULARY_PER_SIDE_SQL = per_side_vocabularies_sql("SELECT * FROM train_pairs")
PAIR_FEATURES_PER_SIDE_SQL = per_side_features_sql("SELECT * FROM train_pairs", ", kp.label")
CANDIDATE_PAIR_FEATURES_PER_SIDE_SQL = per_side_features_sql("SELECT * FROM test_pairs")

FEATURE_SUMMARY_SQL = f"""
WITH f AS ({PAIR_FEATURES_SQL}), l AS (SELECT * FROM f WHERE label IS NOT NULL),
u AS (SELECT label, 'abstract_dist' AS feature, abstract_dist::DOUBLE AS v FROM l
      UNION ALL SELECT label, 'title_dist', title_dist::DOUBLE FROM l
      UNION ALL SELECT label, 'year_diff', year_diff::DOUBLE FROM l)
SELECT label, feature, count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM u GROUP BY label, feature
"""

LINK_RATE_BY_YEAR_GAP_SQL = f"""
SELECT year_diff, count(*)::BIGINT AS pairs, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::BIGINT AS positives,
       sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) / count(*) AS rate
FROM ({PAIR_FEATURES_SQL}) f WHERE label IS NOT NULL GROUP BY year_diff
"""

PENALTY_CHECK_SQL = f"""
WITH f AS (SELECT * FROM ({PAIR_FEATURES_SQL}) x WHERE label IS NOT NULL AND abstract_dist IS NOT NULL
           AND title_dist IS NOT NULL AND year_diff IS NOT NULL),
u AS (SELECT 'abstract_dist' AS feature, abstract_dist::DOUBLE AS v, label::DOUBLE AS y FROM f
      UNION ALL SELECT 'title_dist', title_dist::DOUBLE, label::DOUBLE FROM f
      UNION ALL SELECT 'year_diff', year_diff::DOUBLE, label::DOUBLE FROM f),
c AS (SELECT feature, CASE WHEN stddev_pop(v) = 0 OR stddev_pop(y) = 0 THEN NULL ELSE corr(v, y) END AS corr,
             stddev_pop(y) AS label_sd FROM u GROUP BY feature)
SELECT feature, corr, label_sd, abs(corr) * label_sd AS strength,
       coalesce(abs(corr) * label_sd > 0.24, false) AS passes FROM c
"""

# L1 weight of the job's penalty: regParam 0.3 times elastic-net mix 0.8.
L1_WEIGHT = 0.3 * 0.8


def _inputs(spark: SparkSession, tables_dir: str, pairs: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "papers"), read_table(spark, tables_dir, pairs)


def shared_vectors(papers: DataFrame, packed: bool = False) -> DataFrame:
    """Per-paper count vectors over vocabularies fitted once on papers, written once and reused.

    Papers are tokenized for the vocabulary and again for the vectors. Tokens take several times the room of their
    text, so they aren't kept in between. ``packed`` vectors suit jobs with very many pairs.
    """
    vectors = paper_vectors(papers, fit_vocabularies(papers, MIN_DF, VOCAB_SIZE))
    return materialize(packed_vectors(vectors) if packed else vectors, "vectors")


def shared_features(papers: DataFrame, pairs: DataFrame, packed: bool = False) -> DataFrame:
    """Shared-vocabulary features of ``pairs``; the vectors and the hot-key pass run side by side."""
    vectors, hot = run_concurrently(lambda: shared_vectors(papers, packed), lambda: pair_hot_keys(pairs))
    return _pair_features(pairs, papers, vectors=vectors, hot=hot)


def pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abstract distance, title distance and year gap of every labelled pair with known papers."""
    papers, pairs = _inputs(spark, tables_dir, "train_pairs")
    return shared_features(papers, pairs).select("source_id", "target_id", "label", *FEATURES)


def candidate_pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three features of every candidate pair with known papers, vocabularies fitted on papers."""
    papers, pairs = _inputs(spark, tables_dir, "test_pairs")
    return shared_features(papers, pairs).select("source_id", "target_id", *FEATURES)


def pair_features_per_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training features with per-side vocabularies fitted on the labelled pair rows."""
    papers, pairs = _inputs(spark, tables_dir, "train_pairs")
    return _pair_features_per_side(pairs, papers, MIN_DF, VOCAB_SIZE).select(
        "source_id", "target_id", "label", *FEATURES)


def candidate_pair_features_per_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate features with per-side vocabularies refitted on the candidate pair rows."""
    papers, pairs = _inputs(spark, tables_dir, "test_pairs")
    return _pair_features_per_side(pairs, papers, MIN_DF, VOCAB_SIZE).select("source_id", "target_id", *FEATURES)


def vocabulary_per_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four per-side vocabularies, each paper counting once per pair row naming it."""
    papers, pairs = _inputs(spark, tables_dir, "train_pairs")
    rows = known_pairs(pairs, papers, hot=pair_hot_keys(pairs))
    vocab = per_side_vocabularies(rows, papers, MIN_DF, VOCAB_SIZE)
    return vocab.select("side", "field", "idx", "term", "term_count", "doc_freq")


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_features(spark, tables_dir).where(F.col("label").isNotNull())


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each feature by label."""
    long = labelled_features(spark, tables_dir).unpivot(
        ["label"], [F.col(c).cast("double").alias(c) for c in FEATURES], "feature", "v")
    return long.groupBy("label", "feature").agg(
        F.count("v").cast("bigint").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))


def penalty_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each feature is correlated enough with the label to survive the L1 penalty.

    A coefficient leaves zero only when ``|corr(x, y)| * sd(y)`` exceeds the L1
    weight, so when no feature passes the fit returns all zeros.
    """
    rows = labelled_features(spark, tables_dir)
    for c in FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    long = rows.unpivot(["label"], [F.col(c).cast("double").alias(c) for c in FEATURES], "feature", "v")
    # A row without values for each feature changes no measure, and keeps the feature in the report if no pair is usable.
    none = long.sparkSession.createDataFrame([(None, c, None) for c in FEATURES], long.schema)
    long = long.unionByName(none)
    y = F.col("label").cast("double")
    stats = long.groupBy("feature").agg(
        F.corr("v", y).alias("corr"), F.stddev_pop(y).alias("label_sd"),
        F.stddev_pop("v").alias("v_sd"))
    corr = F.when((F.col("v_sd") == 0) | (F.col("label_sd") == 0), F.lit(None)).otherwise(F.col("corr"))
    strength = F.abs(corr) * F.col("label_sd")
    return stats.select("feature", corr.cast("double").alias("corr"), F.col("label_sd").cast("double"),
                        strength.cast("double").alias("strength"),
                        F.coalesce(strength > F.lit(L1_WEIGHT), F.lit(False)).alias("passes"))


def link_rate_by_year_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled pairs that are links, per year gap (null gap included)."""
    rows = labelled_features(spark, tables_dir)
    return rows.groupBy("year_diff").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("positives")).withColumn(
        "rate", (F.col("positives") / F.col("pairs")).cast("double"))
