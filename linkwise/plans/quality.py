"""Data checks before features are built: papers, labelled pairs and candidate endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.functions.text import is_blank
from linkwise.operators.features import pair_hot_keys
from linkwise.operators.joins import salted_join
from linkwise.operators import loops
from linkwise.sources.tables import read_table

FIRST_YEAR, LAST_YEAR = 1993, 2003

VALIDATE_PAPERS_SQL = f"""
SELECT paper_id, year_missing, year_out_of_range, title_missing, abstract_missing FROM (
  SELECT paper_id, year IS NULL AS year_missing,
         coalesce(year < {FIRST_YEAR} OR year > {LAST_YEAR}, false) AS year_out_of_range,
         title IS NULL OR regexp_full_match(title, '[\\s\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]*') AS title_missing,
         abstract IS NULL OR regexp_full_match(abstract, '[\\s\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]*') AS abstract_missing
  FROM papers) x
WHERE year_missing OR year_out_of_range OR title_missing OR abstract_missing
"""

VALIDATE_TRAINING_PAIRS_SQL = """
WITH g AS (
  SELECT source_id, target_id, count(*)::BIGINT AS rows,
         bool_or(label = 0) AS has0, bool_or(label = 1) AS has1, bool_or(label IS NULL) AS null_label
  FROM train_pairs GROUP BY source_id, target_id),
f AS (
  SELECT g.source_id, g.target_id, g.rows,
         g.source_id NOT IN (SELECT paper_id FROM papers) AS unknown_source,
         g.target_id NOT IN (SELECT paper_id FROM papers) AS unknown_target,
         g.source_id = g.target_id AS self_pair, g.rows > 1 AS repeated,
         coalesce(g.has0 AND g.has1, false) AS conflicting_labels, g.null_label
  FROM g)
SELECT * FROM f WHERE unknown_source OR unknown_target OR self_pair OR repeated OR conflicting_labels OR null_label
"""

MISSING_ENDPOINTS_SQL = """
SELECT source_id, target_id, rows, unknown_source, unknown_target FROM (
  SELECT source_id, target_id, count(*)::BIGINT AS rows,
         source_id NOT IN (SELECT paper_id FROM papers) AS unknown_source,
         target_id NOT IN (SELECT paper_id FROM papers) AS unknown_target
  FROM test_pairs GROUP BY source_id, target_id) g
WHERE unknown_source OR unknown_target
"""


def validate_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers whose year is missing or out of range, or whose title or abstract is blank."""
    papers = read_table(spark, tables_dir, "papers")
    flags = papers.select(
        "paper_id",
        F.col("year").isNull().alias("year_missing"),
        F.coalesce((F.col("year") < FIRST_YEAR) | (F.col("year") > LAST_YEAR), F.lit(False)).alias(
            "year_out_of_range"),
        is_blank("title").alias("title_missing"),
        is_blank("abstract").alias("abstract_missing"))
    return flags.where(F.col("year_missing") | F.col("year_out_of_range") | F.col("title_missing")
                       | F.col("abstract_missing"))


def _flag_unknown(groups: DataFrame, papers: DataFrame, hot: tuple[dict, dict]) -> DataFrame:
    """Add unknown_source / unknown_target to distinct pair groups by two left joins to paper ids."""
    src = papers.select(F.col("paper_id").alias("__s"))
    dst = papers.select(F.col("paper_id").alias("__d"))
    out = salted_join(groups, "source_id", src, "__s", "left", hot[0])
    out = salted_join(out, "target_id", dst, "__d", "left", hot[1])
    return out.withColumn("unknown_source", F.col("__s").isNull()).withColumn(
        "unknown_target", F.col("__d").isNull()).drop("__s", "__d")


def validate_training_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair groups that are repeated, contradictory, unlabelled, self-referencing or name unknown papers.

    Pairs are first collapsed to one row per (source, target) group, with
    partial aggregation, so the endpoint checks join distinct groups only.
    """
    papers = read_table(spark, tables_dir, "papers")
    pairs = read_table(spark, tables_dir, "train_pairs")
    groups = pairs.groupBy("source_id", "target_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.max((F.col("label") == 0).cast("int")).alias("has0"),
        F.max((F.col("label") == 1).cast("int")).alias("has1"),
        F.max(F.col("label").isNull().cast("int")).alias("has_null"))
    # Hot keys come from the raw pairs (one pass over two columns); a key with many
    # distinct partners is at least as frequent among the raw rows.
    flagged = _flag_unknown(groups, papers, pair_hot_keys(pairs))
    out = flagged.select(
        "source_id", "target_id", "rows", "unknown_source", "unknown_target",
        (F.col("source_id") == F.col("target_id")).alias("self_pair"),
        (F.col("rows") > 1).alias("repeated"),
        F.coalesce((F.col("has0") == 1) & (F.col("has1") == 1), F.lit(False)).alias("conflicting_labels"),
        (F.col("has_null") == 1).alias("null_label"))
    return out.where(F.col("unknown_source") | F.col("unknown_target") | F.col("self_pair") | F.col("repeated")
                     | F.col("conflicting_labels") | F.col("null_label"))


def missing_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct candidate pairs whose source or target names no paper, with their row counts."""
    papers = read_table(spark, tables_dir, "papers")
    pairs = read_table(spark, tables_dir, "test_pairs")
    groups = pairs.groupBy("source_id", "target_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    flagged = _flag_unknown(groups, papers, pair_hot_keys(pairs))
    return (flagged.where(F.col("unknown_source") | F.col("unknown_target"))
            .select("source_id", "target_id", "rows", "unknown_source", "unknown_target"))


def citation_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers that cite each other in a circle, and how many later papers each of them cites there."""
    return loops.citation_loops(read_table(spark, tables_dir, "citations"), read_table(spark, tables_dir, "papers"))
