"""Bounded-memory summaries: distinct-term estimates, frequent terms, score quantiles.

* Distinct terms use Spark's HyperLogLog++ aggregate, merged map-side.
* Frequent terms use Spark's ``approx_top_k`` summary, merged map-side.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwise.functions.text import tokenize


def distinct_terms_estimate(papers: DataFrame, fields: Sequence[str] = ("title", "abstract"),
                            rsd: float = 0.01) -> DataFrame:
    """Per field, an estimate of the number of distinct tokens (relative error ~``rsd``)."""
    per_field = F.array(*[F.struct(F.lit(f).alias("field"), tokenize(f).alias("tokens")) for f in fields])
    terms = papers.select(F.inline(per_field)).select("field", F.explode("tokens").alias("term"))
    est = terms.groupBy("field").agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))
    names = papers.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    return names.join(est, "field", "left").select(
        "field", F.coalesce(F.col("distinct_terms"), F.lit(0.0)).alias("distinct_terms"))


# What the summary follows at once; Spark keeps up to three quarters as many terms exactly.
TRACKED_TERMS = 10_000


def frequent_terms(df: DataFrame, term_col: str, support: float = 0.001) -> DataFrame:
    """Terms that hold at least ``support`` of all rows, with counts that may be a little too high.

    Spark's mergeable frequent-items summary overstates a count by a few ten-thousandths of all
    rows at most, and never understates it.
    """
    most = int(2 / support)
    top = df.where(F.col(term_col).isNotNull()).agg(
        F.expr(f"approx_top_k({term_col}, {most}, {max(TRACKED_TERMS, most)})").alias("top"), F.count(F.lit(1)).alias("total"))
    return top.select("total", F.inline("top")).where(F.col("count") >= support * F.col("total")).select(
        F.col("item").alias("term"), F.col("count").alias("est_count"))


QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def score_quantiles(scored: DataFrame, score_col: str = "score", qs: Sequence[float] = QUANTILES,
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the non-null scores: one row per ``q`` with a score of the input.

    The rank error is about ``1 / accuracy`` of the row count. No rows when
    there are no scores.
    """
    vals = scored.where(F.col(score_col).isNotNull()).agg(
        F.percentile_approx(score_col, list(qs), accuracy).alias("v"), F.count(F.lit(1)).alias("n"))
    return (vals.where(F.col("n") > 0)
            .select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                          F.col("v").alias("score"))))
            .select(F.col("q").cast("double"), F.col("score").cast("double")))
