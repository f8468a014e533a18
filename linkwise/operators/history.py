"""Evidence for a link as the network stood in the source paper's year.

A known link is as old as its citing paper. Features of a pair may only use links that existed when
its source was written; later citations would tell the model what it is to predict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwise.operators.joins import hot_keys, hot_keys_of, salted_join
from linkwise.session import materialize

AS_OF = ("common", "adamic_adar", "citations")


def dated_links(labelled: DataFrame, papers: DataFrame) -> DataFrame:
    """Distinct links (source_id, target_id) with the citing paper's ``year``. Links without a year and self-links go."""
    rows = labelled.where("label = 1 AND source_id <> target_id").select("source_id", "target_id")
    years = papers.where("year IS NOT NULL").select("paper_id", "year")
    # Hot keys are counted with repeats, so that distinct links are only sought once.
    return salted_join(rows.distinct(), "source_id", years, "paper_id", "inner", hot_keys(rows, "source_id")).drop("paper_id")


def by_year(rows: DataFrame, key: str, name: str) -> DataFrame:
    """How many rows each ``key`` has in every year, as one array ``name`` of (year, n); a key has as many entries as years."""
    counts = rows.groupBy(key, "year").agg(F.count("*").alias("n"))
    return counts.groupBy(key).agg(F.collect_list(F.struct("year", "n")).alias(name))


def up_to(history: str, year: Column) -> Column:
    """The number of rows dated ``year`` or earlier, from an array of :func:`by_year`; 0 for null."""
    total = F.aggregate(history, F.lit(0).cast("long"), lambda s, h: s + F.when(h["year"] <= year, h["n"]).otherwise(0))
    return F.coalesce(total, F.lit(0).cast("long"))


def evidence_as_of(pairs: DataFrame, labelled: DataFrame, papers: DataFrame) -> DataFrame:
    """``pairs`` with the source's ``year`` and what links dated up to it tell: ``common``, ``adamic_adar`` and ``citations``.

    ``common`` counts papers that neighbour both ends, ``adamic_adar`` weighs each by one over the logarithm of its
    neighbours at the time, and ``citations`` counts other papers that cite the target. Neither depends on whether the
    pair itself is a link. All are null where the source has no known year. Repeated rows of any table change nothing but
    the rows returned.

    As in :func:`linkwise.operators.evidence.neighbour_evidence`, only the neighbours of the end with fewer are listed.
    How a paper's neighbours grew over the years travels with it as a short array, so the state at any pair's year is
    read in place, not joined for every year.
    """
    links = materialize(dated_links(labelled, papers), "dated-links")
    both = links.select(F.col("source_id").alias("u"), F.col("target_id").alias("v"), "year").union(links.select("target_id", "source_id", "year"))
    edges = materialize(both.groupBy("u", "v").agg(F.min("year").alias("year")), "dated-neighbours")
    hot = hot_keys(edges, "v")  # the same papers are hot on both sides of symmetric edges
    grown = materialize(by_year(edges, "u", "grown").withColumnRenamed("u", "w"), "neighbours-by-year")

    years = papers.select("paper_id", F.col("year").alias("as_of"))
    asked = pairs.select("source_id", "target_id").distinct()
    asked = salted_join(asked, "source_id", years, "paper_id", "inner", hot_keys(pairs, "source_id")).where("as_of IS NOT NULL").drop("paper_id")
    asked = materialize(asked, "dated-pairs")
    hot_source, hot_target = hot_keys_of(asked, ["source_id", "target_id"]).values()
    sized = salted_join(asked, "source_id", grown.toDF("ws", "grown_s"), "ws", "left", hot_source)
    sized = salted_join(sized, "target_id", grown.toDF("wt", "grown_t"), "wt", "left", hot_target)
    fewer = up_to("grown_s", F.col("as_of")) <= up_to("grown_t", F.col("as_of"))
    ends = [F.when(fewer, a).otherwise(b).alias(name) for a, b, name in ((F.col("source_id"), F.col("target_id"), "less"), (F.col("target_id"), F.col("source_id"), "more"))]
    sized = materialize(sized.select(*asked.columns, *ends), "sized-pairs")

    listed = salted_join(edges, "v", grown, "w", "left", hot).select(F.col("u").alias("few"), "v", "year", "grown")
    listed = salted_join(sized, "less", listed, "few", "inner", hot_keys(sized, "less")).where("year <= as_of AND v <> more")
    n = up_to("grown", F.col("as_of"))
    listed = listed.select("source_id", "target_id", "as_of", "more", "v", F.when(n > 1, 1 / F.ln(n)).otherwise(0.0).alias("tell"))
    # A landmark and a neighbour can meet in many pairs here; adaptive execution splits such a key.
    met = listed.join(edges.select(F.col("u").alias("more"), "v", "year"), ["more", "v"]).where("year <= as_of")
    met = met.groupBy("source_id", "target_id").agg(F.count("*").alias("common"), F.sum("tell").alias("adamic_adar"))

    cited = by_year(links, "target_id", "cited").withColumnRenamed("target_id", "c")
    measured = salted_join(asked, "target_id", cited, "c", "left", hot_target).join(met, ["source_id", "target_id"], "left")
    measured = measured.join(links.select("source_id", "target_id", F.lit(1).alias("own")), ["source_id", "target_id"], "left")
    measured = measured.select("source_id", "target_id", F.col("as_of").alias("year"), F.coalesce("common", F.lit(0)).alias("common"),
                               F.coalesce("adamic_adar", F.lit(0.0)).alias("adamic_adar"),
                               (up_to("cited", F.col("as_of")) - F.coalesce("own", F.lit(0))).alias("citations"))
    return pairs.join(measured, ["source_id", "target_id"], "left").select(*pairs.columns, "year", *AS_OF)
