"""Mix sources to target weights, choosing documents by Pareto order sampling.

A source that must give more words than it has gives every document whole copies first. The rest
comes from a sample: each document gets random odds divided by its odds of inclusion, and the
smallest values are taken until the words fill the target. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkwise.llm.components import cut

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 20
#: Ranks are first summed in so many steps a source, so that only one step of each is ever sorted.
STEPS = 1 << 14
#: A table of at most so many sources is sent to every task; a longer one is joined by a shuffle.
MOST_SENT = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``target`` words for every row of ``sizes`` (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share the total size. None gets more than
    ``max_copies`` times its own size; what it can't take goes to the others by weight.
    """
    everywhere = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(everywhere) - 1) % len(weights) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
    rows = rows.withColumn("most", F.col("source_size") * float(max_copies)).withColumn("fill", F.col("most") / F.col("weight"))
    # Sources fill up in the order of `fill`; a source is full if the level reached without the earlier ones is beyond it.
    upto = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    taken = F.sum("most").over(upto) - F.col("most")
    weight = F.sum("weight").over(whole) - F.sum("weight").over(upto) + F.col("weight")
    rows = rows.withColumn("level", (F.sum("source_size").over(whole) - taken) / weight)
    rows = rows.withColumn("full", F.col("fill") <= F.col("level"))
    level = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("fill"))).over(whole)
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document: all columns of ``docs`` and ``size``, ``source_size``, ``target``, ``copies``.

    ``size`` counts words. A source's taken words (size x copies) are as near its target as whole documents allow.
    Longer documents have somewhat higher odds. The choice depends on ``seed``, id and text alone, so reruns agree.

    A null or empty text has size 0 and adds no words. Rows with a null source form a source of their own, the last.
    Repeated rows are taken alike. An empty table gives an empty result; columns named like the added ones are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    docs = docs.drop(*(c for c in added if c not in (id_col, text_col, source_col)))
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(1 << 40))
    size = word_count(F.col(text_col))
    sized = cut(docs.select(F.col(source_col).alias("source"), size.alias("size"), draw.alias("draw")))
    plan = cut(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies))
    small = plan.count() <= MOST_SENT

    def planned(rows: DataFrame, source: str, table: DataFrame) -> DataFrame:
        table = table.withColumnRenamed("source", "__source")
        return rows.join(F.broadcast(table) if small else table, F.col(source).eqNullSafe(F.col("__source")), "left").drop("__source")

    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    part = ratio - F.floor(ratio)

    def rank(size: Column, draw: Column) -> Column:
        """Random odds over inclusion odds, brought to 0..1; smallest first."""
        u = (draw + 0.5) / float(1 << 40)
        q = u / (1 - u) / ((size + 50.0) / (size + 200.0) * part / (1 - part))
        return F.when(part > 0, q / (1 + q)).otherwise(2.0)

    ranked = planned(sized, "source", plan).where(part > 0).select(
        "source", "size", rank(F.col("size"), F.col("draw")).alias("rank"), (part * F.col("source_size")).alias("wanted"))
    ranked = ranked.withColumn("step", F.floor(F.col("rank") * STEPS).cast("int"))
    steps = ranked.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    steps = steps.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("step")))
    last = steps.where("upto >= wanted").groupBy("source").agg(F.min(F.struct("step", (F.col("upto") - F.col("words")).alias("before"))).alias("s"))
    last = last.select("source", F.col("s.step").alias("last_step"), "s.before")
    edge = planned(ranked, "source", last).where("step = last_step")
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    edge = edge.withColumn("off", F.abs(upto - F.col("wanted"))).groupBy("source").agg(
        F.min(F.struct("off", "rank")).alias("e"), F.first(F.col("wanted") - F.col("before")).alias("none"), F.first("last_step").alias("last_step"))
    # Taking nothing of the last step may come nearer than taking its first document.
    cutoff = F.when(F.col("none") < F.col("e.off"), F.col("last_step") / STEPS - 1e-12).otherwise(F.col("e.rank"))
    plan = planned(plan, "source", edge.select("source", cutoff.alias("__cutoff")))
    out = planned(docs.withColumn("size", size), source_col, plan)
    copies = F.floor(ratio) + F.when(rank(F.col("size"), draw) <= F.col("__cutoff"), 1).otherwise(0)
    return out.withColumn("copies", copies.cast("int")).drop("__cutoff")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
