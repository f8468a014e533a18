"""Error bars for accuracy and F1, by a Poisson bootstrap over source papers.

Pairs of one source paper resemble each other, so whole papers are drawn. In every replicate a paper
counts a Poisson number of times, which a hash of its id, the replicate and the seed decides: no row
is copied or shuffled, all replicates are summed up in one pass, and reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLICATES = 2000
COVERED = 0.95
SEED = 11
#: Hashes are cut to so many bits, which a double holds exactly.
BITS = 48


def poisson(draw: Column) -> Column:
    """A Poisson number with mean 1 from a uniform whole number of ``BITS`` bits."""
    reached, chance, n, total = 0.0, math.exp(-1), 0, F.lit(0)
    while chance * 2 ** BITS > 0.5:
        reached += chance
        total = total + (draw >= int(reached * 2 ** BITS)).cast("int")
        n += 1
        chance /= n
    return total


def accuracy_intervals(predicted: DataFrame, group_col: str = "source_id", replicates: int = REPLICATES, covered: float = COVERED,
                       seed: int = SEED) -> DataFrame:
    """``metric`` ('accuracy' and 'f1'), its ``value``, and the ``low`` and ``high`` end of the interval that covers it.

    ``predicted`` has ``prediction`` and ``label``, both 0 or 1; rows without either don't count. F1 is 0 where nothing is
    positive. Replicates that draw no row drop out. Without rows, all three values are null.
    """
    right, positive = F.col("prediction") == F.col("label"), (F.col("prediction") == 1).cast("int") + (F.col("label") == 1).cast("int")
    rows = predicted.where("prediction IS NOT NULL AND label IS NOT NULL")
    papers = rows.groupBy(F.col(group_col).alias("paper")).agg(
        F.count("*").alias("n"), F.sum(right.cast("long")).alias("right"), F.sum((positive == 2).cast("long")).alias("hits"), F.sum(positive).alias("positives"))
    # Replicate 0 counts every paper once: the value itself.
    each = papers.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates))))
    times = F.when(F.col("replicate") == 0, 1).otherwise(poisson(F.pmod(F.xxhash64(F.lit(seed), "replicate", "paper"), F.lit(1 << BITS))))
    sums = each.withColumn("times", times).where("times > 0").groupBy("replicate").agg(
        *(F.sum(F.col("times") * F.col(c)).alias(c) for c in ("n", "right", "hits", "positives")))
    f1 = F.coalesce(F.try_divide(2 * F.col("hits"), F.col("positives")), F.lit(0.0))
    metrics = F.array(*(F.struct(F.lit(name).alias("metric"), v.cast("double").alias("v")) for name, v in (("accuracy", F.col("right") / F.col("n")), ("f1", f1))))
    values = sums.select("replicate", F.inline(metrics))
    ends = [F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY v) FILTER (WHERE replicate > 0)").alias(name)
            for name, q in (("low", (1 - covered) / 2), ("high", (1 + covered) / 2))]
    found = values.groupBy("metric").agg(F.max(F.when(F.col("replicate") == 0, F.col("v"))).alias("value"), *ends)
    names = predicted.sparkSession.createDataFrame([("accuracy",), ("f1",)], "metric string")
    return names.join(found, "metric", "left").select("metric", "value", "low", "high")
