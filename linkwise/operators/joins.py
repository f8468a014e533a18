"""Joins of pair tables to per-paper tables, with the rows of hot keys dealt over several tasks.

Citation data is heavily skewed: a landmark paper can be the target of a large
share of all pairs. A plain shuffle join would send every pair naming that
paper to one task. Here the hot keys are found first from the pair table's key
columns alone (an aggregation that combines map-side). Pairs naming a hot key
are dealt into slices by a hash of their columns, so a retried task deals them
alike, and the paper is repeated once per slice. Both tables are read once, and
any number of keys can be hot.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.operators.topk import collect_bounded


def hot_fraction(spark: SparkSession) -> float:
    """A key is hot when it holds more than half of one shuffle partition's fair share."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1.0 / (2 * partitions), 1e-5)


def hot_keys(df: DataFrame, key: str, fraction: float | None = None) -> dict:
    """Keys of ``df[key]`` that hold more than ``fraction`` of its rows, each with its number of slices."""
    return hot_keys_of(df, [key], fraction)[key]


def hot_keys_of(df: DataFrame, keys: Sequence[str], fraction: float | None = None) -> dict[str, dict]:
    """Hot keys of several key columns of one type, in one aggregation job.

    Each hot key gets as many slices as it holds multiples of ``fraction``. Fewer
    than ``1 / fraction`` keys of a column can be hot, which bounds what reaches
    the driver, whatever the data size.
    """
    fraction = hot_fraction(df.sparkSession) if fraction is None else fraction
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(k).alias("c"), F.col(k).alias("k")) for k in keys])))
    counts = stacked.where(F.col("k").isNotNull()).groupBy("c", "k").agg(F.count(F.lit(1)).alias("n"))
    # One row per key column; the same shuffled counts feed both branches.
    totals = counts.groupBy("c").agg(F.greatest(F.sum("n") * fraction, F.lit(1.0)).alias("share"))
    heavy = counts.join(F.broadcast(totals), "c").where(F.col("n") > F.col("share"))
    heavy = heavy.select("c", "k", F.ceil(F.col("n") / F.col("share")).cast("int").alias("slices"))
    out: dict[str, dict] = {k: {} for k in keys}
    for r in collect_bounded(heavy, math.ceil(1 / fraction) * len(keys), "hot key list"):
        out[r["c"]][r["k"]] = r["slices"]
    return out


def salted_join(big: DataFrame, big_key: str, dim: DataFrame, dim_key: str, how: str = "inner",
                hot: Mapping | None = None) -> DataFrame:
    """``big JOIN dim ON big[big_key] = dim[dim_key]``, the rows of ``hot`` keys dealt into slices.

    ``hot`` maps keys of ``big`` to their number of slices (from :func:`hot_keys`).
    ``how`` is one of inner, left, full, left_semi or left_anti. A full join is a
    left join plus the rows of ``dim`` that ``big`` doesn't name. Column names of
    the two sides must not overlap.
    """
    same_key = F.col(big_key) == F.col(dim_key)
    if not hot:
        return big.join(dim, same_key, how)
    if how == "full":
        named = big.select(F.col(big_key).alias("__named")).distinct()
        unnamed = dim.join(named, F.col(dim_key) == F.col("__named"), "left_anti")
        return salted_join(big, big_key, dim, dim_key, "left", hot).unionByName(unnamed, allowMissingColumns=True)
    schema = T.StructType().add("__hot", big.schema[big_key].dataType).add("__slices", "integer")
    slices = F.broadcast(big.sparkSession.createDataFrame(list(hot.items()), schema))
    n = F.coalesce("__slices", F.lit(1))
    # Maps can't be hashed; the ids and labels of a pair tell its rows apart.
    hashed = F.xxhash64(*[f.name for f in big.schema if "map<" not in f.dataType.simpleString()])
    dealt = big.join(slices, F.col(big_key) == F.col("__hot"), "left").withColumn("__slice", F.pmod(hashed, n).cast("int"))
    copies = dim.join(slices, F.col(dim_key) == F.col("__hot"), "left").withColumn(
        "__copy", F.explode(F.sequence(F.lit(0), n - 1)))
    joined = dealt.drop("__hot", "__slices").join(copies.drop("__hot", "__slices"),
                                                  same_key & (F.col("__slice") == F.col("__copy")), how)
    return joined.drop("__slice", "__copy")


def prefixed(df: DataFrame, prefix: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Rename a per-paper table's key to ``<prefix>key`` and columns to ``<prefix>col``."""
    return df.select(F.col(key).alias(f"{prefix}key"), *[F.col(c).alias(f"{prefix}{c}") for c in columns])


def attach_endpoint(pairs: DataFrame, papers: DataFrame, endpoint: str, how: str = "inner",
                    prefix: str | None = None, columns: Sequence[str] = ("year", "title", "abstract"),
                    id_col: str = "paper_id", hot: Mapping | None = None) -> DataFrame:
    """Attach one endpoint's paper attributes to each pair.

    ``endpoint`` is the pair column naming the paper (``source_id`` or
    ``target_id``); attributes arrive as ``<prefix><column>``. ``how="inner"``
    drops pairs whose endpoint names no paper; ``"left"`` keeps them with null
    attributes.
    """
    prefix = prefix or ("src_" if endpoint.startswith("source") else "dst_")
    side = prefixed(papers, prefix, id_col, columns)
    return salted_join(pairs, endpoint, side, f"{prefix}key", how, hot).drop(f"{prefix}key")


def outer_join_papers(papers: DataFrame, pairs: DataFrame, endpoint: str,
                      columns: Sequence[str] = ("year", "title", "abstract"), id_col: str = "paper_id",
                      hot: Mapping | None = None) -> DataFrame:
    """Full outer join of papers to pairs on one endpoint.

    One row per (paper, pair row) match, one per paper that is that endpoint of
    no pair (pair columns null), and one per pair row whose endpoint names no
    paper (paper columns null).
    """
    side = papers.select(F.col(id_col).alias("__pid"), *columns)
    joined = salted_join(pairs, endpoint, side, "__pid", "full", hot)
    return joined.select(F.col("__pid").alias(id_col), *columns, *pairs.columns)
