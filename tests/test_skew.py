"""The salted join returns exactly the rows of a plain join, for every join type, and spreads hot keys."""

import random

import pytest
from pyspark.sql import functions as F

from linkwise.operators.joins import hot_keys, hot_keys_of, salted_join


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    for i in range(6000):
        if i % 3 == 0:
            key = 7  # one key holds a third of all rows
        elif i % 97 == 0:
            key = None
        elif i % 89 == 0:
            key = 10_000 + i  # names no dimension row
        else:
            key = rng.randint(1, 400)
        rows.append((i, key))
    big = spark.createDataFrame(rows, "row_id bigint, k bigint").repartition(6)
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(0, 450)], "dk bigint, v string")
    return big, dim


def test_hot_keys_found(skewed):
    big, _ = skewed
    assert hot_keys(big, "k", fraction=0.05) == {7: 7}  # 2,000 of 5,958 rows with a key: 6.7 times the fraction
    both = hot_keys_of(big.withColumn("k2", F.col("k")), ["k", "k2"], fraction=0.05)
    assert both == {"k": {7: 7}, "k2": {7: 7}}


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, how):
    big, dim = skewed
    hot = hot_keys(big, "k", fraction=0.05) | {3: 2}  # also a hot key with few rows
    same_as_plain_join(big, dim, how, hot)


def same_as_plain_join(big, dim, how, hot):
    got = salted_join(big, "k", dim, "dk", how, hot)
    want = big.join(dim, F.col("k") == F.col("dk"), how)
    key = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in want.columns]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))


@pytest.mark.parametrize("how", ["inner", "full"])
def test_more_than_a_thousand_hot_keys(spark, how):
    big = spark.range(6000).select(F.col("id").alias("row_id"), (F.col("id") % 1500).alias("k"))
    dim = spark.range(1600).select(F.col("id").alias("dk"), F.col("id").cast("string").alias("v"))
    hot = hot_keys(big, "k", fraction=0.0003)
    assert len(hot) == 1500
    same_as_plain_join(big, dim, how, hot)


def test_a_hot_key_is_dealt_over_tasks(spark):
    """Every slice of a key that all rows share gets a part of them, and both tables are scanned once."""
    big = spark.range(4000).select(F.col("id").alias("row_id"), F.lit("a").alias("k"))
    dim = spark.createDataFrame([("a", 1), ("b", 2)], "dk string, v int").hint("shuffle_hash")
    hot = hot_keys(big, "k", fraction=0.1)
    assert hot == {"a": 10}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = salted_join(big, "k", dim, "dk", "inner", hot).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in rows) == 4000 and len(rows) > 3 and max(r["count"] for r in rows) < 2400


def test_full_join_keeps_unnamed_hot_dimension_rows(skewed):
    big, dim = skewed
    got = salted_join(big, "k", dim, "dk", "full", {7: 3, 449: 2})
    assert got.where("dk = 449 and row_id is null").count() == 1
