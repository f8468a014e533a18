"""Packed count vectors take about a byte a word, and give the same distances as maps."""

import random

from pyspark.sql import functions as F

from linkwise.functions.packed_vectors import pack_vector, packed_distance
from linkwise.functions.vectors import squared_distance
from linkwise.plans import features


def test_distances_equal_those_of_maps(spark):
    """Terms in any order, far apart, frequent ones, and empty vectors."""
    rng = random.Random(7)
    rows = [tuple({rng.choice([rng.randrange(300), rng.randrange(99_999)]): rng.choice([1, 1, 2, 700]) for _ in range(rng.randrange(30))} for _ in "ab")
            for _ in range(1500)]
    df = spark.createDataFrame([*rows, ({}, {}), ({255: 1}, {254: 1}), ({0: 2}, {0: 2})], "a map<int,int>, b map<int,int>").coalesce(1)
    found = df.select(squared_distance("a", "b"), packed_distance(pack_vector("a"), pack_vector("b"))).collect()
    assert len(found) == 1503 and all(want == got for want, got in found)


def test_a_term_takes_about_a_byte(spark):
    terms = F.sequence(F.lit(0), F.lit(995), F.lit(5))
    df = spark.range(1).select(F.map_from_arrays(terms, F.transform(terms, lambda t: F.lit(1))).alias("v"))
    assert df.select(F.length(pack_vector("v"))).first()[0] == 200


def test_per_side_features_carry_packed_vectors(spark, data_root):
    plan = features.pair_features_per_side(spark, str(data_root / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "map_zip_with" not in plan and "distance(" in plan
