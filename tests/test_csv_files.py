"""Delimited-file readers: a written file read back equals what was written."""

import csv

import pytest
from pyspark.errors import PySparkException

from linkwise.sources.csv_files import read_edges, read_nodes, read_pairs

# Made-up node records, including a quoted field with the separator and empty fields.
NODES = [
    ["1", "1995", "string theory", "A. Ada", "J1", "string duality string"],
    ["2", "1997", "dual; quoted", "B. Bo", "", "duality brane"],
    ["3", "2003", "", "C. Cy,D. Di", "J2", "black hole entropy"],
]


def test_nodes_round_trip(spark, scratch):
    path = f"{scratch}/node_information.csv"
    with open(path, "w", newline="") as f:
        csv.writer(f, delimiter=";").writerows(NODES)
    rows = sorted(tuple(r) for r in read_nodes(spark, path).collect())
    want = sorted((int(a), int(b), *[x or None for x in rest]) for a, b, *rest in NODES)
    assert rows == want
    as_text = read_nodes(spark, path, id_type="string").collect()
    assert {r["paper_id"] for r in as_text} == {"1", "2", "3"}


def test_bad_year_raises(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as f:
        f.write("1;19x5;t;a;j;x\n")
    with pytest.raises(PySparkException):
        read_nodes(spark, path).collect()


def test_pairs_and_edges(spark, scratch):
    with open(f"{scratch}/training_set.csv", "w") as f:
        f.write("1,2,1\n2,3,0\n")
    with open(f"{scratch}/testing_set.txt", "w") as f:
        f.write("1,3\n3,1\n")
    with open(f"{scratch}/edges.txt", "w") as f:
        f.write("# made-up header comment\n1\t2\n3\t1\n")
    assert sorted(tuple(r) for r in read_pairs(spark, f"{scratch}/training_set.csv").collect()) == [
        (1, 2, 1.0), (2, 3, 0.0)]
    unl = read_pairs(spark, f"{scratch}/testing_set.txt", labelled=False)
    assert unl.columns == ["source_id", "target_id"] and unl.count() == 2
    assert sorted(tuple(r) for r in read_edges(spark, f"{scratch}/edges.txt").collect()) == [(1, 2), (3, 1)]
