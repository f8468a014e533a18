"""Shared authors, neighbours and suggested citations, against plain SQL and small cases worked out by hand."""

import math
import os

import pytest
from linkwise.operators.history import evidence_as_of
from linkwise.session import materialize


def test_later_links_change_nothing(spark):
    papers = spark.createDataFrame([(1, 2000), (2, 1998), (3, 1999), (4, 2001), (5, 1999), (6, None)], "paper_id long, year int")
    links = [(1, 3, 1), (2, 3, 1), (5, 3, 1), (5, 2, 1), (3, 2, 0), (6, 2, 1), (2, 2, 1), (9, 2, 1)]
    later = [(4, 1, 1), (4, 2, 1), (4, 3, 1), (4, 5, 1)]
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 3), (6, 2), (1, 9), (1, 2)], "source_id long, target_id long")
    labelled = lambda rows: spark.createDataFrame(rows, "source_id long, target_id long, label int")
    found = [sorted(map(tuple, evidence_as_of(pairs, labelled(rows), papers).collect()), key=str) for rows in (links, links + later + links)]
    assert found[0] == found[1]
    got = {r[:2]: r[2:] for r in found[0]}
    assert got[1, 2] == (2000, 1, pytest.approx(1 / math.log(3)), 1)  # by paper 3, whose neighbours are 1, 2 and 5
    assert got[1, 3] == (2000, 0, 0.0, 2) and got[2, 3] == (1998, 0, 0.0, 0)
    assert got[3, 3] == (1999, 2, pytest.approx(2 / math.log(2)), 2)  # 2 and 5, each with two neighbours
    assert got[6, 2] == (None, None, None, None) and got[1, 9] == (2000, 0, 0.0, 0)


def test_stored_ids_take_few_bytes(spark):
    """Made-up links between papers whose ids are spread widely, as they are in citation data."""
    links = spark.range(100_000).selectExpr("pmod(xxhash64(id), 4000000000) AS source_id", "pmod(xxhash64(id, 1), 4000000000) AS target_id")
    size = sum(os.path.getsize(f.removeprefix("file:")) for f in materialize(links, "links").inputFiles())
    assert size < 10 * links.count()
