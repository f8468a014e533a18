"""Readers for headerless delimited files: node information, pairs and edge lists.

Files are read with an all-string declared schema (nothing inferred) and then
cast, so a malformed year, id or label raises instead of silently becoming
null. The delivered-line parsers in ``linkwise.sources.lines`` are the lenient
alternative that quarantines bad lines instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODE_FIELDS = ("id", "year", "title", "authors", "journal", "abstract")


def _strings(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _reader(spark: SparkSession, sep: str, comment: str | None = None):
    reader = (spark.read.option("header", "false").option("sep", sep).option("quote", '"')
              .option("escape", '"').option("mode", "FAILFAST"))
    if comment:
        reader = reader.option("comment", comment)
    return reader


def read_nodes(spark: SparkSession, path: str, sep: str = ";", id_type: str = "bigint") -> DataFrame:
    """Read ``id;year;title;authors;journal;abstract`` lines as papers.

    Empty fields are null and quoted fields may contain the separator. Returns
    ``paper_id, year, title, authors, journal, abstract``; ``id_type="string"``
    keeps ids as text (then ``"01"`` and ``"1"`` are different papers).
    """
    raw = _reader(spark, sep).schema(_strings(NODE_FIELDS)).csv(path)
    return raw.select(F.col("id").cast(id_type).alias("paper_id"), F.col("year").cast("int").alias("year"),
                      "title", "authors", "journal", "abstract")


def read_pairs(spark: SparkSession, path: str, sep: str = ",", labelled: bool = True,
               id_type: str = "bigint") -> DataFrame:
    """Read ``source,target,label`` lines, or ``source,target`` ones with ``labelled=False``.

    Returns ``source_id, target_id`` and, when labelled, ``label`` as a double.
    A labelled file whose lines lack the label yields null labels, which
    training rejects.
    """
    names = ("source", "target", "label") if labelled else ("source", "target")
    raw = _reader(spark, sep).schema(_strings(names)).csv(path)
    cols = [F.col("source").cast(id_type).alias("source_id"), F.col("target").cast(id_type).alias("target_id")]
    if labelled:
        cols.append(F.col("label").cast("double").alias("label"))
    return raw.select(*cols)


def read_edges(spark: SparkSession, path: str, sep: str = "\t", comment: str | None = "#",
               id_type: str = "bigint") -> DataFrame:
    """Read a directed edge list ``citing<sep>cited``, skipping lines that start with ``comment``."""
    raw = _reader(spark, sep, comment).schema(_strings(("citing", "cited"))).csv(path)
    return raw.select(F.col("citing").cast(id_type).alias("citing_id"),
                      F.col("cited").cast(id_type).alias("cited_id"))
