"""Jobs that draw training pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkwise.operators.non_links import sample_non_links
from linkwise.sources.tables import read_table


def sample_hard_non_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New non-links whose targets are cited about as often as those of the known links."""
    return sample_non_links(*(read_table(spark, tables_dir, t) for t in ("papers", "train_pairs", "test_pairs")))
