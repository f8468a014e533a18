"""Declared schemas of the citation-network tables and readers for them.

Tables are read by name from a folder of Parquet files (``<folder>/<name>.parquet``),
always with a declared schema so nothing is inferred and only the needed
columns reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAPERS = T.StructType([
    T.StructField("paper_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("journal", T.StringType()),
    T.StructField("abstract", T.StringType()),
])

CITATIONS = T.StructType([
    T.StructField("citing_id", T.LongType()),
    T.StructField("cited_id", T.LongType()),
])

TRAIN_PAIRS = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("target_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

TEST_PAIRS = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("target_id", T.LongType()),
])

RAW_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STOPWORDS = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "papers": PAPERS,
    "citations": CITATIONS,
    "train_pairs": TRAIN_PAIRS,
    "test_pairs": TEST_PAIRS,
    "node_lines": RAW_LINES,
    "pair_lines": RAW_LINES,
    "run_lines": RAW_LINES,
    "stopwords": STOPWORDS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer tasks than there are cores.

    A table delivered as one small file with one row group is read by a single
    task, which would then tokenize every paper alone. Large tables already scan
    as many splits and are left untouched (no extra shuffle).
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the cluster context (Spark Connect)
        # leave the scan as it is.
        return df
    return df.repartition(cores) if partitions < cores else df


def read_table(spark: SparkSession, folder: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read one table of the network from ``folder`` with its declared schema.

    Without ``spread_rows``, rows stay in the tasks that scan them, which suits jobs that shuffle them next anyway.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return spread(df) if spread_rows and name in SPREAD_TABLES else df


# Tables whose rows carry heavy per-row work (tokenizing text, parsing lines).
SPREAD_TABLES = ("papers", "node_lines", "pair_lines", "run_lines")


def read_stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream: the single file of its name, or every file that lands in the folder of its name."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream can't start from a file's plain path; a pattern that only this name matches takes both kinds.
    return reader.parquet(table_path(folder, name)[:-1] + "[t]")
