"""Streaming versions of ingest, features, scoring, accuracy and vocabulary counts.

Each ``stream_*`` function takes a streaming DataFrame of the input table and a
folder for its checkpoint and outputs, processes everything available, and
can be called again on the same folder to pick up newly arrived input. The
``*_job`` functions read a table folder as a stream and return the final
result. Per-batch work reuses the batch operators, including the salting of
hot keys in the pair joins, computed on each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.functions.text import tokenize
from linkwise.operators.evaluate import accuracy, edge_flags, label_pairs
from linkwise.operators.features import features_from_vectors, pair_hot_keys
from linkwise.operators.model import LinkModel
from linkwise.operators.vocabulary import term_items
from linkwise.plans.features import shared_vectors
from linkwise.plans.ingest import INGEST_NODE_FILE_SQL
from linkwise.plans.text import tokens_sql
from linkwise.plans.scoring import STORED_MODEL
from linkwise.session import materialize, new_output_path
from linkwise.sources.lines import NODE_COLUMNS, parse_node_lines, valid_nodes
from linkwise.sources.tables import read_stream_table, read_table
from linkwise.streaming.runner import batch_path, read_batches, run_to_completion, write_batch

NODE_ROWS = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("paper_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("title", T.StringType()), T.StructField("authors", T.StringType()),
    T.StructField("journal", T.StringType()), T.StructField("abstract", T.StringType()),
])
REJECT_ROWS = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])
FEATURE_ROWS = T.StructType([
    T.StructField("source_id", T.LongType()), T.StructField("target_id", T.LongType()),
    T.StructField("abstract_dist", T.DoubleType()), T.StructField("title_dist", T.DoubleType()),
    T.StructField("year_diff", T.IntegerType()),
])
SCORE_ROWS = T.StructType([
    T.StructField("source_id", T.LongType()), T.StructField("target_id", T.LongType()),
    T.StructField("score", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
])
ACCURACY_PARTS = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("correct", T.LongType()),
    T.StructField("correct_undirected", T.LongType()),
])
TERM_ROWS = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("term_count", T.LongType()),
    T.StructField("doc_freq", T.LongType()),
])


# Abstract term counts over the valid node lines, each line one document.
STREAM_VOCABULARY_COUNTS_SQL = f"""
WITH d AS (SELECT file, line_no, abstract FROM ({INGEST_NODE_FILE_SQL}) v),
occ AS (SELECT file, line_no, unnest({tokens_sql('abstract')}) AS term FROM d)
SELECT term, count(*)::BIGINT AS term_count, count(DISTINCT (file, line_no))::BIGINT AS doc_freq
FROM occ GROUP BY term
"""


# ---- node-information lines -------------------------------------------------------------

def stream_ingest_node_lines(lines: DataFrame, folder: str) -> None:
    """Parse streamed node lines; append valid papers and quarantined lines, batch by batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch is parsed once; valid rows and rejects are the two
        # status partitions of the batch's folder.
        parsed = parse_node_lines(batch)
        valid = F.col("status") == "valid"
        out = parsed.where(F.col("status").isin("valid", "reject")).select(
            "file", "line_no", *[F.when(valid, F.col(c)).alias(c) for c in NODE_COLUMNS],
            F.when(~valid, F.col("line")).alias("line"), "reason", "status")
        out.write.mode("overwrite").partitionBy("status").parquet(batch_path(f"{folder}/lines", batch_id))
    run_to_completion(lines, process, f"{folder}/checkpoint", start=f"{batch_path(f'{folder}/lines', -1)}/status=none")


def ingested_papers(spark: SparkSession, folder: str) -> DataFrame:
    """The valid paper rows written so far by :func:`stream_ingest_node_lines`."""
    return _status_rows(spark, folder, "valid").select(*NODE_ROWS.fieldNames())


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected lines (with reasons) written so far by :func:`stream_ingest_node_lines`."""
    return _status_rows(spark, folder, "reject").select(*REJECT_ROWS.fieldNames())


def _status_rows(spark: SparkSession, folder: str, status: str) -> DataFrame:
    full = T.StructType(list(NODE_ROWS.fields) + [T.StructField("line", T.StringType()),
                                                 T.StructField("reason", T.StringType()),
                                                 T.StructField("status", T.StringType())])
    return read_batches(spark, f"{folder}/lines", full).where(F.col("status") == status)


def stream_vocabulary_counts(lines: DataFrame, folder: str) -> None:
    """Running abstract term counts over streamed node lines, kept in checkpointed state.

    Each valid line is one document. Occurrences and distinct terms of each
    document are expanded in place and summed per term by a stateful streaming
    aggregation; every batch writes the terms it changed with their new totals.
    """
    docs = valid_nodes(parse_node_lines(lines))
    items = docs.select(F.inline(term_items(tokenize("abstract"))))
    totals = items.groupBy("term").agg(F.sum("occ").cast("bigint").alias("term_count"),
                                       F.sum("doc").cast("bigint").alias("doc_freq"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/updates", batch_id)
    run_to_completion(totals, process, f"{folder}/checkpoint", output_mode="update", start=batch_path(f"{folder}/updates", -1))


def latest_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The current totals: for each term, its row from the latest batch that changed it."""
    updates = read_batches(spark, f"{folder}/updates", TERM_ROWS, keep_batch_id=True)
    latest = updates.groupBy("term").agg(F.max_by(F.struct("term_count", "doc_freq"), "batch_id").alias("v"))
    return latest.select("term", "v.term_count", "v.doc_freq")


# ---- candidate pairs --------------------------------------------------------------------

def _with_features(pairs: DataFrame, vectors: DataFrame, folder: str, name: str,
                   finish: Callable[[DataFrame], DataFrame]) -> None:
    """Add features to streamed pairs and write what ``finish`` makes of each batch under ``folder/name``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        # A batch is read for its hot keys and again for the joins.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            feats = features_from_vectors(batch, vectors, vectors, hot=pair_hot_keys(batch))
            write_batch(finish(feats), f"{folder}/{name}", batch_id)
        finally:
            batch.unpersist()
    run_to_completion(pairs, process, f"{folder}/checkpoint", start=batch_path(f"{folder}/{name}", -1))


def stream_candidate_features(pairs: DataFrame, vectors: DataFrame, folder: str) -> None:
    """Features of streamed candidate pairs against paper vectors fitted once."""
    _with_features(pairs, vectors, folder, "features", lambda feats: feats.select(*FEATURE_ROWS.fieldNames()))


def stream_score_candidates(pairs: DataFrame, vectors: DataFrame, model: LinkModel, folder: str) -> None:
    """Score streamed candidate pairs with a stored model."""
    _with_features(pairs, vectors, folder, "scores", lambda feats: model.score(feats).select(*SCORE_ROWS.fieldNames()))


def stream_accuracy(pairs: DataFrame, vectors: DataFrame, flags: DataFrame, model: LinkModel, folder: str) -> None:
    """Running accuracy of streamed candidate predictions against the citation network.

    Each batch writes its partial counts under its batch id; the running totals
    are their sum, so a replayed batch replaces its own partial counts.
    """
    _with_features(pairs, vectors, folder, "partials", lambda feats: accuracy(
        label_pairs(model.score(feats), flags=flags)).select("n", "correct", "correct_undirected"))


def running_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Totals over all finished batches: n, correct, accuracy, correct_undirected, accuracy_undirected."""
    parts = read_batches(spark, f"{folder}/partials", ACCURACY_PARTS)
    agg = parts.agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"),
                    F.sum("correct_undirected").alias("correct_undirected"))
    n = F.coalesce(F.col("n"), F.lit(0))
    return agg.select(
        n.cast("bigint").alias("n"), F.coalesce(F.col("correct"), F.lit(0)).cast("bigint").alias("correct"),
        F.when(n > 0, F.col("correct") / n).cast("double").alias("accuracy"),
        F.coalesce(F.col("correct_undirected"), F.lit(0)).cast("bigint").alias("correct_undirected"),
        F.when(n > 0, F.col("correct_undirected") / n).cast("double").alias("accuracy_undirected"))


# ---- jobs over a table folder -----------------------------------------------------------

def stream_ingest_node_file_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest node lines arriving as a stream; the valid paper rows after all input.

    Called again with the same ``folder``, it takes up new input only; by default every call starts afresh.
    """
    folder = folder or new_output_path(spark, "stream-node-ingest")
    stream_ingest_node_lines(read_stream_table(spark, tables_dir, "node_lines"), folder)
    return ingested_papers(spark, folder)


def stream_vocabulary_counts_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Abstract term counts kept over streamed node lines; the totals after all input.

    Called again with the same ``folder``, it takes up new input only; by default every call starts afresh.
    """
    folder = folder or new_output_path(spark, "stream-vocabulary")
    stream_vocabulary_counts(read_stream_table(spark, tables_dir, "node_lines"), folder)
    return latest_term_counts(spark, folder)


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_vectors(read_table(spark, tables_dir, "papers"))


def stream_candidate_features_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Features of candidate pairs arriving as a stream; all rows after all input.

    Called again with the same ``folder``, it takes up new input only; by default every call starts afresh.
    """
    folder = folder or new_output_path(spark, "stream-features")
    stream_candidate_features(read_stream_table(spark, tables_dir, "test_pairs"), _vectors(spark, tables_dir), folder)
    return read_batches(spark, f"{folder}/features", FEATURE_ROWS)


def stream_score_candidates_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Candidate pairs arriving as a stream, scored by the stored model; all rows after all input.

    Called again with the same ``folder``, it takes up new input only; by default every call starts afresh.
    """
    folder = folder or new_output_path(spark, "stream-scores")
    stream_score_candidates(read_stream_table(spark, tables_dir, "test_pairs"), _vectors(spark, tables_dir),
                            STORED_MODEL, folder)
    return read_batches(spark, f"{folder}/scores", SCORE_ROWS)


def stream_ground_truth_accuracy_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Running accuracy of streamed candidate predictions; the totals after all input.

    Called again with the same ``folder``, it takes up new input only; by default every call starts afresh.
    """
    folder = folder or new_output_path(spark, "stream-accuracy")
    flags = materialize(edge_flags(read_table(spark, tables_dir, "citations")))
    stream_accuracy(read_stream_table(spark, tables_dir, "test_pairs"), _vectors(spark, tables_dir), flags,
                    STORED_MODEL, folder)
    return running_accuracy(spark, folder)
