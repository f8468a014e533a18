"""Scoring of delivered pairs while the files of the delivery still arrive.

Papers and pairs come in any order. Two joins of the stream with itself hold whatever waits for its
counterpart in checkpointed state, so a pair is scored in the batch in which its last paper arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkwise.functions.vectors import squared_distance, year_gap
from linkwise.operators.joins import prefixed
from linkwise.operators.model import LinkModel
from linkwise.operators.vectors import paper_vectors
from linkwise.operators.vocabulary import FIELDS, fit_vocabularies
from linkwise.plans.delivery import NODE_FILES
from linkwise.plans.scoring import STORED_MODEL
from linkwise.session import new_output_path
from linkwise.sources.lines import parse_node_lines, parse_pair_lines, rejects, valid_nodes
from linkwise.sources.tables import read_stream_table, read_table
from linkwise.streaming.runner import batch_path, read_batches, run_to_completion, write_batch

#: Pairs of one target are dealt over so many keys of the state, since a landmark paper may be in a large share of them.
SLICES = 8

DELIVERED_SCORES = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("source_id", T.StringType()), T.StructField("target_id", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
])
DELIVERED_REJECTS = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])


def delivered_features(lines: DataFrame, vocab: DataFrame, slices: int = SLICES) -> DataFrame:
    """Features of every valid testing line whose two papers stand on valid node lines, from one stream (or table) of lines.

    Ids are text. An id on several node lines is several papers, so its pairs give a row for each combination.
    """
    nodes = valid_nodes(parse_node_lines(lines.where(F.col("file").startswith(NODE_FILES)), "string"))
    vectors = paper_vectors(nodes, vocab)
    values = ["year", *(f"{f}_vec" for f in FIELDS)]
    pairs = parse_pair_lines(lines, "testing", id_type="string").where("status = 'valid'")
    dealt = F.pmod(F.xxhash64("file", "line_no", "line"), F.lit(slices)).cast("int")
    pairs = pairs.select("file", "line_no", F.col("id1").alias("source_id"), F.col("id2").alias("target_id"), dealt.alias("slice"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    source, target = prefixed(vectors, "src_", "paper_id", values), prefixed(vectors, "dst_", "paper_id", values).withColumn("copy", copies)
    joined = pairs.join(target, F.expr("target_id = dst_key AND slice = copy")).join(source, F.expr("source_id = src_key"))
    distances = [squared_distance(f"src_{f}_vec", f"dst_{f}_vec").alias(f"{f}_dist") for f in FIELDS]
    return joined.select("file", "line_no", "source_id", "target_id", *distances, year_gap("src_year", "dst_year").alias("year_diff"))


def stream_deliveries(lines: DataFrame, vocab: DataFrame, model: LinkModel, folder: str) -> None:
    """Score the pairs of streamed ``lines`` and quarantine invalid node and testing lines, under ``folder``.

    Called again with the same ``folder``, it takes up new lines only, and pairs that waited for them get their score.
    Pairs wait without a limit of time: a delivery ends when all of its files are there.
    """
    def keep_rejects(batch: DataFrame, batch_id: int) -> None:
        nodes = parse_node_lines(batch.where(F.col("file").startswith(NODE_FILES)), "string")
        write_batch(rejects(nodes).union(rejects(parse_pair_lines(batch, "testing", id_type="string"))), f"{folder}/rejects", batch_id)

    run_to_completion(lines, keep_rejects, f"{folder}/checkpoint-rejects", start=batch_path(f"{folder}/rejects", -1))
    scored = model.score(delivered_features(lines, vocab)).select(*DELIVERED_SCORES.fieldNames())
    run_to_completion(scored, lambda batch, batch_id: write_batch(batch, f"{folder}/scores", batch_id), f"{folder}/checkpoint-scores",
                      start=batch_path(f"{folder}/scores", -1))


def delivered_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs scored so far by :func:`stream_deliveries`."""
    return read_batches(spark, f"{folder}/scores", DELIVERED_SCORES)


def delivered_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The invalid lines set aside so far by :func:`stream_deliveries`, with reasons."""
    return read_batches(spark, f"{folder}/rejects", DELIVERED_REJECTS)


def stream_score_deliveries_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The pairs of the delivery in ``run_lines``, read as a stream, with their scores after all input.

    Called again with the same ``folder``, it takes up new input only; by default every call starts afresh.
    """
    folder = folder or new_output_path(spark, "stream-deliveries")
    vocab = fit_vocabularies(read_table(spark, tables_dir, "papers"))
    stream_deliveries(read_stream_table(spark, tables_dir, "run_lines"), vocab, STORED_MODEL, folder)
    return delivered_scores(spark, folder)
