"""The whole job on one delivery of text files, whose ids are text.

A delivery holds node-information, training, testing and ground-truth files,
told apart by how their names start. Bad lines go to a quarantine; the valid
ones train the link model, and the testing pairs get its predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.plans.ingest import ingest_node_lines, ingest_pair_lines
from linkwise.plans.training import LinkRun, run_link_prediction
from linkwise.session import new_output_path
from linkwise.sources.lines import read_lines
from linkwise.sources.tables import read_table

NODE_FILES = "node_information"


def predict_delivery(spark: SparkSession, lines: DataFrame, output_dir: str) -> LinkRun:
    """Parse the delivery's ``lines`` (file, line_no, line), train on them and predict its testing pairs.

    Writes under ``output_dir``, which must not hold an earlier run: ``nodes``,
    ``training``, ``testing`` and ``ground_truth`` (valid rows and quarantined lines
    with their reason), ``model``, ``train_f1_curve``, ``test_f1_curve``, and
    ``predictions`` as headerless CSV. Ids are compared as written. An id that
    stands on several node lines is several papers, so its pairs give a row for each.
    """
    nodes = ingest_node_lines(lines.where(F.col("file").startswith(NODE_FILES)), f"{output_dir}/nodes", "string")
    train, test, edges = (ingest_pair_lines(lines, kind, output_dir, id_type="string").valid(spark)
                          for kind in ("training", "testing", "ground_truth"))
    return run_link_prediction(spark, nodes.valid(spark), train, test.select("source_id", "target_id"), edges, output_dir)


def predict_links_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job on the delivered lines in ``run_lines``: every known testing pair with its score and prediction."""
    run = predict_delivery(spark, read_table(spark, tables_dir, "run_lines"), new_output_path(spark, "delivery"))
    return run.predictions.select("source_id", "target_id", "score", "prediction")


def predict_files(spark: SparkSession, files_dir: str, output_dir: str) -> LinkRun:
    """:func:`predict_delivery` on the text files in ``files_dir``."""
    return predict_delivery(spark, read_lines(spark, files_dir), output_dir)
