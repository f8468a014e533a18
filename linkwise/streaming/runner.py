"""Running streams to completion with checkpointed, replay-safe outputs.

Every micro-batch writes its output into a folder named after its batch id,
replacing whatever a failed earlier attempt of the same batch left there. The
source offsets of each batch id are fixed in the checkpoint before the batch
runs, so a restart replays exactly the unfinished batch and writes the same
rows again: nothing is lost and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def batch_path(sink: str, batch_id: int) -> str:
    return f"{sink}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder under ``sink`` (replacing an earlier attempt)."""
    df.write.mode("overwrite").parquet(batch_path(sink, batch_id))


def read_batches(spark: SparkSession, sink: str, schema: T.StructType, keep_batch_id: bool = False) -> DataFrame:
    """All rows written to ``sink`` so far. A sink that no stream was ever started for is an error."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    df = spark.read.schema(full).parquet(sink)
    return df if keep_batch_id else df.drop(BATCH_COL)


def run_to_completion(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str | None = None, output_mode: str = "append", start: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    ``process(batch_df, batch_id)`` runs once per micro-batch; progress is
    recorded under ``checkpoint``, so running this again later resumes after
    the last finished batch. ``start`` is a folder in the sink that gets an empty
    table first, so that a stream without input can be told from lost output.
    """
    if start:
        stream.sparkSession.range(0).write.mode("ignore").parquet(start)
    writer = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
              .outputMode(output_mode).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"stream {name or ''} failed: {query.exception()}")
