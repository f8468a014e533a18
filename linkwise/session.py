"""Session settings and the shared work folder for outputs, checkpoints and stream state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs in this library at any scale. Adaptive execution
# re-plans joins and coalesces small shuffle partitions at run time; its skew
# handling backs up the salting of hot keys in the pair joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "linkwise",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder that holds checkpoints, written tables and stream state.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh temporary folder of its own; a
    cluster session without it is an error, because a machine-local folder would
    not be visible to executors on other machines.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if configured:
        if context is not None and context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if context is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="linkwise-")
    context.setCheckpointDir(folder)
    return folder


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/linkwise/{name}-{uuid.uuid4().hex}"


_written: list[str] = []


def drop_materialized(spark: SparkSession) -> None:
    """Delete the tables that :func:`materialize` wrote in this process.

    Call it once results are written: a DataFrame that still reads such a table can't be computed any more.
    """
    while _written:
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df, name: str = "table"):
    """Write ``df`` as Parquet under the shared work folder and continue from the written copy.

    Used for tables that several later joins read (paper vectors, feature
    tables): they are computed once (a single job, unlike an RDD checkpoint of
    an uncached plan, which computes it twice), the copy survives the loss of an
    executor, and the lineage behind it is cut. Zstandard makes tables of ids about
    a third smaller than the default codec. :func:`drop_materialized` deletes the copies.
    """
    path = new_output_path(df.sparkSession, f"materialized-{name}")
    _written.append(path)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(*calls):
    """Run independent Spark actions from separate driver threads; return their results in order.

    Jobs submitted from different threads run side by side on the cluster, so a
    small job (such as a hot-key count over one column) no longer waits for a
    large independent one to finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(len(calls), 1)) as pool:
        futures = [pool.submit(call) for call in calls]
        return [f.result() for f in futures]
