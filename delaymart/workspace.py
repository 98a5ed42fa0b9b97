"""Where jobs keep the tables they write when the caller names no location.

Jobs that write (rebuilds, increments, landings, streams) store their
tables under the shared folder that the cluster names in
``spark.checkpoint.dir``, one fresh sub-folder per run, so two runs never
share files and the lazy result a job returns stays readable after it
returns.  When the setting is missing on a local session, a folder is made
for it and registered as the checkpoint directory; a cluster session without
it is an error, because a machine-local folder is not shared by executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="delaymart-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of one job."""
    return f"{shared_root(spark)}/delaymart/{label}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, path: str, rows_together: int | None = None) -> DataFrame:
    """Write a step's table once and read it back, so that lineage ends here.

    Tasks hold the rows of a row group in memory, thousands at a time.  Tables
    whose rows take megabytes need a bound: ``rows_together``.
    """
    writer = df.write.mode("overwrite")
    if rows_together:
        writer = writer.option("parquet.block.row.count.limit", rows_together)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder under ``run_folder`` whose table no later step reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
