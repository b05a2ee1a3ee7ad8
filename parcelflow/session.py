"""Session settings and the shared working folder.

Jobs need two things from the session: UTC as the session time zone (all
times in the data are UTC and zone-less values are read as UTC), and a folder
that the driver and all executors share, for curated tables, stream
checkpoints and tables between two steps of a job. It is the one named by
``spark.checkpoint.dir``; only a local run may do without.
"""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # RFC 8259 allows repeated names in an object; the last one wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Plain integers take far less time to write than the older 12-byte form.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Python gets long rows few at a time, so a worker's memory does not grow with the length of texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    # Python workers of a local run find the package where this process found it.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[1]))
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for job output that every executor can reach.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local run gets a new local folder, registered as the
    session's checkpoint folder; a cluster gets an error, because its
    executors could not see such a folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="parcelflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A path below the shared root, e.g. ``job_folder(spark, "curated", "orders")``."""
    return "/".join([shared_root(spark), "parcelflow", *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new path below the shared root for one run of a job; Spark makes the folder when it writes there."""
    return f"{job_folder(spark, *parts)}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written once to a new table in the shared folder, and read from there.

    Later steps neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_folder(df.sparkSession, "steps", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_finished(spark: SparkSession) -> None:
    """Let Spark remove shuffle files and broadcasts of jobs that are over.

    Spark does so once the driver's JVM has collected the frames that used
    them, by itself only every half an hour. Between the steps of a long job
    this keeps the driver's heap and the executors' disks small.
    """
    spark.sparkContext._jvm.System.gc()
