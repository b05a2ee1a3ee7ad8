"""Starting, bounding and draining streaming queries.

A job runs for a given time with a flush every few seconds, and then drains
what is pending with one ``availableNow`` pass on the same checkpoint; without
a time it only drains. Its next run goes on from that checkpoint. Windows,
sessions and other groups that are still open when a run ends stay in the
query's state, and ``open_groups`` reads them from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelflow.schemas import MESSAGE
from parcelflow.sources.streams import read_event_stream

def message_stream(spark: SparkSession, tables_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Rows of a landed message table (``<table>.parquet``, one file or a folder of parts) as a stream."""
    options = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    # A file source takes a single file only from a pattern, so the last letter is one.
    path = f"{tables_dir.rstrip('/')}/{table}.parque[t]"
    return read_event_stream(spark, path, fmt="parquet", schema=MESSAGE, options=options)


def run_bounded(
    start: Callable[[dict], StreamingQuery], seconds: float | None = None, flush_seconds: int = 30
) -> None:
    """Run for ``seconds`` with a flush every ``flush_seconds``, then drain what is pending; without ``seconds`` only drain.

    ``start`` receives trigger keyword arguments and returns the started query.
    """
    if seconds:
        query = start({"processingTime": f"{flush_seconds} seconds"})
        query.awaitTermination(seconds)
        query.stop()
    start({"availableNow": True}).awaitTermination()


def open_groups(spark: SparkSession, checkpoint: str, operator: str) -> DataFrame:
    """(key, value) of all groups that a stopped query still holds in the state of one operator.

    ``operator`` begins the operator's name as Spark's state metadata gives it.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    number = operators.where(F.col("operatorName").startswith(operator)).select("operatorId").first()[0]
    return spark.read.format("statestore").option("operatorId", number).load(checkpoint).select("key", "value")


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path
