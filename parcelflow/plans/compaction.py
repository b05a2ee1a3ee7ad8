"""Landed flush files merged into few large files per event day.

Jobs that land events every half minute leave millions of small files. Here
they become one table per dataset, divided by event day, without the copies
that replays bring. Each run takes in the files it has not seen and writes the
days that they hold events of anew, in a folder of its own; then a new version
of the index says which folder holds which day. Readers go by the index, so
they see each day either before or after a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from parcelflow.functions.times import parse_event_time
from parcelflow.layout import Layout
from parcelflow.session import prepare_session
from parcelflow.sinks.versioned import read_current, write_next
from parcelflow.sources import landed

DATASETS = {"raw_gps": landed.GPS, "raw_status": landed.STATUS}


def _index(spark: SparkSession, base: str) -> DataFrame | None:
    """(event_date, source_file, landed_rows, run): the rows each file gave a day, and the run that wrote the day last."""
    return read_current(spark, f"{base}/index")


def _read_days(spark: SparkSession, base: str, days: DataFrame, schema: StructType) -> DataFrame:
    """The compacted events of ``days`` (event_date, run)."""
    folders = [
        f"{base}/run={row.run}/event_date={row.event_date or '__HIVE_DEFAULT_PARTITION__'}"
        for row in days.select("event_date", "run").distinct().collect()
    ]
    typed = StructType(schema.fields).add("event_date", DateType())
    if not folders:
        return spark.createDataFrame([], typed)
    return spark.read.schema(typed).option("basePath", base).parquet(*folders).select(*typed.names)


def read_compacted(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """All compacted events below ``base``, with their ``event_date`` (NULL where the time is not valid)."""
    index = _index(spark, base)
    if index is None:
        return spark.createDataFrame([], StructType(schema.fields).add("event_date", DateType()))
    return _read_days(spark, base, index, schema)


def compact(raw: DataFrame, base: str) -> DataFrame:
    """Take the files of ``raw`` that are not compacted yet into the table at ``base``; return its index.

    Events equal in every column but ``source_file`` are copies; one stays,
    with its values as landed. Without new files nothing is written.
    """
    spark = raw.sparkSession
    schema = raw.drop("source_file").schema
    index = _index(spark, base)
    dated = raw.withColumn("event_date", F.to_date(parse_event_time("ts")))
    if index is not None:
        dated = dated.join(index.select("source_file").distinct(), "source_file", "left_anti")
    gained = dated.groupBy("event_date", "source_file").agg(F.count("*").alias("landed_rows"))
    run = 1 if index is None else index.agg(F.max("run")).first()[0] + 1
    changed = [row.event_date for row in gained.select("event_date").distinct().collect()]
    if not changed:
        return gained.withColumn("run", F.lit(run)) if index is None else index

    events = dated.drop("source_file")
    gained = gained.withColumn("run", F.lit(run))
    if index is not None:
        anew = F.coalesce(F.col("event_date").isin([d for d in changed if d]), F.lit(None in changed))
        events = events.unionByName(_read_days(spark, base, index.where(anew), schema))
        gained = gained.unionByName(index.withColumn("run", F.when(anew, run).otherwise(F.col("run"))))
    # Rebalancing gives a small day one file and splits a large one over several tasks.
    days = events.distinct().hint("rebalance", "event_date")
    days.write.mode("overwrite").partitionBy("event_date").parquet(f"{base}/run={run}")
    write_next(gained, f"{base}/index")
    return _index(spark, base)


def compaction_report(events: DataFrame, index: DataFrame) -> DataFrame:
    """(event_date, landed_files, landed_rows, events) of every day of a compacted table."""
    came = index.groupBy("event_date").agg(
        F.countDistinct("source_file").alias("landed_files"), F.sum("landed_rows").alias("landed_rows")
    )
    kept = events.groupBy(F.col("event_date").alias("_day")).agg(F.count("*").alias("events"))
    return came.join(kept, came["event_date"].eqNullSafe(kept["_day"])).drop("_day")


def compact_landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact newly landed status events and pings; return what each table holds per day."""
    prepare_session(spark)
    layout = Layout.for_tables(spark, tables_dir)
    reports = []
    for name, table in DATASETS.items():
        raw = landed.read_landed(spark, tables_dir, table)
        base = layout.state(f"compacted_{name}")
        index = compact(raw, base)
        report = compaction_report(read_compacted(spark, base, raw.drop("source_file").schema), index)
        reports.append(report.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
