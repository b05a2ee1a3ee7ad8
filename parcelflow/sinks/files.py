"""Batch writers.

Curated tables are replaced as a whole. Snapshots are added next to earlier
ones as ``<prefix>_<yyyyMMdd_HHmmss>`` folders of header CSV parts, and each
finished snapshot is recorded in a manifest (stamp, batch id, path, rows), so
readers never pick up a half-written snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelflow.sources.files import MANIFEST_SCHEMA, manifest_entry_path, read_manifest

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

STAMP_FORMAT = "%Y%m%d_%H%M%S"


def write_curated(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` (Parquet by default, header CSV on request)."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def count_while_writing(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled by the write itself (no second pass)."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def utc_stamp(moment: dt.datetime | None = None) -> str:
    moment = moment or dt.datetime.now(dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc).strftime(STAMP_FORMAT)


def record_manifest(
    spark: SparkSession, folder: str, stamp: str, batch_id: int, path: str, rows: int
) -> None:
    """One manifest entry per batch id; re-recording a batch id replaces it."""
    when = dt.datetime.strptime(stamp, STAMP_FORMAT).replace(tzinfo=dt.timezone.utc)
    entry = spark.createDataFrame([(when, int(batch_id), path, int(rows))], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("overwrite").parquet(manifest_entry_path(folder, int(batch_id)))


def newest_stamp(spark: SparkSession, folder: str) -> str:
    """The greatest stamp in a folder's manifest; an empty string if there is none."""
    newest = read_manifest(spark, folder).agg(F.max(F.unix_seconds("stamp"))).first()[0]
    return utc_stamp(dt.datetime.fromtimestamp(newest, dt.timezone.utc)) if newest is not None else ""


def stamp_after(used: str) -> str:
    """The current second, or the one after the stamp ``used`` if that is later."""
    now = utc_stamp()
    if now > used:
        return now
    return utc_stamp(dt.datetime.strptime(used, STAMP_FORMAT).replace(tzinfo=dt.timezone.utc) + dt.timedelta(seconds=1))


def write_snapshot(
    df: DataFrame,
    folder: str,
    prefix: str,
    stamp: str | None = None,
    batch_id: int | None = None,
) -> tuple[str, int]:
    """Add ``<folder>/<prefix>_<stamp>`` as header CSV and record it; earlier ones stay.

    Returns (path, rows). An empty input still writes a snapshot with the header.
    """
    spark = df.sparkSession
    stamp = stamp or stamp_after(newest_stamp(spark, folder))
    path = f"{folder.rstrip('/')}/{prefix}_{stamp}"
    counted, obs = count_while_writing(df, f"snapshot_{prefix}_{stamp}")
    counted.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    rows = int(obs.get.get("rows", 0) or 0)
    if batch_id is None:
        batch_id = int(stamp.replace("_", ""))
    record_manifest(spark, folder, stamp, batch_id, path, rows)
    return path, rows
