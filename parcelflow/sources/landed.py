"""Landed datasets and the choice of the newest snapshot file.

Landed tables carry a ``source_file`` column naming the snapshot or flush file
each row came from. Latest-only jobs read the rows of the file with the
greatest valid ``yyyyMMdd_HHmmss`` stamp; the file name is resolved first (a
one-row aggregate over the distinct names) and then applied as a literal
filter, which reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.times import file_stamp
from parcelflow.session import prepare_session

ORDERS = "raw_orders"
INVENTORY = "raw_inventory"
STATUS = "raw_status"
GPS = "raw_gps"
TRIP_GPS = "trip_gps"
GPS_MESSAGES = "gps_messages"
STATUS_MESSAGES = "status_messages"
TRIP_GPS_MESSAGES = "trip_gps_messages"


def landed_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table (Parquet) from a folder of tables."""
    return prepare_session(spark).read.parquet(landed_path(tables_dir, name))


def file_ranking_key(name_col="source_file", stamp_col="stamp"):
    """Sort key putting the preferred file first: greatest stamp, NULL last, then name."""
    return [F.col(stamp_col).desc_nulls_last(), F.col(name_col).asc()]


def stamped_files(df: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Distinct file names with their stamps (only the name column is scanned)."""
    return (
        df.select(F.col(name_col).alias("source_file"))
        .where(F.col("source_file").isNotNull())
        .distinct()
        .withColumn("stamp", file_stamp("source_file"))
    )


def latest_file_of(df: DataFrame, name_col: str = "source_file") -> tuple[str, object]:
    """(file, stamp) of the newest stamped file; a lone unstamped file still wins.

    Raises ``FileNotFoundError`` when the dataset holds no file.
    """
    row = stamped_files(df, name_col).orderBy(*file_ranking_key()).limit(1).collect()
    if not row:
        raise FileNotFoundError("dataset holds no landed file")
    return row[0]["source_file"], row[0]["stamp"]


def newest_snapshot(df: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Rows of the newest snapshot file only."""
    latest, _ = latest_file_of(df, name_col)
    return df.where(F.col(name_col) == F.lit(latest))
