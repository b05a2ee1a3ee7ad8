"""Where a deployment keeps its data: one object holds every location."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

from parcelflow.session import job_folder, prepare_session


STATE_FORMAT = 1


@dataclass(frozen=True)
class Layout:
    """Landed input tables plus separate roots for curated, checkpoint and quarantine data.

    Raw, curated, checkpoint and quarantine data never share a folder, so a
    stream's metadata cannot hide files from batch readers.
    """

    tables_dir: str
    root: str
    curated_format: str = "parquet"

    def curated(self, name: str) -> str:
        return f"{self.root}/curated/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def landing(self, name: str) -> str:
        return f"{self.root}/landing/{name}"

    def state(self, name: str) -> str:
        # Stored merge state carries its format version, so a change of layout
        # starts a new state instead of reading an incompatible one.
        return f"{self.root}/state/v{STATE_FORMAT}/{name}"

    @classmethod
    def for_tables(cls, spark: SparkSession, tables_dir: str, **kwargs) -> Layout:
        """Layout below the session's shared folder, namespaced by the input folder."""
        prepare_session(spark)
        tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(tables_dir=tables_dir, root=job_folder(spark, tag), **kwargs)
