"""Run folders for table snapshots.

Plain Parquet cannot be updated in place, so every load writes the next state of
each table into a fresh folder of its own and reads it back, which also cuts the
lineage before the next step.  The folder lives under the shared checkpoint folder
the session names (``spark.checkpoint.dir``) unless the caller passes one.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlake.session import checkpoint_root
from feedlake.tables import read_table, table_path


def default_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local scratch folder only in local mode."""
    root = checkpoint_root(spark)
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="feedlake-state-")
    raise ValueError("set spark.checkpoint.dir to a shared folder, or pass state_root")


# Name of the table that a run writes last: its tables and their paths.
FINISHED = "finished"


def finished_tables(spark: SparkSession, run_path: str) -> dict[str, DataFrame]:
    """The tables of a complete run by name, as the next load's ``state``.  A run that stopped
    early has no mark, and reading it fails with Spark's path-not-found error."""
    marks = read_table(spark, run_path, FINISHED).collect()
    return {m["table"]: spark.read.parquet(m["path"]) for m in marks}


class RunFolder:
    """A new folder for one run; ``write`` stores a table there and reads it back."""

    def __init__(self, spark: SparkSession, root: str | None = None, label: str = "run"):
        self.spark = spark
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        self.path = os.path.join(root or default_root(spark), f"{label}-{stamp}-{uuid.uuid4().hex[:8]}")
        self.written: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        path = table_path(self.path, name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.written[name] = path
        return self.spark.read.parquet(path)

    def finish(self) -> None:
        """Mark the run as complete, after its last table; ``finished_tables`` reads the mark."""
        self.spark.createDataFrame(list(self.written.items()), "table string, path string") \
            .write.parquet(table_path(self.path, FINISHED))

    def summary(self) -> DataFrame:
        """(table, path, rows) of every table written in this run."""
        rows = [(name, path, self.spark.read.parquet(path).count()) for name, path in self.written.items()]
        return self.spark.createDataFrame(rows, "table string, path string, rows bigint")
