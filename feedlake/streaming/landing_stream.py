"""Incremental landing of raw feed pages with Structured Streaming.

The page log is read as a Parquet file stream.  Each micro-batch lands its records in
``foreachBatch`` into an append-only table of arrivals: a candidate is appended only
when its (key, hash) has not landed yet or it arrived earlier than what has.  The
landing is the first arrival per (key, hash) of that table, so replayed or
out-of-order micro-batches, and restarts from the checkpoint, give exactly the batch
result.  No state-store state is kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import landing as ld
from feedlake.operators import policy_landing as pol
from feedlake.operators import product_landing as prl
from feedlake.sources import feed_pages
from feedlake.tables import table_path

FILES_PER_BATCH = 1000


def _read_arrivals(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored arrivals, or None before the first micro-batch has written any.

    Read through Spark so that the folder may live on any file system the cluster
    shares (HDFS, object stores), not only a local disk.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_earlier(spark: SparkSession, candidates: DataFrame, path: str, keys: Sequence[str],
                   order: Sequence[str]) -> None:
    """Append candidates whose key is new or that arrived before the stored arrival.

    Only stored arrivals of the batch's keys are aggregated: the stored table is
    semi-joined to the batch's keys first (a broadcast when the batch is small), so a
    micro-batch reads the history's key columns but never shuffles all of it.
    """
    fresh = ld.first_arrival(candidates, keys, [F.col(c) for c in order]).persist()
    try:
        stored = _read_arrivals(spark, path)
        out = fresh
        if stored is not None:
            touched = stored.select(*keys, *order).join(fresh.select(*keys), list(keys), "left_semi")
            best = ld.first_arrival(touched, keys, [F.col(c) for c in order])
            best = best.select(*keys, F.struct(*order).alias("_stored"))
            out = (fresh.join(best, list(keys), "left")
                        .where(F.col("_stored").isNull() | (F.struct(*order) < F.col("_stored")))
                        .drop("_stored"))
        out.write.mode("append").parquet(path)
    finally:
        fresh.unpersist()


def landed(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The landing: first arrival per key among the stored arrivals."""
    return ld.first_arrival(spark.read.parquet(path), keys, [F.col(c) for c in order])


def page_stream(spark: SparkSession, tables_dir: str, table: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The raw page log of ``table`` read as a Parquet file stream.

    Every micro-batch reads the keys of the stored arrivals, so a backlog is taken in few
    large batches rather than one for each file.

    A table stored as a folder (the usual layout, possibly partitioned by ingest date) is
    streamed as it is, new files being new pages.  A table stored as one file is streamed
    from its parent folder with a file-name filter, since a file stream needs a folder.
    """
    path = table_path(tables_dir, table)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{table}.parquet"):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop; restarting resumes from ``checkpoint``."""
    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint) \
              .trigger(availableNow=True).start()
    q.awaitTermination()


POLICY_ORDER = ("ingested_at", "page_no", "position")


def land_policy_stream(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Land the policy page log incrementally into ``out_dir``; returns the landing."""
    arrivals = os.path.join(out_dir, "policy_arrivals")

    def sink(batch: DataFrame, epoch: int) -> None:
        recs = feed_pages.policy_records(batch).select(*pol.LANDING_COLUMNS, "position")
        append_earlier(batch.sparkSession, recs, arrivals, pol.LANDING_KEY, POLICY_ORDER)

    run_available(page_stream(spark, tables_dir, "policy_pages"), sink, os.path.join(out_dir, "_checkpoint_policy"))
    return landed(spark, arrivals, pol.LANDING_KEY, POLICY_ORDER).select(*pol.LANDING_COLUMNS)


PRODUCT_KEY = ("kind",) + prl.LANDING_KEY
PRODUCT_ORDER = ("run_ts", "page_no", "position")


def _product_candidates(batch: DataFrame) -> DataFrame:
    parts = []
    for kind, list_name in (("base", "baseList"), ("option", "optionList")):
        recs = prl._records(batch, list_name)
        parts.append(recs.select(F.lit(kind).alias("kind"), *prl.LANDING_KEY, "run_ts", "page_no", "position"))
    return parts[0].unionByName(parts[1])


def land_product_stream(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Land base and option records of the product page log incrementally into ``out_dir``."""
    arrivals = os.path.join(out_dir, "product_arrivals")

    def sink(batch: DataFrame, epoch: int) -> None:
        append_earlier(batch.sparkSession, _product_candidates(batch), arrivals, PRODUCT_KEY, PRODUCT_ORDER)

    run_available(page_stream(spark, tables_dir, "product_pages"), sink, os.path.join(out_dir, "_checkpoint_product"))
    return landed(spark, arrivals, PRODUCT_KEY, PRODUCT_ORDER).select(*PRODUCT_KEY, "run_ts")
