"""Streaming landing jobs taking ``(spark, tables_dir)``; each writes into a new run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.snapshots import RunFolder
from feedlake.streaming import landing_stream as ls


def land_policy_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy landing built incrementally from the page log read as a file stream."""
    run = RunFolder(spark, None, "policy-stream")
    return ls.land_policy_stream(spark, tables_dir, run.path)


def land_product_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base and option landings built incrementally from the product page log stream."""
    run = RunFolder(spark, None, "product-stream")
    return ls.land_product_stream(spark, tables_dir, run.path)
