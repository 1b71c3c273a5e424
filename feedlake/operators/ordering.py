"""Distributed ordering helpers: numbered positions without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.plans.snapshots import RunFolder


def positions(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (),
              name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` numbering rows by ``order`` within each ``groups`` value.

    ``order`` must be a total order (end it with a unique key).  Rows are range
    partitioned on (groups, order), sorted inside each partition and written once to
    the shared run folder with their partition and place; a row's position is the count
    of its group's rows in earlier partitions plus its place in its own.  Offsets and
    rows are both read from that copy, so they always see the same boundaries.  Only one
    row per (partition, group) reaches the offset table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups] + list(order)
    laid = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    laid = RunFolder(spark, label="positions").write("rows", laid)
    stats = laid.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"),
                                              F.min("_mono").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One stats row per (range partition, group): bounded by partitions x groups.
    same = F.col("l._pid") == F.col("s._pid")
    for g in groups:
        same = same & F.col(f"l.{g}").eqNullSafe(F.col(f"s.{g}"))
    out = laid.alias("l").join(F.broadcast(stats).alias("s"), same)
    return out.select("l.*", (F.col("_offset") + F.col("l._mono") - F.col("_first") + 1).cast("bigint").alias(name)).drop("_pid", "_mono")


def page_of(position: Column, page_size: int) -> Column:
    """1-based page number of a 1-based position."""
    return (F.floor((position - 1) / F.lit(page_size)) + 1).cast("bigint")
