"""Connected components of a large edge table by alternating large-star and small-star steps.

Each step is one grouping by node: large-star links a node's larger neighbours to the smallest
node around it, small-star links its smaller neighbours and itself to the smallest.  The two keep
connectivity and end with every node linked straight to the smallest of its component.  Each
round's edges are written to the shared run folder and read back, so a lost executor costs at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.plans.snapshots import RunFolder


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One large-star or small-star step over edges (a, b)."""
    swapped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    if large:
        around = edges.unionByName(swapped)
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    linked = around.join(smallest, "a")
    if large:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return (linked.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())


def connected_components(edges: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """(id, component) of every node of the edges (a, b); component is its smallest node.

    Self-links, repeated links and either direction are fine.  Null ends are ignored.  An empty
    edge table gives an empty result.
    """
    current = folder.write(f"{name}_0", edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state, step = None, 0
    while True:
        seen = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if seen == state or not seen[0]:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state, step = seen, step + 1
        current = folder.write(f"{name}_{step}", _stars(_stars(current, large=True), large=False))
