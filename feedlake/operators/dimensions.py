"""Small, fixed dimension tables: size-checked broadcast and the facet name lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only while its row count stays under this bound.
BROADCAST_MAX_ROWS = 200_000

POLICY_CODE_FACETS = ("keyword", "education", "major", "job_status", "specialization")
ALL_FACETS = ("region", "keyword", "category", "education", "major", "job_status", "specialization")


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= max_rows else df


def facet_names(district: DataFrame, category: DataFrame, policy_code: DataFrame) -> DataFrame:
    """(facet, value_id, name, full_name, parent_name) for every dimension row a link can point at.

    Regions are named by their id as text; their ``full_name`` is kept for detail views.
    Categories carry their parent's name.
    """
    parent = category.select(F.col("id").alias("_pid"), F.col("name").alias("parent_name"))
    cats = (category.join(parent, category.parent_id == parent._pid, "left")
            .select(F.lit("category").alias("facet"), F.col("id").alias("value_id"), "name",
                    F.lit(None).cast("string").alias("full_name"), "parent_name"))
    regions = district.select(F.lit("region").alias("facet"), F.col("id").alias("value_id"),
                              F.col("id").cast("string").alias("name"), "full_name",
                              F.lit(None).cast("string").alias("parent_name"))
    codes = (policy_code.where(F.col("facet").isin(*POLICY_CODE_FACETS))
             .select("facet", F.col("id").alias("value_id"), "name",
                     F.lit(None).cast("string").alias("full_name"),
                     F.lit(None).cast("string").alias("parent_name")))
    return regions.unionByName(cats).unionByName(codes)


def named_links(link: DataFrame, names: DataFrame) -> DataFrame:
    """Link rows with their dimension row's names; links to missing rows drop out."""
    return link.join(small(names), ["facet", "value_id"], "inner")
