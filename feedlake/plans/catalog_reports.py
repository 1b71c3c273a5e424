"""Reports for the people who keep the catalog: entries that their feed dropped, and where support is missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import json as js
from feedlake.operators import policy_read as pr
from feedlake.operators.dimensions import small
from feedlake.plans.snapshots import RunFolder
from feedlake.sources import feed_pages
from feedlake.tables import Tables

AS_OF = dt.date(2024, 3, 15)


def _utc_date(moment: Column) -> Column:
    return F.to_date(F.to_utc_timestamp(moment, F.current_timezone()))


def find_withdrawn_entries(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """(kind, record, last_seen_at) of stored policies and current product versions that their feed has
    not had for more than ``days`` days, counted back from the last day on which it had any record.

    A feed without records withdraws nothing, as it was not fetched.
    """
    t = Tables(spark, tables_dir)
    folder = RunFolder(spark, label="withdrawn")
    policy = feed_pages.policy_page_items(t.policy_pages).select(js.field_text(F.col("record"), "plcyNo").alias("id"), "ingested_at")
    product = feed_pages.product_page_items(t.product_pages, "baseList").withColumnRenamed("fin_prdt_cd", "ext_id")
    current = t.product.where("is_current").select("product_type", "ext_source", "ext_id", F.col("id").cast("string").alias("record"))
    found = []
    for kind, entries, records, keys in (
            ("policy", t.policy_core.select("id", F.col("id").alias("record")), policy.where("id IS NOT NULL"), ["id"]),
            ("product", current, product, ["product_type", "ext_source", "ext_id"])):
        seen = folder.write(kind, records.groupBy(*keys).agg(F.max("ingested_at").alias("last_seen_at")))
        last_day = seen.select(F.max(_utc_date(F.col("last_seen_at")))).scalar()
        gone = F.col("last_seen_at").isNull() | (_utc_date(F.col("last_seen_at")) < F.date_sub(last_day, days))
        found.append(entries.join(seen, keys, "left").where(last_day.isNotNull() & gone)
                     .select(F.lit(kind).alias("kind"), "record", "last_seen_at"))
    return found[0].unionByName(found[1])


def covered_nodes(tree: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """(above, id) of every node with itself and all nodes below it, each once, also if parents form a loop.

    Each step joins the paths found so far with themselves, so their length doubles.
    """
    nodes = tree.select("id").distinct()
    parents = tree.select(F.col("parent_id").alias("above"), "id").join(nodes.withColumnRenamed("id", "above"), "above", "left_semi")
    pairs = folder.write(f"{name}_0", nodes.select(F.col("id").alias("above"), "id").union(parents).distinct())
    size, step = pairs.count(), 0
    while True:
        step += 1
        pairs = folder.write(f"{name}_{step}", pairs.withColumnRenamed("id", "via").join(
            pairs.withColumnRenamed("above", "via"), "via").select("above", "id").distinct())
        if (grown := pairs.count()) == size:
            return pairs
        size = grown


def region_category_coverage(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """(district_id, category_id, policies, local_policies) of every district and category, with the open
    policies linked to both or to something below them; a null category stands for all policies.

    Local policies are linked to no region outside the district.
    """
    t = Tables(spark, tables_dir)
    folder = RunFolder(spark, label="coverage")
    open_ids = pr.with_status(t.policy_core, as_of).where("status = 'OPEN'").select(F.col("id").alias("policy_id")).distinct()
    links = t.policy_link.select("policy_id", "facet", F.col("value_id").alias("id")).distinct().join(open_ids, "policy_id", "left_semi")
    regions = links.where("facet = 'region'")
    inside = regions.join(small(covered_nodes(t.district, folder, "districts")), "id").groupBy(
        "policy_id", F.col("above").alias("district_id")).agg(F.count("*").alias("inside"))
    inside = inside.join(regions.groupBy("policy_id").agg(F.count("*").alias("all")), "policy_id")
    categories = links.where("facet = 'category'").join(small(covered_nodes(t.category, folder, "categories")), "id").select(
        "policy_id", F.col("above").alias("category_id")).distinct()
    categories = categories.union(open_ids.withColumn("category_id", F.lit(None).cast("long")))
    counted = inside.join(categories, "policy_id").selectExpr("district_id", "category_id", "1L AS policies", "CAST(inside = all AS LONG) AS local_policies")
    every = [F.lit(r.id).cast("long") for r in t.category.select("id").distinct().collect()]  # a fixed dimension of a few rows
    gaps = t.district.select(F.col("id").alias("district_id"), F.explode(F.array(*every, F.lit(None).cast("long"))).alias("category_id"),
                             F.lit(0).cast("long").alias("policies"), F.lit(0).cast("long").alias("local_policies"))
    return counted.union(gaps).groupBy("district_id", "category_id").agg(F.sum("policies").alias("policies"), F.sum("local_policies").alias("local_policies"))
