"""Checks between the catalog's tables, run before a load's tables are published."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import status as st
from feedlake.operators.dimensions import small
from feedlake.tables import Tables

AS_OF = dt.date(2024, 3, 1)


def _faults(rows: DataFrame, check: str, record: Column) -> DataFrame:
    return rows.select(F.lit(check).alias("check"), record.cast("string").alias("record"))


def audit_catalog(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """One row per check and record that breaks it; ``record`` is the row's id, for links
    'policy_id|facet|value_id'.  An empty result means the tables can be published.

    - ``link_policy``, ``link_value``: a link to a missing policy or dimension row
    - ``no_eligibility``, ``no_policy``: a policy without eligibility row, and the reverse
    - ``status``: a stored status that is missing or not the one of ``as_of``
    - ``two_current``: current product versions that share a business key
    - ``validity``: an end time on a current version, none on a closed one, or one before the start
    - ``no_product``: an option of a missing product version
    - ``no_bank``: a product version whose company name is no bank's

    Inactive dimension rows count as present.
    """
    t = Tables(spark, tables_dir)
    core, eligibility, product = t.policy_core, t.policy_eligibility, t.product
    policies = core.select(F.col("id").alias("policy_id"))
    values = (t.district.select(F.lit("region").alias("facet"), F.col("id").alias("value_id"))
              .unionByName(t.category.select(F.lit("category").alias("facet"), F.col("id").alias("value_id")))
              .unionByName(t.policy_code.where(~F.col("facet").isin("region", "category"))
                           .select("facet", F.col("id").alias("value_id"))))
    link_id = F.concat_ws("|", "policy_id", "facet", "value_id")
    status = st.policy_status(F.col("apply_type"), F.col("apply_start"), F.col("apply_end"), as_of)
    key = ["product_type", "ext_source", "ext_id"]
    current = product.where("is_current").select("id", *key)
    shared = current.groupBy(*key).count().where("count > 1").select(*key)
    end = F.col("valid_to_ts")
    invalid = (F.col("is_current") == end.isNotNull()) | F.coalesce(end < F.col("valid_from_ts"), F.lit(False))
    banks = t.bank.select("kor_co_nm")
    products = product.select(F.col("id").alias("product_id"))
    faults = [
        _faults(t.policy_link.join(policies, "policy_id", "left_anti"), "link_policy", link_id),
        _faults(t.policy_link.join(small(values), ["facet", "value_id"], "left_anti"), "link_value", link_id),
        _faults(policies.join(eligibility, "policy_id", "left_anti"), "no_eligibility", F.col("policy_id")),
        _faults(eligibility.join(policies, "policy_id", "left_anti"), "no_policy", F.col("policy_id")),
        _faults(core.where(~F.col("status").eqNullSafe(status)), "status", F.col("id")),
        _faults(current.join(shared, key, "left_semi"), "two_current", F.col("id")),
        _faults(product.where(invalid), "validity", F.col("id")),
        _faults(t.product_option.join(products, "product_id", "left_anti"), "no_product", F.col("id")),
        _faults(product.join(small(banks), "kor_co_nm", "left_anti"), "no_bank", F.col("id")),
    ]
    return reduce(DataFrame.unionByName, faults).distinct()
