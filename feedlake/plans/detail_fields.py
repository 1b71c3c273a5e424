"""The computed fields of the detail documents as flat rows, one per policy or product version,
for exports and spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import status as st
from feedlake.operators import policy_read as pr
from feedlake.operators import product_read as pd_
from feedlake.operators.dimensions import facet_names
from feedlake.plans.policy_reads import policy_local_times
from feedlake.tables import Tables


def _age_range(low: Column, high: Column) -> Column:
    """Text of an age range; a bound of 0 is shown like any other."""
    low_text, high_text = F.concat(low.cast("string"), F.lit("세")), F.concat(high.cast("string"), F.lit("세"))
    return (F.when(low.isNotNull() & high.isNotNull(), F.concat(low_text, F.lit(" ~ "), high_text))
             .when(low.isNotNull(), F.concat(low_text, F.lit(" 이상")))
             .when(high.isNotNull(), F.concat(high_text, F.lit(" 이하")))
             .otherwise(F.lit("제한없음")))


def policy_details_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per policy.  A policy without eligibility row shows its linked facet names."""
    t = Tables(spark, tables_dir)
    names = facet_names(t.district, t.category, t.policy_code)
    core = t.policy_core.select("id", "status", "apply_type", "apply_start", "apply_end", "period_type",
                                "period_start", "period_end", "period_etc")
    lists = pr.detail_lists(t.policy_link, names)
    eligibility = core.select(F.col("id").alias("policy_id")).join(t.policy_eligibility, "policy_id", "left") \
                      .withColumns({f"restrict_{f}": F.coalesce(f"restrict_{f}", F.lit(True))
                                    for f in pr.ELIGIBILITY_FACETS})
    labels = pr.eligibility_labels(eligibility, t.policy_link, names, lists=lists).drop("age") \
               .withColumnsRenamed({"policy_id": "id", "additional": "eligibility_additional",
                                    "restrictive": "eligibility_restrictive"})
    ages = t.policy_eligibility.select(F.col("policy_id").alias("id"), "age_min", "age_max")
    linked = pr.with_category_path(lists, "first_category_id", names).select(
        F.col("policy_id").alias("id"), "category_full", "keywords", "regions")
    d = (core.join(linked, "id", "left").join(labels, "id", "left").join(ages, "id", "left")
             .join(policy_local_times(spark, tables_dir), "id", "left"))
    return d.select(
        "id", "status", "category_full", F.coalesce("keywords", F.array().cast("array<string>")).alias("keyword"), "regions",
        st.apply_period_detail(F.col("apply_type"), F.col("apply_start"), F.col("apply_end")).alias("period_apply"),
        st.business_period(F.col("period_type"), F.col("period_start"), F.col("period_end"),
                           F.col("period_etc")).alias("period_biz"),
        _age_range(F.col("age_min"), F.col("age_max")).alias("age"), "income", *pr.ELIGIBILITY_FACETS,
        "eligibility_additional", "eligibility_restrictive",
        "created_at", "updated_at", "first_external_created", "last_external_modified")


def product_details_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product version, closed ones included, with its rate table as an array."""
    t = Tables(spark, tables_dir)
    options = t.product_option
    rates = pd_.rate_range(options).withColumnRenamed("product_id", "id")
    summary = pd_.option_summary(options).select(F.col("product_id").alias("id"), "period")
    row = F.struct("period", "base_rate", "bonus_rate")
    table = pd_.rate_table(options).groupBy(F.col("product_id").alias("id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", row.alias("row")))), lambda r: r["row"])
         .alias("interest_rates"))
    products = pd_.bank_of(t.product, t.bank)
    header = products.select("id", "fin_prdt_nm", pd_.chips("detail").alias("product_type_chip"),
                             F.coalesce(F.nullif("bank_nickname", F.lit("")), F.col("kor_co_nm")).alias("nickname"))
    text = pd_.display_text(t.product, t.bank).drop("bank_name")
    d = (header.join(text, "id").join(rates, "id", "left").join(summary, "id", "left").join(table, "id", "left"))

    def shown(rate: str) -> Column:
        return F.when(F.col(rate).isNull(), F.lit("0")).otherwise(pd_.rate_text(F.col(rate)))

    return d.select(
        F.col("id").alias("finproduct_id"), F.col("fin_prdt_nm").alias("product_name"), F.col("nickname").alias("bank_name"),
        "bank_id", "image_url", "product_type_chip", shown("max_rate").alias("max_interest_rate"),
        shown("min_rate").alias("min_interest_rate"), F.coalesce("period", F.lit("정보 없음")).alias("period"),
        "subscription_method", "target", "special_conditions", "product_guide",
        F.coalesce("interest_rates", F.array().cast("array<struct<period:string,base_rate:string,bonus_rate:string>>"))
         .alias("interest_rates"))
