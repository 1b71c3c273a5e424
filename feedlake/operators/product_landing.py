"""Product and rate-option landing, latest versions, option matching and history merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json as js
from feedlake.functions import text as tx
from feedlake.operators import merge as mg
from feedlake.operators.landing import land, latest_per_key
from feedlake.sources import feed_pages

LANDING_KEY = ("product_type", "ext_source", "fin_prdt_cd", "content_hash")
BASE_COLUMNS = ("product_type", "ext_source", "fin_prdt_cd", "content_hash", "payload", "run_ts", "dcls_month")
OPTION_COLUMNS = BASE_COLUMNS + ("save_trm", "intr_rate_type", "rsrv_type", "intr_rate", "intr_rate2")
# Product columns copied from the base record payload.
PRODUCT_FIELDS = ("kor_co_nm", "fin_prdt_nm", "join_way", "join_member", "spcl_cnd", "mtrt_int", "etc_note")
OPTION_FIELDS = ("intr_rate_type", "intr_rate_type_nm", "rsrv_type", "rsrv_type_nm")
BUSINESS_KEY = ("product_type", "ext_source", "ext_id")
OPTION_KEY = ("product_id", "opt_term", "opt_rate_type", "opt_rsrv_type")


def _records(pages: DataFrame, list_name: str) -> DataFrame:
    items = feed_pages.product_page_items(pages, list_name)
    rec = F.col("record")
    # Product hashes cover the whole record, so the hash is taken of the stored text itself.
    texts = items.select("product_type", "ext_source", "fin_prdt_cd", js.canonical_json(rec).alias("payload"),
                         F.col("ingested_at").alias("run_ts"), js.field_text(rec, "dcls_month").alias("dcls_month"),
                         "page_no", "position", "record")
    return texts.select("product_type", "ext_source", "fin_prdt_cd", F.sha2(F.col("payload"), 256).alias("content_hash"),
                        "payload", "run_ts", "dcls_month", "page_no", "position", "record")


def _arrival():
    return [F.col("run_ts"), F.col("page_no"), F.col("position")]


def base_landing(pages: DataFrame, landing: DataFrame | None = None) -> DataFrame:
    """New base landing rows: first arrival of each (feed, code, content hash) not yet landed."""
    recs = _records(pages, "baseList").drop("record")
    return land(landing, recs, LANDING_KEY, _arrival()).select(*BASE_COLUMNS)


def _decimal(rec, key):
    v = F.try_element_at(rec, F.lit(key))
    return F.try_variant_get(v, "$", "decimal(14,5)")


def option_landing(pages: DataFrame, landing: DataFrame | None = None) -> DataFrame:
    """New option landing rows with the typed option key and rates."""
    recs = _records(pages, "optionList")
    rec = F.col("record")
    recs = recs.select(*[c for c in recs.columns if c != "record"],
                       tx.lenient_long(js.field_text(rec, "save_trm")).try_cast("int").alias("save_trm"),
                       js.field_text(rec, "intr_rate_type").alias("intr_rate_type"),
                       js.field_text(rec, "rsrv_type").alias("rsrv_type"),
                       _decimal(rec, "intr_rate").alias("intr_rate"), _decimal(rec, "intr_rate2").alias("intr_rate2"))
    return land(landing, recs, LANDING_KEY, _arrival()).select(*OPTION_COLUMNS)


def disclosure_month(col) -> F.Column:
    """Year-month ordering key; NULL or unparsable counts as 190001."""
    return F.coalesce(F.try_to_date(col, "yyyyMM"), F.lit("1900-01-01").cast("date"))


def latest_versions(base: DataFrame) -> DataFrame:
    """Per business key, the landed record with the latest month, then arrival, then hash."""
    keyed = base.withColumn("_month", disclosure_month(F.col("dcls_month")))
    out = latest_per_key(keyed, ["product_type", "ext_source", "fin_prdt_cd"],
                         [F.col("_month"), F.col("run_ts"), F.col("content_hash")])
    return out.drop("_month")


def product_rows(latest: DataFrame) -> DataFrame:
    """Latest base records as product rows (business key, hash, month and payload fields)."""
    rec = js.as_object(F.try_parse_json(F.col("payload")))
    return latest.select("product_type", "ext_source", F.col("fin_prdt_cd").alias("ext_id"), "payload",
                         "content_hash", "dcls_month", *[js.field_text(rec, k).alias(k) for k in PRODUCT_FIELDS])


def scd2_products(history: DataFrame, latest: DataFrame, run_ts) -> DataFrame:
    """Next product history; new versions have no id yet (``merge.number_inserted``)."""
    rows = product_rows(latest)
    carry = ("payload", "dcls_month") + PRODUCT_FIELDS
    return mg.scd2(history, rows, list(BUSINESS_KEY), "content_hash", run_ts, carry=carry)


def match_options(option_landing_: DataFrame, products: DataFrame) -> DataFrame:
    """Options joined to current products of the same feed and code, where the option's
    month is NULL or equals the product's, with effective month and null-safe key."""
    cur = products.where(F.col("is_current")).select(
        F.col("id").alias("product_id"), "product_type", "ext_source", F.col("ext_id").alias("fin_prdt_cd"),
        F.col("dcls_month").alias("_p_month"))
    j = option_landing_.join(cur, ["product_type", "ext_source", "fin_prdt_cd"], "inner") \
                       .where(F.col("dcls_month").isNull() | (F.col("dcls_month") == F.col("_p_month")))
    return j.select("*", F.coalesce(F.col("dcls_month"), F.col("_p_month")).alias("eff_month"),
                    F.coalesce(F.col("save_trm"), F.lit(-1)).alias("opt_term"),
                    F.coalesce(F.col("intr_rate_type"), F.lit("")).alias("opt_rate_type"),
                    F.coalesce(F.col("rsrv_type"), F.lit("")).alias("opt_rsrv_type")).drop("_p_month")


def latest_options(matched: DataFrame) -> DataFrame:
    """Per (product version, null-safe option key): greatest month, arrival, then hash."""
    return latest_per_key(matched, list(OPTION_KEY), [F.col("eff_month"), F.col("run_ts"), F.col("content_hash")])


def scd2_options(history: DataFrame, latest: DataFrame, run_ts) -> DataFrame:
    """Next option history keyed by (product_id, term or -1, rate type or '', reserve type or '')."""
    hist = history.withColumn("opt_term", F.coalesce(F.col("save_trm"), F.lit(-1))) \
                  .withColumn("opt_rate_type", F.coalesce(F.col("intr_rate_type"), F.lit(""))) \
                  .withColumn("opt_rsrv_type", F.coalesce(F.col("rsrv_type"), F.lit("")))
    rec = js.as_object(F.try_parse_json(F.col("payload")))
    rows = latest.select(*OPTION_KEY, "payload", "content_hash", "save_trm", "intr_rate", "intr_rate2",
                         *[js.field_text(rec, k).alias(k) for k in OPTION_FIELDS if k not in ("intr_rate_type", "rsrv_type")],
                         "intr_rate_type", "rsrv_type")
    carry = ("product_id", "payload", "save_trm", "intr_rate", "intr_rate2") + OPTION_FIELDS
    out = mg.scd2(hist, rows, list(OPTION_KEY), "content_hash", run_ts, carry=carry)
    return out.drop("opt_term", "opt_rate_type", "opt_rsrv_type")
