"""Changes of an option's interest rates from one disclosure to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import json as js
from feedlake.functions import text as tx
from feedlake.tables import spread

OPTION = ("product_type", "fin_co_no", "fin_prdt_cd", "save_trm", "intr_rate_type", "rsrv_type")


def _text(item: Column, key: str) -> Column:
    return F.try_variant_get(item, f"$.{key}", "string")


def _rate(record: Column, key: str) -> Column:
    """A rate as decimal(14,5); zero stands for a rate that was not given."""
    rate = F.try_variant_get(F.try_element_at(record, F.lit(key)), "$", "decimal(14,5)")
    return F.when(rate != 0, rate)


def option_disclosures(pages: DataFrame) -> DataFrame:
    """Every option record of every product page, repeats included, with its typed option key,
    rates and disclosure month.  A record without a month takes that of the first base record on
    its page with the same company and product code."""
    page = spread(pages).select("product_type", "ingested_at", F.col("now_page_no").alias("page_no"),
                                js.parse_object(F.col("payload")).alias("_v"))
    bases = F.transform(F.try_variant_get("_v", "$.result.baseList", "array<variant>"), lambda b: F.struct(
        _text(b, "fin_co_no").alias("company"), _text(b, "fin_prdt_cd").alias("code"),
        _text(b, "dcls_month").alias("month")))
    page = page.select("product_type", "ingested_at", "page_no", bases.alias("_bases"),
                       F.try_variant_get("_v", "$.result.optionList", "array<variant>").alias("_options"))

    def month(option: Column) -> Column:
        same = F.filter("_bases", lambda b: b["company"].eqNullSafe(_text(option, "fin_co_no"))
                        & (b["code"] == _text(option, "fin_prdt_cd")))
        return F.coalesce(_text(option, "dcls_month"), F.get(same, F.lit(0))["month"])

    options = F.transform("_options", lambda o: F.struct(o.alias("item"), month(o).alias("month")))
    # An outer explode with a filter on the generated position, so that no inferred filter
    # repeats the JSON parse.
    items = (page.select("product_type", "ingested_at", "page_no", F.posexplode_outer(options).alias("position", "_o"))
                 .where(F.col("position").isNotNull())
                 .select("product_type", "ingested_at", "page_no", "position", F.col("_o.month").alias("dcls_month"),
                         js.as_object(F.col("_o.item")).alias("_r")))
    rec = F.col("_r")
    return items.select(
        "product_type", js.field_text(rec, "fin_co_no").alias("fin_co_no"),
        js.field_text(rec, "fin_prdt_cd").alias("fin_prdt_cd"),
        tx.lenient_long(js.field_text(rec, "save_trm")).try_cast("int").alias("save_trm"),
        js.field_text(rec, "intr_rate_type").alias("intr_rate_type"), js.field_text(rec, "rsrv_type").alias("rsrv_type"),
        "dcls_month", "ingested_at", "page_no", "position",
        _rate(rec, "intr_rate").alias("rate"), _rate(rec, "intr_rate2").alias("bonus_rate"),
    ).where(F.col("fin_prdt_cd") != "")


def rate_changes(disclosures: DataFrame) -> DataFrame:
    """One row per record whose base or bonus rate differs from the option's record before it, in
    order of disclosure month, arrival and place on the page.  A late disclosure of an older month
    comes before newer months; an option's first record gives no row.

    Records are compared within one month and day of arrival first.  Only the changes found there
    and the first and last record of each such group meet in the option's own window, so an
    option with very many records is not sorted in one task.
    """
    order = ["dcls_month", "ingested_at", "page_no", "position", "rate", "bonus_rate"]
    group = [*OPTION, "dcls_month", F.to_date("ingested_at")]
    near = Window.partitionBy(*group).orderBy(*order)
    rates = F.struct("rate", "bonus_rate")
    seen = disclosures.select("*", rates.alias("_new"), F.lag(rates).over(near).alias("_old"),
                              F.row_number().over(near).alias("_n"), F.lead(F.lit(1)).over(near).isNull().alias("_last"))
    differs = ~F.col("_old").eqNullSafe(F.col("_new"))
    edges = seen.where((F.col("_n") == 1) | F.col("_last") | differs)
    across = Window.partitionBy(*OPTION).orderBy(*order, "_n")
    joined = edges.withColumn("_before", F.lag("_new").over(across)) \
                  .withColumn("_old", F.when(F.col("_n") == 1, F.col("_before")).otherwise(F.col("_old")))
    return joined.where(F.col("_old").isNotNull() & differs).select(
        *OPTION, "dcls_month", "ingested_at", F.col("_old.rate").alias("old_rate"), F.col("rate").alias("new_rate"),
        F.col("_old.bonus_rate").alias("old_bonus_rate"), F.col("bonus_rate").alias("new_bonus_rate"))
