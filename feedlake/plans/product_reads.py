"""Product read jobs over stored core tables.  Each takes ``(spark, tables_dir)`` with
its parameters as keyword defaults and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import policy_read as pr
from feedlake.operators import product_read as pd_
from feedlake.operators.ordering import page_of, positions
from feedlake.tables import Tables


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_rate_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product version, lowest and highest usable rate over all its options."""
    t = Tables(spark, tables_dir)
    rr = pd_.rate_range(t.product_option)
    return t.product.select(F.col("id").alias("product_id")).join(rr, "product_id", "left")


def product_channel_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product version, its distinct sign-up channels."""
    return pd_.channel_set(Tables(spark, tables_dir).product)


def product_option_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product version, term range text and greatest rate-type and reserve-type names."""
    t = Tables(spark, tables_dir)
    s = pd_.option_summary(t.product_option)
    out = t.product.select(F.col("id").alias("product_id")).join(s, "product_id", "left")
    return out.select("product_id", F.coalesce(F.col("period"), F.lit("정보 없음")).alias("period"),
                      "rate_type_name", "rsrv_type_name")


def product_rate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate table rows of every product version's options."""
    t = Tables(spark, tables_dir)
    opts = t.product_option.join(t.product.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    return pd_.rate_table(opts)


def product_star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One listing row per product version with bank, counts, rate range and flag presence."""
    t = Tables(spark, tables_dir)
    return pd_.star_view(t.product, t.product_option, t.product_flag, t.bank)


def option_set_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current product version, count and SHA-256 of its current options in canonical order."""
    t = Tables(spark, tables_dir)
    fp = pd_.fingerprint_text(t.product_option.where(F.col("is_current")))
    cur = t.product.where(F.col("is_current")).select(F.col("id").alias("product_id"))
    out = cur.join(fp, "product_id", "left")
    return out.select("product_id", F.coalesce(F.col("options_count"), F.lit(0)).cast("bigint").alias("options_count"),
                      "options_set_hash")


def replace_join_ways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up channel rows of every product version, split from its comma list."""
    p = Tables(spark, tables_dir).product
    return pd_.channel_rows(p).select("product_id", "position", "join_way")


def filter_products_bank(spark: SparkSession, tables_dir: str, lists: Sequence[str] | None = None) -> DataFrame:
    """(list, id) of product versions of banks named in each comma list.

    By default the lists are '1,2' and the nicknames of banks 1 and 21 joined by ','.
    """
    t = Tables(spark, tables_dir)
    if lists is None:
        nick = {r["id"]: r["nickname"] for r in t.bank.where(F.col("id").isin(1, 21)).select("id", "nickname").collect()}
        lists = ["1,2", ",".join(nick[i] for i in (1, 21) if i in nick)]
    products = t.product.select("id", "kor_co_nm")
    return _union([pd_.filter_banks(products, t.bank, s).select(F.lit(s).alias("list"), "id") for s in lists])


def filter_product_type(spark: SparkSession, tables_dir: str,
                        values: Sequence[str] = ("1", " 예금 ", "Deposits", "2", "적금", "saving", "all", "x")) -> DataFrame:
    """(value, id) of product versions passing each product type alias."""
    p = Tables(spark, tables_dir).product.select("id", "product_type")
    return _union([pd_.filter_product_type(p, v).select(F.lit(v).alias("value"), "id") for v in values])


def filter_products_min_term(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Product versions with an option of at least ``months``, rate range over those options."""
    t = Tables(spark, tables_dir)
    kept = pd_.filter_min_term(t.product_option, months)
    rr = pd_.rate_range(kept).withColumnRenamed("product_id", "id")
    return t.product.select("id").join(rr, "id", "inner")


FLAG_CASES = {
    "conditions": (("급여연동", "카드사용"), ()),
    "types": ((), ("자유적금", "청년적금")),
    "both": (("급여연동", "카드사용"), ("자유적금", "청년적금")),
    "unknown": (("추천,쿠폰",), ()),
}


def filter_products_flags(spark: SparkSession, tables_dir: str, cases: dict | None = None) -> DataFrame:
    """(case, id) of product versions having all chosen conditions and any chosen type."""
    t = Tables(spark, tables_dir)
    p = t.product.select("id")
    return _union([pd_.filter_flags(p, t.product_flag, c, ty).select(F.lit(name).alias("case"), "id")
                   for name, (c, ty) in (cases or FLAG_CASES).items()])


def product_fuzzy_search(spark: SparkSession, tables_dir: str, words: Sequence[str] = ("적금", "청년 정기", "ab_"),
                         threshold: float = 0.3) -> DataFrame:
    """(word, id, score) of product versions matching each word by similarity or substring."""
    p = Tables(spark, tables_dir).product.select("id", "fin_prdt_nm", "join_member", "etc_note")
    cols = ("fin_prdt_nm", "join_member", "etc_note")
    return pr.fuzzy_matches(p, cols, words, threshold).select("word", "id", "score")


def rank_products_by_rate(spark: SparkSession, tables_dir: str, page_size: int = 10) -> DataFrame:
    """(sort, id, position, page) of every product version by best rate or base minimum."""
    t = Tables(spark, tables_dir)
    rr = t.product.select("id").join(pd_.rate_range(t.product_option).withColumnRenamed("product_id", "id"), "id", "left")
    parts = []
    for name, col in (("include_bonus", "max_rate"), ("base", "min_rate")):
        df = rr.select(F.lit(name).alias("sort"), "id", F.col(col).alias("_r"))
        parts.append(positions(df, [F.col("_r").desc_nulls_last(), F.col("id").asc()], groups=("sort",)))
    out = _union(parts)
    return out.select("sort", "id", "position", page_of(F.col("position"), page_size).alias("page"))


def product_chips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(view, id, chips) for the list and detail views of every product version."""
    p = Tables(spark, tables_dir).product.select("id", "join_way", "join_member")
    return _union([p.select(F.lit(v).alias("view"), "id", pd_.chips(v).alias("chips")) for v in ("list", "detail")])


def product_display_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display texts and bank fallbacks of every product version."""
    t = Tables(spark, tables_dir)
    return pd_.display_text(t.product, t.bank)


def list_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(grp, id, nickname, image_url, position) of banks by group for the filter menu."""
    from pyspark.sql import Window
    b = Tables(spark, tables_dir).bank
    parts = [b.where(F.col("top_fin_grp_no").isin(*codes)).select(F.lit(g).cast("int").alias("grp"), "id", "nickname",
                                                                   "image_url")
             for g, codes in pd_.BANK_GROUPS.items()]
    # The bank dimension is fixed and small; the window per group is bounded by it.
    w = Window.partitionBy("grp").orderBy("id")
    return _union(parts).withColumn("position", F.row_number().over(w).cast("int"))


def product_search_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product versions matching each combined filter case."""
    t = Tables(spark, tables_dir)
    p = t.product.select("id", "product_type", "is_current")
    saving_12 = pd_.filter_product_type(p, "2").join(
        pd_.filter_min_term(t.product_option, 12).select(F.col("product_id").alias("id")), "id", "left_semi")
    salary = pd_.filter_flags(p, t.product_flag, ("급여연동",))
    current_deposit = pd_.filter_product_type(p.where(F.col("is_current")), "1")
    parts = [df.agg(F.count_distinct("id").alias("matches")).select(F.lit(c).alias("case"), "matches")
             for c, df in (("saving_12", saving_12), ("salary", salary), ("current_deposit", current_deposit))]
    return _union(parts)
