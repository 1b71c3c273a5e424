"""Read-side product operators: rate ranges, channel sets, option summaries, rate
tables, the listing star view, filters, chips and display texts.

Child tables are aggregated to one row per product version *before* joining, so
options x channels never multiply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import text as tx
from feedlake.operators.dimensions import small

# Filter label -> flag column, bonus conditions (all must hold).
CONDITION_FLAGS = {
    "비대면가입": "is_non_face_to_face", "은행앱사용": "is_bank_app", "급여연동": "is_salary_linked",
    "공과금연동": "is_utility_linked", "카드사용": "is_card_usage", "첫거래": "is_first_transaction",
    "입출금통장": "is_checking_account", "연금": "is_pension_linked", "재예치": "is_redeposit",
    "청약보유": "is_subscription_linked", "추천/쿠폰": "is_recommend_coupon", "자동이체": "is_auto_transfer",
}
# Filter label -> flag column, product types (any may hold).
TYPE_FLAGS = {
    "방문없이가입": "is_no_visit", "누구나가입": "is_anyone_join", "청년적금": "is_youth_saving",
    "군인적금": "is_military_saving", "주택청약": "is_housing_saving", "자유적금": "is_flexible_saving",
    "정기적금": "is_fixed_saving", "청년도약계좌": "is_youth_dream",
}
# Product type aliases (trimmed, case-folded).
TYPE_ALIASES = {"1": "DEPOSIT", "예금": "DEPOSIT", "deposit": "DEPOSIT", "deposits": "DEPOSIT",
                "2": "SAVING", "적금": "SAVING", "saving": "SAVING", "savings": "SAVING"}
# 'Anyone can join' keywords found in join_member with spaces removed; the list view adds one more.
ANYONE_KEYWORDS = ("개인", "없음", "모든고객", "누구나가입가능")
ANYONE_KEYWORDS_LIST_ONLY = ("내·외국인대상",)
BRANCH = "영업점"
NO_VISIT_CHIP = "방문없이 가입"
ANYONE_CHIP = "누구나 가입"
BANK_GROUPS = {1: ("0200000",), 2: ("0303000",), 0: ("0200000", "0303000")}


def usable(rate: Column) -> Column:
    """A rate counts unless it is NULL or 0."""
    return F.when(rate != 0, rate)


def rate_range(options: DataFrame, key: str = "product_id") -> DataFrame:
    """Per product, min and max over both rates of its options, ignoring NULL and 0."""
    lo = F.least(usable(F.col("intr_rate")), usable(F.col("intr_rate2")))
    hi = F.greatest(usable(F.col("intr_rate")), usable(F.col("intr_rate2")))
    return options.groupBy(key).agg(F.min(lo).cast("double").alias("min_rate"),
                                    F.max(hi).cast("double").alias("max_rate"))


def channel_tokens(join_way: Column) -> Column:
    """Comma-split, stripped, non-blank sign-up channel tokens in order (duplicates kept)."""
    return tx.comma_tokens(join_way, strip=True)


def channel_rows(products: DataFrame, stamp: Column | None = None) -> DataFrame:
    """One row per channel token of each product version: (product_id, position, join_way,
    created_at, updated_at); ``stamp`` defaults to the version's own creation time."""
    when = stamp if stamp is not None else F.col("created_at")
    return products.select(F.col("id").alias("product_id"), when.alias("_stamp"),
                           F.posexplode(channel_tokens(F.col("join_way"))).alias("position", "join_way")).select(
        "product_id", F.col("position").cast("int").alias("position"), "join_way",
        F.col("_stamp").alias("created_at"), F.col("_stamp").alias("updated_at"))


def replace_join_ways(join_ways: DataFrame, new_versions: DataFrame, run_ts) -> DataFrame:
    """The channel table with the rows of ``new_versions`` replaced by their tokens."""
    fresh = channel_rows(new_versions, F.lit(run_ts).cast("timestamp"))
    kept = join_ways.join(new_versions.select(F.col("id").alias("product_id")), "product_id", "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def channel_set(products: DataFrame) -> DataFrame:
    """Per product version, its distinct channels sorted by code point."""
    return products.select(F.col("id").alias("product_id"),
                           F.array_sort(F.array_distinct(channel_tokens(F.col("join_way")))).alias("channels"))


def option_summary(options: DataFrame) -> DataFrame:
    """Per product: term range text and the greatest rate-type and reserve-type names."""
    term = F.when(F.col("save_trm") != 0, F.col("save_trm"))
    agg = options.groupBy("product_id").agg(F.min(term).alias("_lo"), F.max(term).alias("_hi"),
                                            F.max("intr_rate_type_nm").alias("rate_type_name"),
                                            F.max("rsrv_type_nm").alias("rsrv_type_name"))
    period = (F.when(F.col("_lo").isNull(), F.lit("정보 없음"))
               .when(F.col("_lo") == F.col("_hi"), F.concat(F.col("_lo").cast("string"), F.lit("개월")))
               .otherwise(F.concat(F.col("_lo").cast("string"), F.lit(" ~ "), F.col("_hi").cast("string"), F.lit("개월"))))
    return agg.select("product_id", period.alias("period"), "rate_type_name", "rsrv_type_name")


def rate_text(rate: Column) -> Column:
    """Decimal text without trailing zeros but with one decimal at least; NULL -> '-'."""
    s = F.regexp_replace(rate.cast("decimal(38,10)").cast("string"), r"0+$", "")
    s = F.when(s.endswith("."), F.concat(s, F.lit("0"))).when(~s.contains("."), F.concat(s, F.lit(".0"))).otherwise(s)
    return F.coalesce(s, F.lit("-"))


def rate_table(options: DataFrame) -> DataFrame:
    """One row per option: 1-based position by term (NULL last) then option id, term
    label and rate texts."""
    w = Window.partitionBy("product_id").orderBy(F.col("save_trm").asc_nulls_last(), F.col("id").asc())
    period = F.when(F.col("save_trm").isNull() | (F.col("save_trm") == 0), F.lit("정보없음")) \
              .otherwise(F.concat(F.col("save_trm").cast("string"), F.lit("개월")))
    return options.select("product_id", F.row_number().over(w).cast("int").alias("position"),
                          period.alias("period"), rate_text(F.col("intr_rate")).alias("base_rate"),
                          rate_text(F.col("intr_rate2")).alias("bonus_rate"))


def bank_of(products: DataFrame, bank: DataFrame) -> DataFrame:
    """Per product version, the bank whose kor_co_nm equals the product's (highest id)."""
    banks = bank.groupBy("kor_co_nm").agg(F.max_by(F.struct("id", "nickname", "image_url"), F.col("id")).alias("_b"))
    banks = banks.select("kor_co_nm", F.col("_b.id").alias("bank_id"), F.col("_b.nickname").alias("bank_nickname"),
                         F.col("_b.image_url").alias("bank_image_url"), F.col("kor_co_nm").alias("bank_kor_co_nm"))
    return products.join(small(banks), "kor_co_nm", "left")


def star_view(products: DataFrame, options: DataFrame, flags: DataFrame, bank: DataFrame) -> DataFrame:
    """One row per product version with bank, option and channel counts, rate range and
    whether it has a flag row; children are aggregated before the joins."""
    opt = options.groupBy("product_id").agg(F.count(F.lit(1)).alias("options")) \
                 .join(rate_range(options), "product_id", "full_outer")
    has_flag = flags.select("product_id").distinct().withColumn("has_flags", F.lit(True))
    base = bank_of(products.select("id", "kor_co_nm", "join_way"), bank)
    out = (base.join(opt.withColumnRenamed("product_id", "id"), "id", "left")
               .join(has_flag.withColumnRenamed("product_id", "id"), "id", "left"))
    return out.select(F.col("id").alias("product_id"), "bank_id", "bank_nickname",
                      F.coalesce(F.col("options"), F.lit(0)).cast("bigint").alias("options"),
                      F.size(F.array_distinct(channel_tokens(F.col("join_way")))).cast("bigint").alias("channels"),
                      "min_rate", "max_rate", F.coalesce(F.col("has_flags"), F.lit(False)).alias("has_flags"))


def bank_tokens(text: str) -> tuple[list[int], list[str]]:
    """Split a comma list of bank ids and nicknames: trimmed, blanks dropped."""
    toks = [t.strip() for t in (text or "").split(",")]
    toks = [t for t in toks if t]
    ids = [int(t) for t in toks if t.isdigit()]
    names = [t for t in toks if not t.isdigit()]
    return ids, names


def filter_banks(products: DataFrame, bank: DataFrame, text: str) -> DataFrame:
    """Product versions of the banks named by id or nickname in a comma list."""
    ids, names = bank_tokens(text)
    cond = F.lit(False)
    if ids:
        cond = cond | F.col("id").isin(*ids)
    if names:
        cond = cond | F.col("nickname").isin(*names)
    picked = bank.where(cond).select("kor_co_nm").distinct()
    return products.join(small(picked), "kor_co_nm", "left_semi")


def product_type_of(value: str) -> str | None:
    """Canonical product type of an alias; None means no filter."""
    return TYPE_ALIASES.get((value or "").strip().casefold())


def filter_product_type(products: DataFrame, value: str) -> DataFrame:
    t = product_type_of(value)
    return products if t is None else products.where(F.col("product_type") == t)


def filter_min_term(options: DataFrame, months: int) -> DataFrame:
    """Options with a term of at least ``months`` (NULL fails)."""
    return options.where(F.col("save_trm") >= F.lit(months))


def flag_predicate(conditions: Sequence[str] = (), types: Sequence[str] = ()) -> Column | None:
    """All named bonus conditions and any named product type; unknown labels are ignored."""
    cond_cols = [CONDITION_FLAGS[c] for c in conditions if c in CONDITION_FLAGS]
    type_cols = [TYPE_FLAGS[t] for t in types if t in TYPE_FLAGS]
    pred = None
    if cond_cols:
        pred = F.lit(True)
        for c in cond_cols:
            pred = pred & F.coalesce(F.col(c), F.lit(False))
    if type_cols:
        anyp = F.lit(False)
        for c in type_cols:
            anyp = anyp | F.coalesce(F.col(c), F.lit(False))
        pred = anyp if pred is None else pred & anyp
    return pred


def filter_flags(products: DataFrame, flags: DataFrame, conditions: Sequence[str] = (),
                 types: Sequence[str] = ()) -> DataFrame:
    """Products whose flag row satisfies the chosen labels; no flag row fails an active filter."""
    pred = flag_predicate(conditions, types)
    if pred is None:
        return products
    ok = flags.where(pred).select(F.col("product_id").alias("id"))
    return products.join(ok, "id", "left_semi")


def chips(view: str = "list") -> Column:
    """Display chips: no-visit when no channel mentions a branch, then anyone-can-join."""
    ways = channel_tokens(F.col("join_way"))
    no_visit = ~F.exists(ways, lambda w: w.contains(BRANCH))
    member = F.regexp_replace(F.coalesce(F.col("join_member"), F.lit("")), " ", "")
    words = ANYONE_KEYWORDS
    if view == "list":
        member = F.regexp_replace(member, "[\r\n]", "")
        words = words + ANYONE_KEYWORDS_LIST_ONLY
    anyone = F.lit(False)
    for w in words:
        anyone = anyone | member.contains(w)
    return F.array_compact(F.array(F.when(no_visit, F.lit(NO_VISIT_CHIP)), F.when(anyone, F.lit(ANYONE_CHIP))))


def display_text(products: DataFrame, bank: DataFrame) -> DataFrame:
    """Display texts with placeholders and bank fallbacks."""
    def blank(c: Column, placeholder: str) -> Column:
        return F.coalesce(F.nullif(c, F.lit("")), F.lit(placeholder))

    b = bank_of(products, bank)
    return b.select(
        "id",
        blank(F.replace(F.col("join_way"), F.lit(","), F.lit(", ")), "정보 없음").alias("subscription_method"),
        blank(F.replace(F.col("spcl_cnd"), F.lit("\n"), F.lit("<br>")), "없음").alias("special_conditions"),
        blank(F.replace(F.col("etc_note"), F.lit("\n"), F.lit("<br>")), "정보 없음").alias("product_guide"),
        blank(F.col("join_member"), "정보 없음").alias("target"),
        F.coalesce(F.col("bank_kor_co_nm"), F.col("kor_co_nm")).alias("bank_name"),
        F.coalesce(F.col("bank_id"), F.lit(0).cast("bigint")).alias("bank_id"),
        F.coalesce(F.col("bank_image_url"), F.lit("")).alias("image_url"))


def fingerprint_text(options: DataFrame) -> DataFrame:
    """Per product, (options_count, options_set_hash) over the given options in canonical order."""
    def rate(c: str) -> Column:
        s = F.col(c).cast("decimal(38,5)").cast("string")
        return F.coalesce(F.regexp_replace(s, r"^(-?)0\.", "$1."), F.lit(""))

    piece = F.concat_ws("|", F.coalesce(F.col("save_trm"), F.lit(-1)).cast("string"),
                        F.coalesce(F.col("intr_rate_type"), F.lit("")), F.coalesce(F.col("rsrv_type"), F.lit("")),
                        rate("intr_rate"), rate("intr_rate2"))
    key = F.struct(*[x for c in ("save_trm", "intr_rate_type", "rsrv_type", "intr_rate", "intr_rate2")
                     for x in (F.col(c).isNull(), F.col(c))], piece.alias("piece"))
    agg = options.groupBy("product_id").agg(F.sort_array(F.collect_list(key)).alias("_k"))
    text = F.array_join(F.transform(F.col("_k"), lambda k: k["piece"]), ";")
    return agg.select("product_id", F.size("_k").cast("bigint").alias("options_count"),
                      F.sha2(text, 256).alias("options_set_hash"), text.alias("options_set_text"))
