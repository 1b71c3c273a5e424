"""Policy read jobs over stored core tables.  Each job takes ``(spark, tables_dir)``
with its parameters as keyword defaults and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions import status as st
from feedlake.operators import policy_read as pr
from feedlake.operators.dimensions import facet_names
from feedlake.operators.ordering import page_of, positions
from feedlake.tables import Tables

AS_OF = dt.date(2024, 3, 15)


def _names(t: Tables) -> DataFrame:
    return facet_names(t.district, t.category, t.policy_code)


def policies_for_age_region(spark: SparkSession, tables_dir: str, as_of=AS_OF, age: int = 25,
                            districts: Sequence[int] = (11001, 11002), limit: int = 10) -> DataFrame:
    """The ``limit`` open policies a person of ``age`` in ``districts`` can apply for,
    closing soonest, with their keywords and days left.

    Filters run first (eligibility and region links are semi joins), then a top-k
    (``TakeOrderedAndProject``) picks the page, and only the page's ids are enriched
    with keyword names.
    """
    t = Tables(spark, tables_dir)
    names = _names(t)
    core = pr.with_status(t.policy_core.select("id", "title", "apply_type", "apply_start", "apply_end"), as_of)
    open_ = core.where(F.col("status") == "OPEN")
    ok_age = pr.eligible_ids(open_, t.policy_eligibility, pr.age_predicate(age))
    in_region = pr.facet_ids(t.policy_link, names, "region", districts)
    hits = open_.join(ok_age, "id", "left_semi").join(in_region, "id", "left_semi")
    order = [pr.deadline_key().asc(), F.col("id").asc()]
    page = hits.orderBy(*order).limit(limit)
    # The window spans only the ``limit`` rows of the page.
    page = page.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    kw_links = t.policy_link.where(F.col("facet") == "keyword").join(
        F.broadcast(page.select(F.col("id").alias("policy_id"))), "policy_id", "left_semi")
    kws = pr.facet_rollup(kw_links, names, facets=("keyword",)).withColumnRenamed("policy_id", "id")
    out = page.join(F.broadcast(kws), "id", "left")
    return out.select(
        "rank", "id", "title", "apply_end",
        F.datediff(F.col("apply_end"), st.as_date(as_of)).cast("int").alias("days_left"),
        F.coalesce(F.col("keyword"), F.lit("")).alias("keywords"))


def update_policy_status(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Every core policy's status recomputed from apply type and dates as of a day."""
    core = Tables(spark, tables_dir).policy_core.select("id", "apply_type", "apply_start", "apply_end")
    return pr.with_status(core, as_of).select("id", "status")


def filter_policies_marital(spark: SparkSession, tables_dir: str,
                            values: Sequence[str] = ("제한없음", "기혼", "미혼")) -> DataFrame:
    """(value, id) for each marital choice and each policy open to it."""
    t = Tables(spark, tables_dir)
    core = t.policy_core.select("id")
    parts = [pr.eligible_ids(core, t.policy_eligibility, pr.marital_predicate(v)).select(F.lit(v).alias("value"), "id")
             for v in values]
    return _union(parts)


def filter_policies_age(spark: SparkSession, tables_dir: str, ages: Sequence[int] = (15, 25, 40)) -> DataFrame:
    """(age, id) for each age and each policy whose age range admits it."""
    t = Tables(spark, tables_dir)
    core = t.policy_core.select("id")
    parts = [pr.eligible_ids(core, t.policy_eligibility, pr.age_predicate(a)).select(F.lit(a).cast("int").alias("age"), "id")
             for a in ages]
    return _union(parts)


def filter_policies_income(spark: SparkSession, tables_dir: str, lo: int = 1000, hi: int = 3000) -> DataFrame:
    """Ids of policies whose income condition contains the range [lo, hi]."""
    t = Tables(spark, tables_dir)
    return pr.eligible_ids(t.policy_core.select("id"), t.policy_eligibility, pr.income_predicate(lo, hi))


FACET_FILTERS = {
    "keyword": ("청년", "대출"),
    "category": ("취업", "창업"),
    "specialization": ("여성", "중소기업"),
    "region": (11001, 12003),
}


def filter_policies_facet(spark: SparkSession, tables_dir: str, filters: dict | None = None) -> DataFrame:
    """(facet, id) of policies linked to any of the given values of each facet."""
    t = Tables(spark, tables_dir)
    names = _names(t)
    core = t.policy_core.select("id")
    parts = []
    for facet, values in (filters or FACET_FILTERS).items():
        if facet == "category":
            names_f = names.where(F.col("parent_name").isNotNull() | (F.col("facet") != "category"))
        else:
            names_f = names
        ids = pr.facet_ids(t.policy_link, names_f, facet, values).join(core, "id", "left_semi")
        parts.append(ids.select(F.lit(facet).alias("facet"), "id"))
    return _union(parts)


RESTRICTED_FILTERS = {
    "education": ("대학 재학", "대학 졸업"),
    "major": ("공학계열",),
    "job_status": ("미취업자", "프리랜서"),
}


def filter_policies_restricted_facet(spark: SparkSession, tables_dir: str, filters: dict | None = None) -> DataFrame:
    """(facet, id) of restricted policies linked to any of the given education, major
    or job-status names."""
    t = Tables(spark, tables_dir)
    names = _names(t)
    core = t.policy_core.select("id")
    parts = [pr.restricted_facet_ids(t.policy_link, names, t.policy_eligibility, facet, values)
             .join(core, "id", "left_semi").select(F.lit(facet).alias("facet"), "id")
             for facet, values in (filters or RESTRICTED_FILTERS).items()]
    return _union(parts)


def policy_fuzzy_search(spark: SparkSession, tables_dir: str,
                        words: Sequence[str] = ("청년 주거", "월세", "Zx%"), threshold: float = 0.1) -> DataFrame:
    """(word, id, score, rank) of policies matching each word by trigram similarity or substring."""
    core = Tables(spark, tables_dir).policy_core.select("id", "status", "title", "summary_raw", "description_raw")
    cols = ("title", "summary_raw", "description_raw")
    hits = pr.fuzzy_matches(core, cols, words, threshold).select("word", "id", "status", "score")
    ranked = positions(hits, pr.relevance_order(), groups=("word",), name="rank")
    return ranked.select("word", "id", "score", F.col("rank").cast("int").alias("rank"))


def order_policies_deadline(spark: SparkSession, tables_dir: str,
                            sorts: Sequence[str] = ("deadline", "newest", "oldest"), page_size: int = 10) -> DataFrame:
    """(sort_by, id, position, page) for every policy under each listing order."""
    core = Tables(spark, tables_dir).policy_core.select("id", "status", "apply_type", "apply_end",
                                                        "first_external_created")
    parts = []
    for s in sorts:
        parts.append(_positions_for(core, s, pr.listing_order(s)))
    out = _union(parts)
    return out.select("sort_by", "id", "position", page_of(F.col("position"), page_size).alias("page"))


def _positions_for(core: DataFrame, sort_by: str, order) -> DataFrame:
    df = core.withColumn("sort_by", F.lit(sort_by))
    return positions(df, order, groups=("sort_by",)).select("sort_by", "id", "position")


def policy_search_count(spark: SparkSession, tables_dir: str, age: int = 29, marital: str = "제한없음",
                        income: tuple[int, int] = (0, 2000), keywords: Sequence[str] = ("청년", "월세지원"),
                        districts: Sequence[int] = (11001,)) -> DataFrame:
    """Number of distinct policies matching combined filters ('all'), the age filter alone
    and the region filter alone."""
    t = Tables(spark, tables_dir)
    names = _names(t)
    core = t.policy_core.select("id")
    elig_all = (pr.age_predicate(age) & pr.marital_predicate(marital) & pr.income_predicate(*income))
    all_ = (pr.eligible_ids(core, t.policy_eligibility, elig_all)
            .join(pr.facet_ids(t.policy_link, names, "keyword", keywords), "id", "left_semi")
            .join(pr.facet_ids(t.policy_link, names, "region", districts), "id", "left_semi"))
    age_only = pr.eligible_ids(core, t.policy_eligibility, pr.age_predicate(age))
    region_only = pr.facet_ids(t.policy_link, names, "region", districts).join(core, "id", "left_semi")
    parts = [df.agg(F.count_distinct("id").alias("matches")).select(F.lit(c).alias("combo"), "matches")
             for c, df in (("all", all_), ("age", age_only), ("region", region_only))]
    return _union(parts)


def policy_status_labels(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Status and its display label for every policy as of a day."""
    core = Tables(spark, tables_dir).policy_core.select("id", "apply_type", "apply_start", "apply_end")
    s = pr.with_status(core, as_of)
    return s.select("id", "status",
                    st.status_label(F.col("status"), F.col("apply_type"), F.col("apply_end"), as_of).alias("label"))


def policy_period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List and detail texts of the application period and the business period text."""
    c = Tables(spark, tables_dir).policy_core
    return c.select(
        "id",
        st.apply_period_list(F.col("apply_type"), F.col("apply_start"), F.col("apply_end")).alias("apply_list"),
        st.apply_period_detail(F.col("apply_type"), F.col("apply_start"), F.col("apply_end")).alias("apply_detail"),
        st.business_period(F.col("period_type"), F.col("period_start"), F.col("period_end"),
                           F.col("period_etc")).alias("business"))


def policy_eligibility_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display texts for each eligibility row."""
    t = Tables(spark, tables_dir)
    return pr.eligibility_labels(t.policy_eligibility, t.policy_link, _names(t))


def policy_facet_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy, distinct linked names of each facet joined into one text ('' if none)."""
    t = Tables(spark, tables_dir)
    roll = pr.facet_rollup(t.policy_link, _names(t)).withColumnRenamed("policy_id", "id")
    out = t.policy_core.select("id").join(roll, "id", "left")
    cols = {"regions": "region", "keywords": "keyword", "categories": "category", "education": "education",
            "major": "major", "job_status": "job_status", "specialization": "specialization"}
    return out.select("id", *[F.coalesce(F.col(src), F.lit("")).alias(dst) for dst, src in cols.items()])


def policy_dominant_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy with category links, its most frequent parent category name."""
    t = Tables(spark, tables_dir)
    dom = pr.dominant_category(t.policy_link, _names(t)).withColumnRenamed("policy_id", "id")
    return dom.join(t.policy_core.select("id"), "id", "left_semi").select("id", "category_large")


def policy_category_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct policy category link, the 'parent - child' path."""
    t = Tables(spark, tables_dir)
    return pr.category_paths(t.policy_link, _names(t))


def policy_sorted_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy, sorted keyword names (array) and region full names (text), duplicates kept."""
    t = Tables(spark, tables_dir)
    sn = pr.sorted_names(t.policy_link, _names(t)).withColumnRenamed("policy_id", "id")
    out = t.policy_core.select("id").join(sn, "id", "left")
    return out.select("id", F.coalesce(F.col("keywords"), F.array().cast("array<string>")).alias("keywords"),
                      "regions")


def list_policy_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active rows of each flat policy dimension, numbered by id within the facet."""
    pc = Tables(spark, tables_dir).policy_code.where(F.col("is_active"))
    # The dimension is fixed and small; a window per facet is bounded by its size.
    w = Window.partitionBy("facet").orderBy("id")
    return pc.select("facet", "id", "code", "name", F.row_number().over(w).cast("int").alias("position"))


def list_child_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered active children of every node of the district and category trees."""
    t = Tables(spark, tables_dir)
    d = (t.district.where(F.col("is_active") & (F.col("id") != 2))
         .select(F.lit("district").alias("tree"), "id",
                 F.when(F.col("parent_id") == 2, F.lit(0)).otherwise(F.col("parent_id")).cast("bigint").alias("parent_key"),
                 "name"))
    c = (t.category.where(F.col("is_active"))
         .select(F.lit("category").alias("tree"), "id",
                 F.coalesce(F.col("parent_id"), F.lit(0)).cast("bigint").alias("parent_key"), "name"))
    nodes = d.unionByName(c)
    w = Window.partitionBy("tree", "parent_key")
    return nodes.select("tree", "id", "parent_key", "name",
                        F.row_number().over(w.orderBy("id")).cast("int").alias("no"),
                        F.count(F.lit(1)).over(w).cast("int").alias("siblings"))


def policy_local_times(spark: SparkSession, tables_dir: str, zone: str = "Asia/Seoul") -> DataFrame:
    """The four audit timestamps of each policy as local 'yyyy-MM-dd HH:mm' text."""
    c = Tables(spark, tables_dir).policy_core
    cols = ("created_at", "updated_at", "first_external_created", "last_external_modified")
    return c.select("id", *[F.date_format(F.from_utc_timestamp(F.col(x), zone), "yyyy-MM-dd HH:mm").alias(x)
                            for x in cols])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
