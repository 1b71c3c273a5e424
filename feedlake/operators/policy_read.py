"""Read-side policy operators: eligibility filters, facet filters, fuzzy text match,
roll-ups of linked names and listing order.  Each takes and returns DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import status as st
from feedlake.functions import text as tx
from feedlake.operators.dimensions import ALL_FACETS, named_links, small

MARITAL_CHOICES = {
    # display choice -> stored marital_status values it admits (None = NULL)
    "제한없음": ("ANY", "UNKNOWN", None),
    "기혼": ("MARRIED",),
    "미혼": ("SINGLE",),
}


def with_status(policies: DataFrame, as_of) -> DataFrame:
    """Recompute ``status`` from apply type and dates as of a day."""
    return policies.withColumn(
        "status", st.policy_status(F.col("apply_type"), F.col("apply_start"), F.col("apply_end"), as_of))


def _in_values(col: Column, values: Sequence) -> Column:
    present = [v for v in values if v is not None]
    cond = col.isin(*present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | col.isNull()
    return cond


def marital_predicate(value: str) -> Column:
    """Eligibility predicate for a marital choice; an unknown choice admits nothing."""
    allowed = MARITAL_CHOICES.get(value)
    if allowed is None:
        return F.lit(False)
    return _in_values(F.col("marital_status"), allowed)


def age_predicate(age: int | Column) -> Column:
    """age_min <= age <= age_max with a NULL bound open."""
    return ((F.col("age_min").isNull() | (F.col("age_min") <= F.lit(age)))
            & (F.col("age_max").isNull() | (F.col("age_max") >= F.lit(age))))


def income_predicate(lo: int | Column | None, hi: int | Column | None) -> Column:
    """ANY, TEXT and UNKNOWN pass; RANGE must contain [lo, hi]; a missing side is not tested."""
    contains = F.lit(True)
    if lo is not None:
        contains = contains & (F.col("income_min").isNull() | (F.col("income_min") <= F.lit(lo)))
    if hi is not None:
        contains = contains & (F.col("income_max").isNull() | (F.col("income_max") >= F.lit(hi)))
    ctype = F.col("income_type")
    return ctype.isin("ANY", "TEXT", "UNKNOWN") | ((ctype == "RANGE") & contains)


def eligible_ids(policies: DataFrame, eligibility: DataFrame, predicate: Column) -> DataFrame:
    """Ids of policies whose eligibility row satisfies ``predicate``."""
    ok = eligibility.where(predicate).select(F.col("policy_id").alias("id"))
    return policies.select("id").join(ok, "id", "left_semi")


def facet_ids(link: DataFrame, names: DataFrame, facet: str, values: Iterable) -> DataFrame:
    """Distinct policy ids linked to any of ``values`` of one facet.

    Regions match on the district id, other facets on the dimension row's name.  The
    matching dimension rows are a handful, so the link scan is a broadcast semi join
    with the facet filter pushed into the Parquet scan.
    """
    values = list(values)
    links = link.where(F.col("facet") == facet)
    if facet == "region":
        ids = [int(v) for v in values]
        hits = links.where(F.col("value_id").isin(*ids)) if ids else links.limit(0)
    else:
        wanted = names.where((F.col("facet") == facet) & F.col("name").isin(*values)).select("value_id")
        hits = links.join(small(wanted), "value_id", "left_semi")
    return hits.select(F.col("policy_id").alias("id")).distinct()


def restricted_facet_ids(link: DataFrame, names: DataFrame, eligibility: DataFrame,
                         facet: str, values: Iterable) -> DataFrame:
    """As ``facet_ids``, and the policy's ``restrict_<facet>`` flag must be true."""
    flag = f"restrict_{facet}"
    restricted = eligibility.where(F.col(flag)).select(F.col("policy_id").alias("id"))
    return facet_ids(link, names, facet, values).join(restricted, "id", "left_semi")


def fuzzy_matches(df: DataFrame, cols: Sequence[str], words: Sequence[str], threshold: float) -> DataFrame:
    """One row per (row of ``df``, word) where some column has trigram similarity >=
    ``threshold`` with the word or contains it case-insensitively ('%' and '_' act as
    wildcards).  Adds ``word`` and ``score``, the greatest similarity over ``cols``.

    Each text's trigram set is computed once per row in a projection; the words are
    scored inside one generator over that row, and the match filter reads the generated
    column, so Spark cannot push it below the projection and recompute the trigrams.
    """
    cols, words = list(cols), list(words)
    base = df.columns
    grams = df.select("*", *[tx.trigrams(F.col(c)).alias(f"_g{i}") for i, c in enumerate(cols)],
                      *[tx.trigrams(F.lit(w)).alias(f"_w{j}") for j, w in enumerate(words)])
    per_word = []
    for j, w in enumerate(words):
        pattern = tx.like_pattern(w)
        sims = [tx.trigram_similarity(F.col(c), F.col(f"_w{j}"), F.col(f"_g{i}")) for i, c in enumerate(cols)]
        contains = F.lit(False)
        for c in cols:
            contains = contains | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
        per_word.append(F.struct(F.lit(w).alias("word"), F.array(*sims).alias("sims"), contains.alias("contains")))
    scored = grams.select(*base, F.explode_outer(F.array(*per_word)).alias("_m"))
    near = F.coalesce(F.exists(F.col("_m.sims"), lambda x: x >= F.lit(threshold)), F.lit(False))
    return (scored.where(near | F.col("_m.contains"))
                  .select(*base, F.col("_m.word").alias("word"), F.array_max("_m.sims").cast("double").alias("score")))


def fuzzy_scores(df: DataFrame, cols: Sequence[str], word: str, threshold: float) -> DataFrame:
    """Rows where some column has trigram similarity >= threshold with ``word`` or
    contains it case-insensitively ('%' and '_' act as wildcards); adds ``score``,
    the greatest similarity over ``cols``."""
    return fuzzy_matches(df, cols, [word], threshold).drop("word")


def closed_last() -> Column:
    """0 for rows whose status is not CLOSED, 1 for CLOSED: sorts closed rows last."""
    return F.when(F.col("status") == "CLOSED", F.lit(1)).otherwise(F.lit(0))


def deadline_key() -> Column:
    """apply_end for PERIODIC, 9999-12-31 for the CLOSED apply type, else 9999-12-30."""
    return (F.when(F.col("apply_type") == "CLOSED", F.lit("9999-12-31").cast("date"))
             .when((F.col("apply_type") == "PERIODIC") & F.col("apply_end").isNotNull(), F.col("apply_end"))
             .otherwise(F.lit("9999-12-30").cast("date")))


def listing_order(sort_by: str = "deadline") -> list[Column]:
    """Listing order: CLOSED last, then deadline / newest / oldest, then id as text."""
    keys = [closed_last().asc()]
    if sort_by == "newest":
        keys.append(F.col("first_external_created").desc_nulls_last())
    elif sort_by == "oldest":
        keys.append(F.col("first_external_created").asc_nulls_last())
    else:
        keys.append(deadline_key().asc_nulls_last())
    keys.append(F.col("id").asc())
    return keys


def relevance_order() -> list[Column]:
    """Search order: CLOSED last, then best similarity, then id."""
    return [closed_last().asc(), F.col("score").desc_nulls_last(), F.col("id").asc()]


def facet_rollup(link: DataFrame, names: DataFrame, facets: Sequence[str] = ALL_FACETS) -> DataFrame:
    """Per policy_id, one text per facet: distinct linked names sorted and joined by ', '."""
    linked = named_links(link.where(F.col("facet").isin(*facets)), names)
    aggs = [tx.join_sorted_distinct(F.collect_set(F.when(F.col("facet") == f, F.col("name")))).alias(f)
            for f in facets]
    return linked.groupBy("policy_id").agg(*aggs)


def dominant_category(link: DataFrame, names: DataFrame) -> DataFrame:
    """Per policy_id, the parent category name most of its category links fall under.

    Ties go to the lowest name; a NULL parent competes as a group and loses ties.
    """
    cats = named_links(link.where(F.col("facet") == "category"), names)
    counts = cats.groupBy("policy_id", "parent_name").agg(F.count(F.lit(1)).alias("n"))
    rank_key = F.struct((-F.col("n")).alias("neg_n"), F.col("parent_name").isNull().alias("is_null"),
                        F.col("parent_name").alias("name"))
    return counts.groupBy("policy_id").agg(F.min_by("parent_name", rank_key).alias("category_large"))


def category_paths(link: DataFrame, names: DataFrame) -> DataFrame:
    """Per distinct (policy_id, category link): 'parent - child' path text."""
    pairs = (link.where(F.col("facet") == "category")
                 .select("policy_id", F.col("value_id").alias("category_id")).distinct())
    cats = names.where(F.col("facet") == "category").select(
        F.col("value_id").alias("category_id"), F.col("name").alias("child"), "parent_name")
    joined = pairs.join(small(cats), "category_id", "left")
    path = F.when(F.col("child").isNull() & F.col("parent_name").isNull(), F.lit(None).cast("string")) \
            .otherwise(F.concat_ws(" - ", F.col("parent_name"), F.col("child")))
    lowest = F.min("category_id").over(Window.partitionBy("policy_id"))
    return joined.select("policy_id", "category_id", path.alias("path"),
                         F.when(F.col("category_id") == lowest, F.lit("yes")).otherwise(F.lit("no")).alias("first_path"))


def sorted_names(link: DataFrame, names: DataFrame) -> DataFrame:
    """Per policy_id: keyword names as a sorted array and region full names as text,
    one entry per link row (duplicates kept)."""
    linked = named_links(link.where(F.col("facet").isin("keyword", "region")), names)
    kw = F.sort_array(F.collect_list(F.when(F.col("facet") == "keyword", F.col("name"))))
    rg = F.sort_array(F.collect_list(F.when(F.col("facet") == "region", F.col("full_name"))))
    return linked.groupBy("policy_id").agg(kw.alias("keywords"), rg.alias("_regions")) \
                 .withColumn("regions", F.when(F.size("_regions") > 0, F.array_join("_regions", ", "))) \
                 .drop("_regions")


ELIGIBILITY_FACETS = ("education", "major", "job_status", "specialization")


def _sorted_names_of(facet: str, col: str = "name") -> Column:
    return F.sort_array(F.collect_list(F.when(F.col("facet") == facet, F.col(col))))


def detail_lists(link: DataFrame, names: DataFrame) -> DataFrame:
    """Everything a detail document needs from the links, in one pass over them: per
    policy_id its sorted keyword names, region full names as text, the sorted names of
    the four eligibility facets (``_education`` ...) and its lowest linked category id.

    One aggregation replaces one shuffle of the link table per section."""
    linked = link.join(small(names), ["facet", "value_id"], "left")
    agg = linked.groupBy("policy_id").agg(
        _sorted_names_of("keyword").alias("keywords"),
        _sorted_names_of("region", "full_name").alias("_regions"),
        *[_sorted_names_of(f).alias(f"_{f}") for f in ELIGIBILITY_FACETS],
        F.min(F.when(F.col("facet") == "category", F.col("value_id"))).alias("first_category_id"))
    return (agg.withColumn("regions", F.when(F.size("_regions") > 0, F.array_join("_regions", ", ")))
               .drop("_regions"))


def with_category_path(df: DataFrame, id_col: str, names: DataFrame) -> DataFrame:
    """Adds ``category_large`` (parent name) and ``category_full`` ('parent - child',
    whichever exists, NULL if neither) of the category ``id_col``."""
    cats = names.where(F.col("facet") == "category").select(
        F.col("value_id").alias(id_col), F.col("name").alias("_child"), F.col("parent_name").alias("category_large"))
    path = F.when(F.col("_child").isNull() & F.col("category_large").isNull(), F.lit(None).cast("string")) \
            .otherwise(F.concat_ws(" - ", F.col("category_large"), F.col("_child")))
    return df.join(small(cats), id_col, "left").withColumn("category_full", path).drop("_child")


def eligibility_labels(eligibility: DataFrame, link: DataFrame, names: DataFrame,
                       lists: DataFrame | None = None) -> DataFrame:
    """Display texts for age, income, the four restricted facets and the two notes.

    ``lists`` may carry the facet name arrays already (``detail_lists``)."""
    facets = ELIGIBILITY_FACETS
    if lists is None:
        linked = named_links(link.where(F.col("facet").isin(*facets)), names)
        lists = linked.groupBy("policy_id").agg(*[_sorted_names_of(f).alias(f"_{f}") for f in facets])
    e = eligibility.join(lists.select("policy_id", *[f"_{f}" for f in facets]), "policy_id", "left")
    amin, amax = F.col("age_min"), F.col("age_max")
    age = (F.when((amin > 0) & (amax > 0), F.concat(amin.cast("string"), F.lit("세 ~ "), amax.cast("string"), F.lit("세")))
            .when(amin > 0, F.concat(amin.cast("string"), F.lit("세 이상")))
            .when(amax > 0, F.concat(amax.cast("string"), F.lit("세 이하")))
            .otherwise(F.lit("제한없음")))
    itype = F.col("income_type")
    income = (F.when(itype == "ANY", F.lit("무관"))
               .when((itype == "RANGE") & F.col("income_min").isNotNull() & F.col("income_max").isNotNull(),
                     F.concat(F.col("income_min").cast("string"), F.lit("만원 ~ "),
                              F.col("income_max").cast("string"), F.lit("만원")))
               .when(itype == "TEXT", F.col("income_text"))
               .when(itype == "UNKNOWN", F.lit("신청 사이트 내 확인")))

    def facet_text(f: str) -> Column:
        names_ = F.col(f"_{f}")
        open_ = (~F.col(f"restrict_{f}")) | names_.isNull() | (F.size(names_) == 0)
        return F.when(open_, F.lit("제한없음")).otherwise(F.array_join(names_, ", "))

    return e.select("policy_id", age.alias("age"), income.alias("income"),
                    *[facet_text(f).alias(f) for f in facets],
                    F.coalesce(F.col("eligibility_additional"), F.lit("없음")).alias("additional"),
                    F.coalesce(F.col("eligibility_restrictive"), F.lit("없음")).alias("restrictive"))
