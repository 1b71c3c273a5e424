"""Raw feed pages to records.

A policy page is ``{"result": {"paging": ..., "youthPolicyList": [...]}}``, sometimes
without the ``result`` envelope and sometimes with its records under ``items``.  A
product page is ``{"result": {"baseList": [...], "optionList": [...]}}``.  Payloads
are parsed once per page into Spark's Variant type and exploded with ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json as js
from feedlake.tables import spread

PRODUCT_SOURCES = {"DEPOSIT": "finlife_deposit", "SAVING": "finlife_saving"}


def is_object(v: Column) -> Column:
    """True when a variant is a JSON object, false for anything else (NULL stays NULL).

    An object casts to the empty struct; other values do not.  Unlike a cast to a map,
    this copies none of the object's values.
    """
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def policy_page_view(pages: DataFrame) -> DataFrame:
    """Per page: parsed payload, its record list ``_items`` (NULL when there is none) and
    a ``page_problem`` of 'http_status', 'bad_json', 'no_list' or NULL.

    ``_items`` is NULL on every page with a problem, so exploding it needs no filter
    before the explode.  Explode it with an outer generator and filter on the generated
    position: a filter on the list itself (written, or inferred by Spark for a plain
    explode) is pushed below the projections and repeats the JSON parse in its condition.
    """
    v = js.parse_object(F.col("payload"))
    df = spread(pages).select("ingest_id", "ingested_at", "page_no", "http_status", v.alias("_v"))
    # R is payload.result when that is an object, else the root.
    df = df.withColumn("_has_result", is_object(F.variant_get(F.col("_v"), "$.result", "variant")))

    def listed(name: str) -> Column:
        return F.when(F.col("_has_result"), F.try_variant_get(F.col("_v"), f"$.result.{name}", "array<variant>")) \
                .otherwise(F.try_variant_get(F.col("_v"), f"$.{name}", "array<variant>"))

    df = df.select("ingest_id", "ingested_at", "page_no", "http_status", "_v",
                   listed("youthPolicyList").alias("_list"), listed("items").alias("_alt"))
    records = F.when(F.size(F.col("_list")) > 0, F.col("_list")).when(F.size(F.col("_alt")) > 0, F.col("_alt"))
    status_ok = F.col("http_status").isNotNull() & (F.col("http_status") == 200)
    problem = (F.when(~status_ok, F.lit("http_status"))
                .when(F.col("_v").isNull(), F.lit("bad_json"))
                .when(records.isNull(), F.lit("no_list")))
    df = df.select("ingest_id", "ingested_at", "page_no", "http_status", "_v", problem.alias("page_problem"),
                   records.alias("_records"))
    return df.select("ingest_id", "ingested_at", "page_no", "http_status", "_v", "page_problem",
                     F.when(F.col("page_problem").isNull(), F.col("_records")).alias("_items"))


def policy_page_items(pages: DataFrame) -> DataFrame:
    """One row per item of every well-formed status-200 policy page:
    ``raw_ingest_id, ingested_at, page_no, position, record`` (record = map<string,variant>,
    NULL for non-object items)."""
    view = policy_page_view(pages)
    items = (view.select("ingest_id", "ingested_at", "page_no", F.posexplode_outer("_items").alias("position", "_item"))
                 .where(F.col("position").isNotNull()))
    return items.select(F.col("ingest_id").alias("raw_ingest_id"), "ingested_at", "page_no",
                        F.col("position").cast("int").alias("position"),
                        js.as_object(F.col("_item")).alias("record"))


def _with_texts(keyed: DataFrame, *others: str) -> DataFrame:
    """Adds ``record_hash`` and ``raw_json`` to records; ``others`` are columns to keep."""
    kept = ["policy_id", "raw_ingest_id", "page_no", "ingested_at", "position", *others]
    # The sorted entries are built once; the stored text and the hashed text (without the
    # volatile keys) are both joined from them.
    texts = keyed.select(*kept, js.canonical_pairs(F.col("record")).alias("_pairs")).select(
        *kept, js.join_pairs(F.col("_pairs"), js.POLICY_VOLATILE_KEYS).alias("_hashed"),
        js.join_pairs(F.col("_pairs")).alias("_raw"))
    return texts.select("policy_id", F.sha2(js.finish_text(F.col("_hashed")), 256).alias("record_hash"),
                        js.finish_text(F.col("_raw")).alias("raw_json"),
                        "raw_ingest_id", "page_no", "ingested_at", "position", *others)


def policy_records(pages: DataFrame) -> DataFrame:
    """Landable policy records: object items with a non-null ``plcyNo``, with their
    ``policy_id``, content ``record_hash`` and canonical ``raw_json``."""
    items = policy_page_items(pages).where(F.col("record").isNotNull())
    pid = js.field_text(F.col("record"), "plcyNo")
    return _with_texts(items.withColumn("policy_id", pid).where(F.col("policy_id").isNotNull()))


def policy_entries(pages: DataFrame) -> DataFrame:
    """The rows of ``policy_records`` (``reason`` NULL) and those of ``rejected_policy_records``
    (with their ``reason``, repeats included) from one parse of each page.  Write them before use."""
    items = policy_page_view(pages).select(
        F.col("ingest_id").alias("raw_ingest_id"), "ingested_at", "page_no", "page_problem",
        F.posexplode_outer("_items").alias("position", "_item"))
    # A filter on the record or its key would repeat their expressions, so both are generated.
    records = items.select("raw_ingest_id", "ingested_at", "page_no", "page_problem", "position",
                           F.explode_outer(F.array(js.as_object(F.col("_item")))).alias("record"))
    keyed = records.select("*", F.explode_outer(F.array(js.field_text(F.col("record"), "plcyNo"))).alias("policy_id"))
    reason = F.coalesce("page_problem", F.when(F.col("policy_id").isNull(), F.lit("no_key")))
    return _with_texts(keyed.where(F.col("page_problem").isNotNull() | F.col("record").isNotNull())
                       .withColumn("reason", reason), "reason")


def rejected_policy_records(pages: DataFrame) -> DataFrame:
    """Pages that cannot be landed (one row per distinct ingest_id, first failing check)
    and keyless object records (with their position in the list)."""
    view = policy_page_view(pages)
    # The filter sits on a column computed after the view's projections; see
    # policy_page_view for why the page itself is never filtered before that.
    bad_pages = (view.select("ingest_id", F.explode_outer(F.array(F.col("page_problem"))).alias("reason"),
                             F.lit(None).cast("int").alias("position"))
                     .where(F.col("reason").isNotNull()))
    items = policy_page_items(pages).where(F.col("record").isNotNull())
    keyless = (items.where(js.field_text(F.col("record"), "plcyNo").isNull())
               .select(F.col("raw_ingest_id").alias("ingest_id"), F.lit("no_key").alias("reason"), "position"))
    return bad_pages.unionByName(keyless).distinct()


def _whole_number_text(text: Column) -> Column:
    """A JSON value's text (as ``get_json_object`` returns it) as bigint when it is a
    whole number or digit text with surrounding spaces; else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))


def policy_page_metadata(pages: DataFrame) -> DataFrame:
    """Per page row: reported total count, page size and total pages (0 when unknown).

    The envelope is read as plain JSON: a repeated key inside a record (which keeps the
    page from landing) does not hide the paging numbers.  A payload that is not a
    complete JSON object gives NULLs and 0.
    """
    payload = F.col("payload")
    is_obj = F.json_object_keys(payload).isNotNull()
    has_result = F.ltrim(F.get_json_object(payload, "$.result")).startswith("{")

    def paging(field: str) -> Column:
        nested = F.get_json_object(payload, f"$.result.paging.{field}")
        top = F.get_json_object(payload, f"$.paging.{field}")
        return F.when(is_obj, _whole_number_text(F.when(has_result, nested).otherwise(top)))

    df = pages.select("ingest_id", "page_no", paging("totCount").alias("total_count"),
                      paging("pageSize").alias("page_size_reported"), paging("totPage").alias("_tot_page"))
    computed = F.when((F.col("total_count") > 0) & (F.col("page_size_reported") > 0),
                      F.ceil(F.col("total_count") / F.col("page_size_reported")).cast("bigint"))
    return df.select("ingest_id", "page_no", "total_count", "page_size_reported",
                     F.coalesce(F.col("_tot_page"), computed, F.lit(0).cast("bigint")).alias("total_pages"))


def product_page_items(pages: DataFrame, list_name: str) -> DataFrame:
    """Object items of ``result.<list_name>`` with a non-empty ``fin_prdt_cd``:
    ``product_type, ext_source, ingested_at, page_no, position, record, fin_prdt_cd``."""
    v = js.parse_object(F.col("payload"))
    df = spread(pages).select("product_type", "ingested_at", F.col("now_page_no").alias("page_no"), v.alias("_v"))
    arr = F.try_variant_get(F.col("_v"), f"$.result.{list_name}", "array<variant>")
    # Outer explode plus a filter on the generated column, as for policy pages.
    items = (df.select("product_type", "ingested_at", "page_no", F.posexplode_outer(arr).alias("position", "_item"))
               .where(F.col("position").isNotNull()))
    items = items.withColumn("record", js.as_object(F.col("_item"))).where(F.col("record").isNotNull())
    code = js.field_text(F.col("record"), "fin_prdt_cd")
    source = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in PRODUCT_SOURCES.items() for x in kv]),
                                     F.col("product_type")), F.lit(None).cast("string"))
    return (items.withColumn("fin_prdt_cd", code).where(F.col("fin_prdt_cd").isNotNull() & (F.col("fin_prdt_cd") != ""))
                 .select("product_type", source.alias("ext_source"), "ingested_at", "page_no",
                         F.col("position").cast("int").alias("position"), "record", "fin_prdt_cd"))


def product_page_metadata(pages: DataFrame) -> DataFrame:
    """Per product page row: page numbers, total count and list lengths from ``result``
    (no fallback to the root), read as plain JSON like the policy envelope."""
    payload = F.col("payload")
    ok = F.json_object_keys(payload).isNotNull() & \
        F.ltrim(F.get_json_object(payload, "$.result")).startswith("{")

    def number(field: str) -> Column:
        return F.when(ok, _whole_number_text(F.get_json_object(payload, f"$.result.{field}")))

    def list_len(name: str) -> Column:
        n = F.json_array_length(F.get_json_object(payload, f"$.result.{name}"))
        return F.coalesce(F.when(ok, n), F.lit(0)).cast("int")

    max_page = number("max_page_no")
    return pages.select("ingested_at", "product_type", number("now_page_no").alias("now_page"),
                        F.when(max_page != 0, max_page).alias("max_page"), number("total_count").alias("total_count"),
                        list_len("baseList").alias("base_items"), list_len("optionList").alias("option_items"))
