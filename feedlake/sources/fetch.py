"""Distributed fetch of paged JSON feeds.

The first page of every feed is fetched to learn the page count; the remaining pages
become a request table (``explode(sequence(...))``) spread over tasks and fetched with
``mapInPandas``.  A feed that advertises no page count is walked page by page inside
one task until an empty list.  The network call is a caller-supplied transport, so a
file-backed one can stand in for the feed.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.sources.redact import MASK, SECRET_KEYS, redact_params

Transport = Callable[[str, dict], tuple[int, str]]

PAGE_SCHEMA = ("feed string, kind string, product_type string, page_no int, page_size int, base_url string, "
               "query_params string, http_status int, payload string, ingested_at timestamp, total_pages int")

HELD_TEXT = 4_000_000  # characters of fetched pages that a task holds before it passes them on


@dataclass
class Feed:
    """One paged feed: where it is, which parameters name the page, and its kind."""
    name: str
    base_url: str
    kind: str = "policy"                 # 'policy' or 'product'
    params: dict = field(default_factory=dict)
    page_param: str = "pageNum"
    size_param: str = "pageSize"
    product_type: str | None = None


def http_transport(timeout: float = 20.0) -> Transport:
    """Plain HTTP GET returning (status, body text)."""
    def get(url: str, params: dict) -> tuple[int, str]:
        full = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
        try:
            with urllib.request.urlopen(full, timeout=timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")
    return get


def _fetch(transport: Transport, url: str, params: dict, attempts: int, pause: float) -> tuple[int, str]:
    """Retry transport errors, error statuses and unparsable JSON; raise if no attempt succeeds,
    as a missing page would otherwise pass for records that are gone."""
    problem = ""
    for i in range(max(attempts, 1)):
        try:
            status, text = transport(url, params)
            if status == 200:
                json.loads(text)
                return status, text
            problem = f"status {status}"
        except (OSError, ValueError) as e:
            problem = type(e).__name__
        if i + 1 < attempts:
            time.sleep(pause * (i + 1))
    raise RuntimeError(f"{url} gave no page after {attempts} attempts: {problem}")


def total_pages(kind: str, text: str) -> int | None:
    """Page count a page advertises: policies totPage or ceil(totCount/pageSize); products
    max_page_no.  None if it names none, so that the feed is walked to its empty page."""
    try:
        doc = json.loads(text)
    except Exception:
        return None
    if not isinstance(doc, dict):
        return None
    r = doc.get("result") if isinstance(doc.get("result"), dict) else (doc if kind == "policy" else {})
    if kind == "policy":
        paging = r.get("paging") or {}
        if paging.get("totPage"):
            return int(paging["totPage"])
        try:
            n, size = int(paging.get("totCount")), int(paging.get("pageSize"))
            return math.ceil(n / size) if n > 0 and size > 0 else 0
        except (TypeError, ValueError):
            return None
    m = r.get("max_page_no")
    return int(m) if isinstance(m, (int, float)) and m > 0 else None


def _items(kind: str, text: str) -> int:
    try:
        doc = json.loads(text)
        r = doc.get("result") if isinstance(doc.get("result"), dict) else (doc if kind == "policy" else {})
        arr = (r.get("youthPolicyList") or r.get("items")) if kind == "policy" else r.get("baseList")
        return len(arr) if isinstance(arr, list) else 0
    except Exception:
        return 0


def _row(feed: dict, page: int, size: int, status: int, text: str) -> dict:
    params = {**{k: MASK if k in SECRET_KEYS else v for k, v in feed["params"].items()}, feed["page_param"]: page, feed["size_param"]: size}
    return {"feed": feed["name"], "kind": feed["kind"], "product_type": feed["product_type"], "page_no": page,
            "page_size": size, "base_url": feed["base_url"], "query_params": json.dumps(params, ensure_ascii=False),
            "http_status": status, "payload": text, "ingested_at": dt.datetime.now(dt.timezone.utc),
            "total_pages": total_pages(feed["kind"], text)}


def _frames(rows: Iterable[dict]) -> Iterator[pd.DataFrame]:
    """Page rows in frames of about ``HELD_TEXT`` characters, so that a task's memory does not grow with its pages."""
    columns = [c.split()[0] for c in PAGE_SCHEMA.split(", ")]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["payload"])
        if size >= HELD_TEXT:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def fetch_pages(spark: SparkSession, feeds: list[Feed], transport: Transport, stage_dir: str,
                start_page: int = 1, end_page: int = 0, page_size: int = 100, attempts: int = 5,
                pause: float = 0.2, partitions: int | None = None) -> DataFrame:
    """One row per fetched page of every feed (see ``PAGE_SCHEMA``).

    Stops at ``end_page`` (0 = none), at the advertised last page, or, for feeds with
    no page count, at the first page with an empty list.  ``partitions`` caps how many
    tasks call the feed at once.  First pages are written to ``stage_dir`` and read back
    before reuse, so a retried task never calls the feed for them twice.
    """
    spec = spark.createDataFrame([(json.dumps(asdict(f)),) for f in feeds], "feed_spec string")

    def get(f: dict, page: int) -> dict:
        params = {**f["params"], f["page_param"]: page, f["size_param"]: page_size}
        return _row(f, page, page_size, *_fetch(transport, f["base_url"], params, attempts, pause))

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(get(json.loads(s), start_page) for pdf in batches for s in pdf["feed_spec"])

    first_path = stage_dir.rstrip("/") + "/first_pages"
    spec.repartition(max(len(feeds), 1)).mapInPandas(first, PAGE_SCHEMA).write.mode("errorifexists").parquet(first_path)
    firsts = spark.read.parquet(first_path)
    last = F.when(F.lit(end_page) > 0, F.least(F.col("total_pages"), F.lit(end_page))).otherwise(F.col("total_pages"))
    spec_by_name = spec.select(F.get_json_object("feed_spec", "$.name").alias("feed"), "feed_spec")
    known = firsts.where(F.col("total_pages").isNotNull()).join(spec_by_name, "feed")
    pages_after_first = F.when(last > F.lit(start_page), F.sequence(F.lit(start_page + 1), last)) \
                         .otherwise(F.array().cast("array<int>"))
    requests = known.select("feed_spec", F.explode(pages_after_first).alias("page_no"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for pdf in batches:
            for s, page in zip(pdf["feed_spec"], pdf["page_no"]):
                yield get(json.loads(s), int(page))
                time.sleep(pause)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(counted(batches))

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rest = requests.repartition(n).mapInPandas(each, PAGE_SCHEMA)
    unknown = firsts.where(F.col("total_pages").isNull() & (F.col("http_status") == 200)).join(spec_by_name, "feed")

    def following(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for pdf in batches:
            for s, text in zip(pdf["feed_spec"], pdf["payload"]):
                f, page = json.loads(s), start_page
                while _items(f["kind"], text) > 0 and (end_page <= 0 or page < end_page):
                    page += 1
                    row = get(f, page)
                    text = row["payload"]
                    yield row
                    time.sleep(pause)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(following(batches))

    walked = unknown.select("feed_spec", "payload").mapInPandas(walk, PAGE_SCHEMA)
    return firsts.unionByName(rest).unionByName(walked)


def as_policy_log(pages: DataFrame, run_id: str) -> DataFrame:
    """Fetched policy pages in the raw page-log layout, with an ``ingest_id`` per page.
    The stored request parameters have their API key masked."""
    return pages.where(F.col("kind") == "policy").select(
        F.concat_ws("-", F.lit(run_id), F.col("feed"), F.col("page_no").cast("string")).alias("ingest_id"),
        "ingested_at", "page_no", "page_size", "base_url", redact_params(F.col("query_params")).alias("query_params"),
        "http_status", "payload")


def as_product_log(pages: DataFrame) -> DataFrame:
    """Fetched product pages in the raw page-log layout, API key masked."""
    def num(path: str):
        return F.get_json_object("payload", path).try_cast("int")
    return pages.where(F.col("kind") == "product").select(
        "ingested_at", "product_type", F.col("page_no").alias("now_page_no"),
        F.when(num("$.result.max_page_no") != 0, num("$.result.max_page_no")).alias("max_page_no"),
        "base_url", redact_params(F.col("query_params")).alias("query_params"), "http_status", "payload")


def append_log(df: DataFrame, path: str) -> None:
    """Append fetched pages to a raw log folder partitioned by ingest date."""
    df.withColumn("ingest_date", F.to_date("ingested_at")).write.mode("append").partitionBy("ingest_date").parquet(path)
