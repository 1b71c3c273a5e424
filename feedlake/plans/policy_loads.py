"""Policy load jobs over the raw page log: landing, rejects, current state, changes,
and the typed projections of each latest record.  Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import merge as mg
from feedlake.operators import policy_landing as pl
from feedlake.operators import policy_links as lk
from feedlake.operators import policy_normalize as pn
from feedlake.plans.snapshots import RunFolder
from feedlake.sources import feed_pages
from feedlake.sources.redact import redact_params
from feedlake.tables import Tables

RUN_TS = dt.datetime(2024, 3, 26, 0, 0, tzinfo=dt.timezone.utc)


def land_policy_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing built from the whole page log: first arrival of each (policy, content hash)."""
    return pl.landing_from_pages(Tables(spark, tables_dir).policy_pages)


def rejected_policy_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pages and records that cannot be landed, with the reason."""
    return feed_pages.rejected_policy_records(Tables(spark, tables_dir).policy_pages)


def policy_page_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paging envelope of every raw policy page row."""
    return feed_pages.policy_page_metadata(Tables(spark, tables_dir).policy_pages)


def latest_policy_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy, its latest landed record."""
    return pl.latest_records(land_policy_records(spark, tables_dir))


def refresh_policy_current(spark: SparkSession, tables_dir: str, run_ts=RUN_TS, lookback_hours: int = 24,
                           expiry_days: int = 14) -> DataFrame:
    """Current-state table of every landed policy."""
    landing = land_policy_records(spark, tables_dir)
    return pl.refresh_current(landing, run_ts, lookback_hours, expiry_days).select(
        "policy_id", "record_hash", "first_seen_at", "last_seen_at", "is_active")


def changed_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies whose latest landed content is new or differs from the core table."""
    t = Tables(spark, tables_dir)
    latest = latest_policy_records(spark, tables_dir)
    return pl.changed_policies(latest, t.policy_core).select("policy_id", "record_hash", "raw_json", "change_kind")


def policy_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed run (UTC date): pages, good pages, records, policies and new landed hashes."""
    return pl.run_counts(Tables(spark, tables_dir).policy_pages)


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_policy_records(spark, tables_dir)


def parse_policy_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application range, business dates and feed timestamps of each latest record."""
    df = pn.with_record(_latest(spark, tables_dir))
    return df.select("policy_id", *pn.date_columns())


def cleanse_policy_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed text fields and view count of each latest record."""
    df = pn.with_record(_latest(spark, tables_dir))
    return df.select("policy_id", *pn.text_columns())


def decode_policy_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four coded enums of each latest record."""
    df = pn.with_record(_latest(spark, tables_dir))
    return df.select("policy_id", *pn.code_columns())


def split_policy_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the seven multi-valued fields of each latest record."""
    return pn.split_lists(_latest(spark, tables_dir))


def project_policy_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One eligibility row per latest record."""
    return pn.project_eligibility(_latest(spark, tables_dir))


def normalize_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed core row of each latest record."""
    return pn.normalize_policies(_latest(spark, tables_dir))


def upsert_policy_core(spark: SparkSession, tables_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Next core policy table after applying the changed records (overwrite in place)."""
    t = Tables(spark, tables_dir)
    changed = changed_policies(spark, tables_dir)
    source = pn.normalize_policies(changed)
    merged = mg.upsert(t.policy_core, source, ["id"], run_ts)
    return merged.select("id", "content_hash", "title", "views", "apply_type", "status", "created_at", "updated_at")


def upsert_policy_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next eligibility table after applying the changed records."""
    t = Tables(spark, tables_dir)
    source = pn.project_eligibility(changed_policies(spark, tables_dir))
    return mg.upsert(t.policy_eligibility, source, ["policy_id"], RUN_TS, preserve=(), updated="")


def _resolved(spark: SparkSession, tables_dir: str, latest: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    tokens = pn.split_lists(latest if latest is not None else _latest(spark, tables_dir))
    return lk.resolve_tokens(tokens, lk.token_lookup(t.district, t.category, t.policy_code))


def resolve_policy_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (policy, facet, dimension id) of every resolvable token of the latest records."""
    return lk.resolved_pairs(_resolved(spark, tables_dir))


def unknown_policy_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens matching no dimension row, per facet, with the number of policies carrying them."""
    return lk.unknown_tokens(_resolved(spark, tables_dir))


def sync_policy_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next bridge state for the changed policies: new pairs inserted, dropped pairs removed."""
    t = Tables(spark, tables_dir)
    changed = changed_policies(spark, tables_dir)
    batch = changed.select("policy_id")
    wanted = lk.resolved_pairs(_resolved(spark, tables_dir, latest=changed))
    return mg.sync_bridge(t.policy_link, wanted, batch, "policy_id", ["policy_id", "facet", "value_id"])


def redacted_page_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw page logs with the feed API key masked in the stored request parameters."""
    t = Tables(spark, tables_dir)
    pol = t.policy_pages.select(F.lit("policy").alias("source"), "ingested_at", "page_no", "http_status",
                                redact_params(F.col("query_params")).alias("query_params"))
    prod = t.product_pages.select(F.lit("product").alias("source"), "ingested_at",
                                  F.col("now_page_no").alias("page_no"), "http_status",
                                  redact_params(F.col("query_params")).alias("query_params"))
    return pol.unionByName(prod)


def redact_page_keys(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Write the redacted page logs as a new snapshot and return it."""
    run = RunFolder(spark, state_root, "redacted-pages")
    return run.write("page_log", redacted_page_logs(spark, tables_dir), partition_by=("source",)) \
              .select("source", "ingested_at", "page_no", "http_status", "query_params")


def pending_policy_pages(spark: SparkSession, tables_dir: str,
                         landed_before: dt.datetime = dt.datetime(2024, 3, 18, tzinfo=dt.timezone.utc),
                         run_ts=RUN_TS, lookback_hours: int = 0) -> DataFrame:
    """Raw pages a run still has to land, given the landing built from the pages that
    arrived before ``landed_before``: pages within the lookback (0 = the whole log) whose
    ingest_id is on no landing row.  Pages that landed nothing (bad pages, pages of
    known content) stay pending, as the landing cannot tell them from unseen ones."""
    pages = Tables(spark, tables_dir).policy_pages
    landing = pl.landing_from_pages(pages.where(F.col("ingested_at") < F.lit(landed_before)))
    pending = pl.pending_pages(pages, landing, run_ts, lookback_hours)
    return pending.select("ingest_id", "ingested_at", "page_no", "http_status").dropDuplicates(["ingest_id"])


def policy_link_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per facet, bridge pairs inserted, deleted and kept when the changed policies are synced."""
    t = Tables(spark, tables_dir)
    changed = changed_policies(spark, tables_dir)
    batch = changed.select("policy_id")
    wanted = lk.resolved_pairs(_resolved(spark, tables_dir, latest=changed))
    cols = ["policy_id", "facet", "value_id"]
    synced = mg.sync_bridge(t.policy_link, wanted, batch, "policy_id", cols)
    kept_inserted = synced.groupBy("facet").agg(F.count_if(F.col("action") == "inserted").alias("inserted"),
                                                F.count_if(F.col("action") == "kept").alias("kept"))
    deleted = mg.dropped_pairs(t.policy_link, wanted, batch, "policy_id", cols).groupBy("facet").agg(
        F.count(F.lit(1)).alias("deleted"))
    out = kept_inserted.join(deleted, "facet", "full_outer")
    return out.select("facet", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("inserted", "deleted", "kept")])
