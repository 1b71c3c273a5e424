"""Policy landing, current state and change detection over landed records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.landing import land, latest_per_key
from feedlake.sources import feed_pages

LANDING_KEY = ("policy_id", "record_hash")
LANDING_COLUMNS = ("policy_id", "record_hash", "raw_json", "raw_ingest_id", "page_no", "ingested_at")


def _arrival():
    return [F.col("ingested_at"), F.col("page_no"), F.col("position")]


def landing_from_pages(pages: DataFrame, landing: DataFrame | None = None) -> DataFrame:
    """New landing rows from raw pages: first arrival of each (policy_id, record_hash)
    not yet in ``landing``."""
    return first_arrival_landing(feed_pages.policy_records(pages), landing)


def first_arrival_landing(records: DataFrame, landing: DataFrame | None = None) -> DataFrame:
    """New landing rows from exploded records (``feed_pages.policy_records``)."""
    return land(landing, records, LANDING_KEY, _arrival()).select(*LANDING_COLUMNS)


def latest_records(landing: DataFrame, since=None) -> DataFrame:
    """Per policy_id its landing row with the greatest ``ingested_at`` (ties: greater hash),
    optionally among rows landed at or after ``since``."""
    df = landing if since is None else landing.where(F.col("ingested_at") >= F.lit(since))
    return latest_per_key(df, ["policy_id"], [F.col("ingested_at"), F.col("record_hash")])


def pending_pages(pages: DataFrame, landing: DataFrame, run_ts: dt.datetime, lookback_hours: int = 0,
                  only_unseen: bool = True) -> DataFrame:
    """Raw pages to (re)land: within the lookback (0 = all) and, if ``only_unseen``, whose
    ingest_id appears on no landing row."""
    df = pages
    if lookback_hours:
        cutoff = F.lit(run_ts) - F.expr(f"INTERVAL {int(lookback_hours)} HOURS")
        df = df.where(F.col("ingested_at") >= cutoff)
        if "ingest_date" in pages.columns:
            # A log written by ``fetch.append_log`` is partitioned by ingest date: the same
            # bound on the partition column lets the scan skip older folders.
            df = df.where(F.col("ingest_date") >= F.to_date(cutoff))
    if only_unseen:
        seen = landing.select(F.col("raw_ingest_id").alias("ingest_id")).distinct()
        df = df.join(seen, "ingest_id", "left_anti")
    return df


def refresh_current(landing: DataFrame, run_ts: dt.datetime, lookback_hours: int = 24, expiry_days: int = 14,
                    current: DataFrame | None = None) -> DataFrame:
    """Current state per landed policy: latest hash, first and last seen, active flag.

    Keys with a landing row inside the lookback are seen at ``run_ts``; others keep
    their latest arrival (or their stored state).  ``is_active`` is false when the
    last sighting is strictly before ``run_ts - expiry_days`` (0 disables expiry).
    """
    run = F.lit(run_ts).cast("timestamp")
    cutoff = run - F.expr(f"INTERVAL {int(lookback_hours)} HOURS") if lookback_hours else None
    agg = landing.groupBy("policy_id").agg(
        F.max_by("record_hash", F.struct("ingested_at", "record_hash")).alias("record_hash"),
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("_latest"),
        (F.max(F.when(F.col("ingested_at") >= cutoff, F.lit(1))) if cutoff is not None else F.max(F.lit(1))).alias("_recent"))
    last_seen = F.when(F.col("_recent") == 1, run).otherwise(F.col("_latest"))
    state = agg.select("policy_id", "record_hash", "first_seen_at", last_seen.alias("last_seen_at"))
    if current is not None:
        # Keys seen inside the lookback take the new state; other stored keys stay as they are.
        cur = current.select("policy_id", F.col("record_hash").alias("_h0"), F.col("first_seen_at").alias("_f0"),
                             F.col("last_seen_at").alias("_l0"))
        recent = agg.select("policy_id", "_recent")
        j = state.join(recent, "policy_id", "left").join(cur, "policy_id", "full_outer")
        keep_stored = F.col("_h0").isNotNull() & F.col("_recent").isNull()
        state = j.select(
            "policy_id",
            F.when(keep_stored, F.col("_h0")).otherwise(F.coalesce(F.col("record_hash"), F.col("_h0"))).alias("record_hash"),
            F.when(keep_stored, F.col("_f0")).otherwise(F.least(F.col("first_seen_at"), F.col("_f0"))).alias("first_seen_at"),
            F.when(keep_stored, F.col("_l0")).otherwise(F.coalesce(F.col("last_seen_at"), F.col("_l0"))).alias("last_seen_at"))
    if expiry_days:
        active = F.col("last_seen_at") >= run - F.expr(f"INTERVAL {int(expiry_days)} DAYS")
    else:
        active = F.lit(True)
    return state.withColumn("is_active", F.coalesce(active, F.lit(False)))


def changed_policies(latest: DataFrame, core: DataFrame) -> DataFrame:
    """Latest records whose policy is missing from core ('new') or whose non-null core
    hash differs ('changed').  A NULL core hash counts as unchanged; deletions are not
    reported."""
    c = core.select(F.col("id").alias("policy_id"), F.lit(True).alias("_in_core"), F.col("content_hash").alias("_core_hash"))
    j = latest.join(c, "policy_id", "left")
    kind = (F.when(F.col("_in_core").isNull(), F.lit("new"))
             .when(F.col("_core_hash").isNotNull() & (F.col("_core_hash") != F.col("record_hash")), F.lit("changed")))
    return j.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull()).drop("_in_core", "_core_hash")


def run_counts(pages: DataFrame) -> DataFrame:
    """Per feed run (UTC date of arrival): page rows, good pages (status 200 and a
    well-formed JSON object, with or without records), keyed records and distinct
    policies on them, and the landing rows that arrived that day."""
    run = F.to_date(F.col("ingested_at"))
    page_counts = pages.groupBy(run.alias("run_date")).agg(F.count(F.lit(1)).alias("pages"))
    # Rows sharing an ingest_id are copies of one fetched page, so one of each is enough
    # for every count below, the landing included.
    distinct_pages = pages.dropDuplicates(["ingest_id"])
    view = feed_pages.policy_page_view(distinct_pages)
    well_formed = F.col("_v").isNotNull() & (F.col("http_status") == 200)
    good = view.groupBy(run.alias("run_date")).agg(
        F.count_distinct(F.when(well_formed, F.col("ingest_id"))).alias("good_pages"))
    records = feed_pages.policy_records(distinct_pages)
    recs = records.groupBy(run.alias("run_date")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("policy_id").alias("policies"))
    landed = first_arrival_landing(records).groupBy(run.alias("run_date")).agg(
        F.count(F.lit(1)).alias("new_hashes"))
    out = page_counts.join(good, "run_date", "left").join(recs, "run_date", "left").join(landed, "run_date", "left")
    return out.select("run_date", "pages",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("good_pages", "records", "policies", "new_hashes")])
