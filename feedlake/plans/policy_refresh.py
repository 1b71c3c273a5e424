"""The whole policy load as one restartable run writing a new snapshot folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import merge as mg
from feedlake.operators import policy_landing as pl
from feedlake.operators import policy_links as lk
from feedlake.operators import policy_normalize as pn
from feedlake.operators import policy_read as pr
from feedlake.plans.snapshots import RunFolder
from feedlake.sources import feed_pages
from feedlake.tables import Tables

RUN_TS = dt.datetime(2024, 3, 26, 0, 0, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2024, 3, 26)
BRIDGE_COLUMNS = ["policy_id", "facet", "value_id"]


def load_policies(spark: SparkSession, tables_dir: str, run_ts=RUN_TS, as_of=AS_OF, state_root: str | None = None,
                  landing: DataFrame | None = None, current: DataFrame | None = None, lookback_hours: int = 24,
                  expiry_days: int = 14, pages: DataFrame | None = None,
                  state: dict[str, DataFrame] | None = None) -> tuple[RunFolder, DataFrame]:
    """Raw pages -> landing -> current state -> changed records -> core, eligibility and
    the seven bridges -> status.

    Only changed policies are normalized; status is recomputed for every policy.  Each
    next table is written to a new run folder and read back; the run's tables are used
    only after all of them are written.  ``state`` holds the previous run's tables
    (``snapshots.finished_tables``): ``policy_core``, ``policy_eligibility`` and ``policy_link``
    (default: the stored ones), ``policy_landing`` and ``policy_current`` (default: start from
    scratch).  ``landing`` and ``current`` name the last two on their own.  ``pages`` defaults to
    the stored page log.  Pages and records that cannot be landed go to ``policy_rejects``.
    Returns the folder and audit counts.
    """
    t = Tables(spark, tables_dir)
    state = state or {}
    landing = state.get("policy_landing") if landing is None else landing
    current = state.get("policy_current") if current is None else current
    core_before, eligibility_before, links_before = (
        state.get(name, t[name]) for name in ("policy_core", "policy_eligibility", "policy_link"))
    run = RunFolder(spark, state_root, "policies")
    pages = t.policy_pages if pages is None else pages
    if landing is not None:
        pages = pl.pending_pages(pages, landing, run_ts)
    new_rows = pl.landing_from_pages(pages, landing)
    all_landing = new_rows if landing is None else landing.select(*pl.LANDING_COLUMNS).unionByName(new_rows)
    landed = run.write("policy_landing", all_landing)
    run.write("policy_rejects", feed_pages.rejected_policy_records(pages))
    cur = run.write("policy_current", pl.refresh_current(landed, run_ts, lookback_hours, expiry_days, current))
    latest = pl.latest_records(landed)
    changed = run.write("policy_changed", pl.changed_policies(latest, core_before))
    core_next = mg.upsert(core_before, pn.normalize_policies(changed), ["id"], run_ts)
    core_next = pr.with_status(core_next, as_of)
    core = run.write("policy_core", core_next.drop("action"))
    elig_next = mg.upsert(eligibility_before, pn.project_eligibility(changed), ["policy_id"], run_ts,
                          preserve=(), updated="")
    run.write("policy_eligibility", elig_next.drop("action"))
    lookup = lk.token_lookup(t.district, t.category, t.policy_code)
    resolved = lk.resolve_tokens(pn.split_lists(changed), lookup)
    wanted = lk.resolved_pairs(resolved)
    batch = changed.select("policy_id")
    links = run.write("policy_link", mg.sync_bridge(links_before, wanted, batch, "policy_id", BRIDGE_COLUMNS))
    run.write("unknown_tokens", lk.unknown_tokens(resolved))
    for name in ("category", "district", "policy_code"):  # so that searches can read the run's folder
        run.write(name, t[name])
    run.finish()
    deleted = mg.dropped_pairs(links_before, wanted, batch, "policy_id", BRIDGE_COLUMNS)
    counts = [
        new_rows.groupBy(F.lit("landing").alias("stage")).agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("action", F.lit("inserted")),
        cur.groupBy(F.lit("current").alias("stage"),
                    F.when(F.col("is_active"), F.lit("active")).otherwise(F.lit("inactive")).alias("action"))
           .agg(F.count(F.lit(1)).alias("rows")),
        changed.groupBy(F.lit("changed").alias("stage"), F.col("change_kind").alias("action"))
               .agg(F.count(F.lit(1)).alias("rows")),
        links.groupBy(F.lit("policy_link").alias("stage"), "action").agg(F.count(F.lit(1)).alias("rows")),
        deleted.groupBy(F.lit("policy_link").alias("stage")).agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("action", F.lit("deleted")),
        core.groupBy(F.lit("status").alias("stage"), F.col("status").alias("action")).agg(F.count(F.lit(1)).alias("rows")),
        # The merges are recounted from their written inputs: the changed records and
        # the stored tables, a join each.
        core_next.groupBy(F.lit("policy_core").alias("stage"), "action").agg(F.count(F.lit(1)).alias("rows")),
        elig_next.groupBy(F.lit("policy_eligibility").alias("stage"), "action").agg(F.count(F.lit(1)).alias("rows")),
    ]
    out = counts[0].select("stage", "action", "rows")
    for c in counts[1:]:
        out = out.unionByName(c.select("stage", "action", "rows"))
    return run, out


def refresh_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole policy load; returns (table, path, rows) of the written snapshot."""
    run, _ = load_policies(spark, tables_dir)
    return run.summary()


def policy_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit counts of one policy load (stage, action, rows): landed hashes, active and
    inactive keys, new and changed records, core and eligibility rows inserted, updated
    and kept, bridge pairs inserted, kept and deleted, and policies per status."""
    _, counts = load_policies(spark, tables_dir)
    return counts
