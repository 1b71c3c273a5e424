"""Product classification jobs and the whole product load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import merge as mg
from feedlake.operators import product_classify as pc
from feedlake.operators import product_landing as pl
from feedlake.operators import product_read as pd_
from feedlake.plans.snapshots import RunFolder
from feedlake.tables import Tables

RUN_TS = dt.datetime(2024, 3, 26, 0, 0, tzinfo=dt.timezone.utc)


def classify_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve bonus-condition flags for every product version, learned from stored labels."""
    t = Tables(spark, tables_dir)
    return pc.classify(t.product, t.product_flag, None, "conditions")


def classify_product_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight product-type flags for every product version, learned from stored labels."""
    t = Tables(spark, tables_dir)
    return pc.classify(t.product, t.product_flag, None, "types")


FINGERPRINT_COLUMNS = ("options_count", "options_set_hash")


def load_products(spark: SparkSession, tables_dir: str, run_ts=RUN_TS, state_root: str | None = None,
                  which: str = "all", skip_classify: bool = False,
                  join_ways: DataFrame | None = None, pages: DataFrame | None = None,
                  state: dict[str, DataFrame] | None = None,
                  landed: dict[str, DataFrame] | None = None) -> tuple[RunFolder, DataFrame]:
    """Whole product load: page log -> landings -> product and option history ->
    fingerprints -> sign-up channels -> flags for new versions.

    Every next table is written to a new run folder and read back before it is
    used.  ``state`` holds the previous run's tables (``snapshots.finished_tables``):
    ``product``, ``product_option`` and ``product_flag`` (default: the stored ones), ``base_landing`` and ``option_landing`` (default: start
    from scratch), to which new records are added.  ``pages`` defaults to the stored page log.  ``join_ways`` is the stored channel table; without one, the
    channel rows of the versions already stored are derived from their ``join_way``
    lists.  ``landed`` holds landings of earlier loads that stay where they are: this load writes only
    its own new rows and reads both together.  Returns the run folder and the audit counts (stage, action, rows).
    """
    t = Tables(spark, tables_dir)
    state = state or {}
    stored_product = state.get("product", t.product)
    known = [c for c in FINGERPRINT_COLUMNS if c in stored_product.columns]
    fingerprints = stored_product.select("id", *[F.col(c).alias(f"_{c}") for c in known])
    stored_product = stored_product.drop(*[c for c in FINGERPRINT_COLUMNS if c in stored_product.columns])
    stored_option = state.get("product_option", t.product_option)
    stored_flag = state.get("product_flag", t.product_flag)
    run = RunFolder(spark, state_root, "products")
    pages = t.product_pages if pages is None else pages
    if which in ("deposit", "saving"):
        pages = pages.where(F.col("product_type") == which.upper())
    base, options_landed = (
        run.write(name, land(pages) if name not in state else state[name].unionByName(land(pages, state[name])))
        for name, land in (("base_landing", pl.base_landing), ("option_landing", pl.option_landing))) if landed is None else (
        landed[name].unionByName(run.write(name, land(pages, landed[name]))) if name in landed else run.write(name, land(pages))
        for name, land in (("base_landing", pl.base_landing), ("option_landing", pl.option_landing)))
    latest = pl.latest_versions(base)
    product = mg.number_inserted(pl.scd2_products(stored_product, latest, run_ts), stored_product, pl.BUSINESS_KEY)
    product = mg.check_unique_ids(run.write("product_history", product))
    matched = pl.match_options(options_landed, product)
    option = mg.number_inserted(pl.scd2_options(stored_option, pl.latest_options(matched), run_ts), stored_option,
                                ("product_id", "save_trm", "intr_rate_type", "rsrv_type"))
    option = mg.check_unique_ids(run.write("product_option_history", option))
    fp = pd_.fingerprint_text(option.where(F.col("is_current"))).select("product_id", "options_count", "options_set_hash")
    cur = product.where(F.col("is_current")).select("id").join(fp.withColumnRenamed("product_id", "id"), "id", "left")
    cur = cur.select("id", F.coalesce(F.col("options_count"), F.lit(0)).cast("bigint").alias("options_count"),
                     "options_set_hash")
    final = product.drop("action").join(cur, "id", "left")
    if known:  # versions closed before keep the fingerprint they had while current
        final = final.join(fingerprints, "id", "left").withColumns(
            {c: F.when(F.col("is_current"), F.col(c)).otherwise(F.col(f"_{c}")) for c in known}).drop(*[f"_{c}" for c in known])
    run.write("product", final)
    new_versions = product.where(F.col("action") == "inserted")
    stored_ways = join_ways if join_ways is not None else pd_.channel_rows(product.where(F.col("action") != "inserted"))
    run.write("product_join_way", pd_.replace_join_ways(stored_ways, new_versions, run_ts))
    counts = [product.groupBy(F.lit("product").alias("stage"), "action").count(),
              option.groupBy(F.lit("product_option").alias("stage"), "action").count()]
    if not skip_classify:
        history = product.drop("action")
        cond = pc.classify(new_versions, stored_flag, history, "conditions")
        types = pc.classify(new_versions, stored_flag, history, "types")
        stamp = F.lit(run_ts).cast("timestamp")
        fresh = (cond.withColumnRenamed("error", "condition_error")
                 .join(types.withColumnRenamed("error", "type_error"), "product_id")
                 .withColumn("created_at", stamp).withColumn("updated_at", stamp))
        flags = stored_flag.join(fresh.select("product_id"), "product_id", "left_anti") \
                           .unionByName(fresh.select(*stored_flag.columns))
        written = run.write("product_flag", flags)
        new_flags = written.join(new_versions.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        counts.append(new_flags.groupBy(
            F.lit("classification").alias("stage"),
            F.when(F.col("condition_error") | F.col("type_error"), F.lit("failed"))
             .otherwise(F.lit("succeeded")).alias("action")).count())
    else:
        run.write("product_flag", stored_flag)
    run.write("product_option", option.drop("action"))
    run.write("bank", t.bank)  # so that searches can read the run's folder
    run.finish()
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return run, out.withColumnRenamed("count", "rows")


def refresh_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole product load; returns (table, path, rows) of the written snapshot."""
    run, _ = load_products(spark, tables_dir)
    return run.summary()


def product_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit counts of one product load: versions, options and classifications by action."""
    run, counts = load_products(spark, tables_dir)
    return counts
