"""The whole product load over two weekly runs: one current version per key, validity
intervals that abut, unique version ids, and flags only for the versions a run inserts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feedlake.plans import product_enrich


def test_two_runs_keep_history_consistent(spark, sf001, scratch_dir):
    pages = spark.read.parquet(os.path.join(sf001, "product_pages.parquet"))
    first_ts = dt.datetime(2024, 3, 12, tzinfo=dt.timezone.utc)
    first, _ = product_enrich.load_products(spark, sf001, run_ts=first_ts, state_root=scratch_dir,
                                            skip_classify=True,
                                            pages=pages.where(F.col("ingested_at") < F.lit(first_ts)))
    state = {"product": spark.read.parquet(first.written["product"]),
             "product_option": spark.read.parquet(first.written["product_option_history"]).drop("action")}
    second, counts = product_enrich.load_products(spark, sf001, state_root=scratch_dir, state=state)
    product = spark.read.parquet(second.written["product"]).collect()

    assert len({r.id for r in product}) == len(product)
    versions = {}
    for r in product:
        versions.setdefault((r.product_type, r.ext_source, r.ext_id), []).append(r)
    for key, rows in versions.items():
        rows.sort(key=lambda r: r.valid_from_ts)
        assert [r.is_current for r in rows].count(True) == 1, key
        assert rows[-1].is_current and rows[-1].valid_to_ts is None, key
        for older, newer in zip(rows, rows[1:]):
            assert older.valid_to_ts == newer.valid_from_ts, key

    options = spark.read.parquet(second.written["product_option_history"])
    key = [F.col("product_id"), F.coalesce("save_trm", F.lit(-1)), F.coalesce("intr_rate_type", F.lit("")),
           F.coalesce("rsrv_type", F.lit(""))]
    assert options.where("is_current").groupBy(*key).count().where("count > 1").count() == 0

    inserted = {r.id for r in spark.read.parquet(second.written["product_history"]).where("action = 'inserted'")
                .collect()}
    flagged = {r.product_id for r in spark.read.parquet(second.written["product_flag"]).collect()}
    stored = {r.product_id for r in spark.read.parquet(os.path.join(sf001, "product_flag.parquet")).collect()}
    assert flagged == stored | inserted
    classified = sum(r.rows for r in counts.where("stage = 'classification'").collect())
    assert classified == len(inserted)
