"""Streaming landing equals the batch landing; restarts add nothing; distributed
positions equal a plain row number."""

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlake.operators import policy_landing as pl
from feedlake.operators import product_landing as prl
from feedlake.operators.ordering import positions
from feedlake.streaming import landing_stream as ls


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_policy_stream_equals_batch_and_restarts_cleanly(spark, sf001, scratch_dir):
    pages = spark.read.parquet(os.path.join(sf001, "policy_pages.parquet"))
    batch = pl.landing_from_pages(pages)
    first = ls.land_policy_stream(spark, sf001, scratch_dir)
    assert _rows(first) == _rows(batch)
    again = ls.land_policy_stream(spark, sf001, scratch_dir)  # resumes from the checkpoint
    assert _rows(again) == _rows(batch)


def test_stream_over_a_folder_table_in_several_micro_batches(spark, sf001, scratch_dir):
    pages = spark.read.parquet(os.path.join(sf001, "policy_pages.parquet"))
    tables = os.path.join(scratch_dir, "tables")
    # Newest pages in the first files, so later micro-batches bring earlier arrivals.
    pages.repartitionByRange(4, F.col("ingested_at").desc()).write.parquet(os.path.join(tables, "policy_pages.parquet"))
    got = ls.land_policy_stream(spark, tables, os.path.join(scratch_dir, "out"))
    assert _rows(got) == _rows(pl.landing_from_pages(pages))


def test_out_of_order_arrivals_keep_the_earliest(spark, sf001, scratch_dir):
    pages = spark.read.parquet(os.path.join(sf001, "policy_pages.parquet"))
    from feedlake.sources import feed_pages
    recs = feed_pages.policy_records(pages).select(*pl.LANDING_COLUMNS, "position")
    path = os.path.join(scratch_dir, "arrivals")
    late = recs.where(F.to_date("ingested_at") >= "2024-03-11")
    early = recs.where(F.to_date("ingested_at") < "2024-03-11")
    for part in (late, early, late):  # newest pages first, then a replay
        ls.append_earlier(spark, part, path, pl.LANDING_KEY, ls.POLICY_ORDER)
    got = ls.landed(spark, path, pl.LANDING_KEY, ls.POLICY_ORDER).select(*pl.LANDING_COLUMNS)
    assert _rows(got) == _rows(pl.landing_from_pages(pages))


def test_product_stream_equals_batch(spark, sf001, scratch_dir):
    pages = spark.read.parquet(os.path.join(sf001, "product_pages.parquet"))
    want = (prl.base_landing(pages).select(F.lit("base").alias("kind"), *prl.LANDING_KEY, "run_ts")
            .unionByName(prl.option_landing(pages).select(F.lit("option").alias("kind"), *prl.LANDING_KEY, "run_ts")))
    assert _rows(ls.land_product_stream(spark, sf001, scratch_dir)) == _rows(want)


def test_positions_match_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), rnd.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(5)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = positions(df, order, groups=("g",), partitions=4).select("g", "id", "position")
    want = df.select("g", "id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("bigint"))
    assert _rows(got) == _rows(want)


def test_positions_stay_whole_with_columns_outside_the_order(spark):
    df = spark.range(200_000).select(F.xxhash64("id").alias("v"), "id", F.concat(F.lit("text "), "id").alias("other"))
    out = positions(df, [F.col("v").asc(), F.col("id").asc()])
    assert out.columns == ["v", "id", "other", "position"]
    assert tuple(out.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()) == (200_000, 200_000, 1, 200_000)
