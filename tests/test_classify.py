"""Learned product flags: accuracy on a held-out fifth of labelled versions chosen by id."""

import os

import pytest
from pyspark.sql import functions as F

from feedlake.operators import product_classify as pc


@pytest.mark.parametrize("kind,columns,error_col", [
    ("conditions", pc.CONDITION_COLUMNS, "condition_error"), ("types", pc.TYPE_COLUMNS, "type_error")])
def test_held_out_accuracy(spark, kind, columns, error_col):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    products = spark.read.parquet(os.path.join(root, "product.parquet"))
    flags = spark.read.parquet(os.path.join(root, "product_flag.parquet"))
    held = F.col("id") % 5 == 0
    pred = pc.classify(products.where(held), flags, products.where(~held), kind)
    truth = flags.where(~F.col(error_col) & (F.col("product_id") % 5 == 0))
    j = pred.alias("a").join(truth.alias("b"), "product_id")
    acc = j.agg(*[F.avg((F.col(f"a.{c}") == F.col(f"b.{c}")).cast("double")).alias(c) for c in columns]).first()
    values = [acc[c] for c in columns]
    assert sum(values) / len(values) >= 0.9
    assert min(values) >= 0.8


def test_blank_conditions_skip_the_model(spark, sf001):
    products = spark.read.parquet(os.path.join(sf001, "product.parquet"))
    flags = spark.read.parquet(os.path.join(sf001, "product_flag.parquet"))
    blank = products.limit(3).withColumn("spcl_cnd", F.when(F.col("id") % 2 == 0, F.lit(" - ")).otherwise(F.lit("없음")))
    out = pc.classify(blank, flags, products, "conditions").collect()
    assert all(not any(r[c] for c in pc.CONDITION_COLUMNS) and not r.error for r in out)
