"""Product operators on small hand-built rows, and trigram similarity values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedlake.functions import text as tx
from feedlake.operators import product_read as pd_

OPT = "id bigint, product_id bigint, save_trm int, intr_rate_type string, rsrv_type string, " \
      "intr_rate decimal(14,5), intr_rate2 decimal(14,5)"


def test_fingerprint_example(spark):
    opts = spark.createDataFrame([(1, 9, 12, "S", None, Decimal("2.0"), Decimal("5.5")),
                                  (2, 9, None, "M", "F", None, Decimal("3.0")),
                                  (3, 9, 6, "S", None, Decimal("0.5"), None)], OPT)
    r = pd_.fingerprint_text(opts).collect()[0]
    assert r.options_set_text == "6|S||.50000|;12|S||2.00000|5.50000;-1|M|F||3.00000"
    assert r.options_set_hash == "a5bac93e4e579dc1669866530b167fb2fadf00c883952dd338ef86462d6ecc77"
    assert r.options_count == 3


def test_rate_range_and_min_term(spark):
    opts = spark.createDataFrame([(1, 9, 6, "S", None, Decimal("1.0"), Decimal("6.0")),
                                  (2, 9, 12, "S", None, Decimal("0"), Decimal("3.0")),
                                  (3, 9, 24, "S", None, Decimal("2.0"), None)], OPT)
    r = pd_.rate_range(opts).collect()[0]
    assert (r.min_rate, r.max_rate) == (1.0, 6.0)
    r = pd_.rate_range(pd_.filter_min_term(opts, 12)).collect()[0]
    assert (r.min_rate, r.max_rate) == (2.0, 3.0)


def test_chips(spark):
    p = spark.createDataFrame([(1, None, "내·외국인 대상"), (2, "영업점,인터넷", "개인")],
                              "id bigint, join_way string, join_member string")
    lst = {r.id: r.c for r in p.select("id", pd_.chips("list").alias("c")).collect()}
    det = {r.id: r.c for r in p.select("id", pd_.chips("detail").alias("c")).collect()}
    assert lst[1] == ["방문없이 가입", "누구나 가입"] and det[1] == ["방문없이 가입"]
    assert lst[2] == ["누구나 가입"]


def test_rate_text(spark):
    df = spark.createDataFrame([(Decimal("2.5"),), (Decimal("3"),), (None,)], "r decimal(14,5)")
    assert [r[0] for r in df.select(pd_.rate_text(F.col("r"))).collect()] == ["2.5", "3.0", "-"]


@pytest.mark.parametrize("text,word,expected", [
    ("two words", "word", 4 / 11), ("청년 도약 자금", "청년", 3 / 9), ("", "!!", 0.0),
    ("모크 자유적금 특판 상품", "적금", 1 / 16), (None, "x", None)])
def test_trigram_similarity(spark, text, word, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(tx.trigram_similarity(F.col("t"), tx.trigrams(F.lit(word)))).collect()[0][0]
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_type_aliases():
    assert [pd_.product_type_of(v) for v in ("1", " 예금 ", "Deposits", "2", "적금", "saving", "all", "x")] == \
        ["DEPOSIT", "DEPOSIT", "DEPOSIT", "SAVING", "SAVING", "SAVING", None, None]


def test_replace_join_ways_keeps_other_versions(spark):
    run = dt.datetime(2024, 3, 26)
    stored = spark.createDataFrame(
        [(1, 0, "영업점", run, run), (2, 0, "인터넷", run, run), (2, 1, "스마트폰", run, run)],
        "product_id bigint, position int, join_way string, created_at timestamp, updated_at timestamp")
    new = spark.createDataFrame([(2, " 영업점 ,, 영업점,모집인 "), (3, None)], "id bigint, join_way string")
    got = sorted((r.product_id, r.position, r.join_way) for r in pd_.replace_join_ways(stored, new, run).collect())
    assert got == [(1, 0, "영업점"), (2, 0, "영업점"), (2, 1, "영업점"), (2, 2, "모집인")]
