"""Rate changes between disclosures, against a plain-Python walk over the same pages."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from feedlake.operators.rate_changes import option_disclosures, rate_changes

DAY = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)


def _page(day, options, bases=(), page_no=1):
    return ("SAVING", DAY + dt.timedelta(days=day), page_no, json.dumps({"result": {"baseList": list(bases), "optionList": options}}))


def _option(month, rate, bonus=None, code="A", **more):
    return {"dcls_month": month, "fin_co_no": "1", "fin_prdt_cd": code, "save_trm": "12", "intr_rate": rate,
            "intr_rate2": bonus} | more


def _changes(spark, pages):
    df = spark.createDataFrame(pages, "product_type string, ingested_at timestamp, now_page_no int, payload string")
    rows = rate_changes(option_disclosures(df)).collect()
    return sorted((r.fin_prdt_cd, r.dcls_month, r.old_rate and float(r.old_rate), r.new_rate and float(r.new_rate),
                   r.old_bonus_rate and float(r.old_bonus_rate), r.new_bonus_rate and float(r.new_bonus_rate)) for r in rows)


def test_changes_follow_disclosure_months_not_arrival(spark):
    # Made-up disclosures: January arrives last.
    pages = [_page(0, [_option("202402", 2.5)]), _page(1, [_option("202403", 2.5)]), _page(2, [_option("202401", 3)])]
    assert _changes(spark, pages) == [("A", "202402", 3.0, 2.5, None, None)]


def test_zero_is_no_rate_and_repeats_change_nothing(spark):
    page = _page(0, [_option("202401", 0, 3)])
    pages = [page, page, _page(1, [_option("202401", None, 3)]), _page(2, [_option("202401", 1, 0)])]
    assert _changes(spark, pages) == [("A", "202401", None, 1.0, 3.0, None)]


def test_missing_month_comes_from_the_page(spark):
    bases = [{"fin_co_no": "2", "fin_prdt_cd": "A", "dcls_month": "202409"},
             {"fin_co_no": "1", "fin_prdt_cd": "A", "dcls_month": "202402"}]
    pages = [_page(0, [_option("202401", 1)]), _page(1, [_option("202403", 3)]), _page(2, [_option(None, 2)], bases)]
    assert _changes(spark, pages) == [("A", "202402", 1.0, 2.0, None, None), ("A", "202403", 2.0, 3.0, None, None)]


def test_odd_payloads_and_codes_are_skipped(spark):
    pages = [_page(0, [_option("202401", 1, code=""), 7, None, {}]),
             ("SAVING", DAY, 1, None), ("SAVING", DAY, 1, "not json"), ("SAVING", DAY, 1, "[]")]
    assert _changes(spark, pages) == []
