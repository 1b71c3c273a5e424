"""Distributed feed fetch against a made-up in-memory feed: page counts, walking a feed
with no count, the end page, and retries of failed calls."""

import json
import os
import sys

import pytest
from pyspark import cloudpickle

from feedlake.sources import fetch

# Ship this module to the Python workers by value, so they need not import the tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeFeed:
    """A made-up feed: policy pages advertise their count; product pages do not, and end
    with an empty list.  The first call for every page fails, to exercise retries."""

    def __init__(self, policies: int, products: int):
        self.policies, self.products = policies, products
        self.calls = {}

    def __call__(self, url, params):
        key = (url, json.dumps(params, sort_keys=True))
        self.calls[key] = self.calls.get(key, 0) + 1
        if self.calls[key] == 1:
            raise OSError("connection reset")
        if "policies" in url:
            page, size = int(params["pageNum"]), int(params["pageSize"])
            ids = range((page - 1) * size, min(page * size, self.policies))
            return 200, json.dumps({"result": {"paging": {"totCount": self.policies, "pageSize": size},
                                               "youthPolicyList": [{"plcyNo": str(i)} for i in ids]}})
        page = int(params["pageNo"])
        items = [{"fin_prdt_cd": f"P{page}-{i}"} for i in range(2)] if page <= self.products else []
        return 200, json.dumps({"result": {"now_page_no": page, "baseList": items, "optionList": []}})


def _feeds():
    return [fetch.Feed("youth", "https://feed.invalid/policies", "policy"),
            fetch.Feed("deposit", "https://feed.invalid/products", "product", {}, "pageNo", "pageSize", "DEPOSIT")]


def test_counted_and_walked_feeds(spark, scratch_dir):
    pages = fetch.fetch_pages(spark, _feeds(), FakeFeed(policies=250, products=3),
                              os.path.join(scratch_dir, "stage"), page_size=100, pause=0.0).collect()
    got = sorted((r.feed, r.page_no, r.http_status) for r in pages)
    # Three policy pages (250 records, 100 a page); product pages 1-3 and the empty page 4.
    assert got == [("deposit", p, 200) for p in (1, 2, 3, 4)] + [("youth", p, 200) for p in (1, 2, 3)]
    policy_ids = sorted(int(x["plcyNo"]) for r in pages if r.feed == "youth"
                        for x in json.loads(r.payload)["result"]["youthPolicyList"])
    assert policy_ids == list(range(250))


def test_end_page_caps_both_kinds(spark, scratch_dir):
    pages = fetch.fetch_pages(spark, _feeds(), FakeFeed(policies=500, products=9),
                              os.path.join(scratch_dir, "stage"), page_size=100, end_page=2, pause=0.0).collect()
    assert sorted((r.feed, r.page_no) for r in pages) == [("deposit", 1), ("deposit", 2), ("youth", 1), ("youth", 2)]


def test_logs_mask_request_keys(spark, scratch_dir):
    # A made-up API key in the request parameters must not reach the stored log.
    feeds = [fetch.Feed("youth", "https://feed.invalid/policies", "policy", {"apiKeyNm": "made-up-key-123"})]
    pages = fetch.fetch_pages(spark, feeds, FakeFeed(policies=50, products=0), os.path.join(scratch_dir, "stage"),
                              page_size=100, pause=0.0)
    log = fetch.as_policy_log(pages, "run1").collect()
    assert log and all("made-up-key-123" not in r.query_params for r in log)
    assert all(json.loads(r.query_params)["apiKeyNm"] == "***" for r in log)


class OddFeed:
    """A made-up feed of two full pages without paging numbers; ``bad`` pages always answer with an error."""

    def __init__(self, bad=()):
        self.bad = bad

    def __call__(self, url, params):
        page = int(params["pageNum"])
        if page in self.bad:
            return 500, json.dumps({"error": "made up"})
        return 200, json.dumps({"result": {"youthPolicyList": [{"plcyNo": str(page)}] if page < 3 else []}})


def test_feed_without_paging_numbers_is_walked_to_its_end(spark, scratch_dir):
    feeds = [fetch.Feed("youth", "https://feed.invalid/policies", "policy", {"apiKeyNm": "made-up-key-123"})]
    stage = os.path.join(scratch_dir, "stage")
    pages = fetch.fetch_pages(spark, feeds, OddFeed(), stage, pause=0.0).collect()
    assert sorted(r.page_no for r in pages) == [1, 2, 3]
    assert "made-up-key-123" not in str(spark.read.parquet(stage + "/first_pages").collect())


def test_lasting_error_stops_the_fetch(spark, scratch_dir):
    feeds = [fetch.Feed("youth", "https://feed.invalid/policies", "policy")]
    with pytest.raises(Exception, match="status 500"):
        fetch.fetch_pages(spark, feeds, OddFeed(bad=(2,)), os.path.join(scratch_dir, "stage"), attempts=2, pause=0.0).collect()


def test_pages_are_passed_on_before_all_are_fetched():
    # Made-up pages of a quarter of the text that a task may hold.
    taken = []
    rows = ({"page_no": n, "payload": "x" * (fetch.HELD_TEXT // 4)} for n in range(20) if not taken.append(n))
    frames = fetch._frames(rows)
    assert len(next(frames)) == 4 and taken == [0, 1, 2, 3]
    assert sum(map(len, frames)) == 16
