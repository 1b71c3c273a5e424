"""Policy page jobs against the plain-Python statements in ``brute``: per-field
projections of the latest records, page metadata, rejects and run counts."""

import datetime as dt
import os

import pytest
from feedlake.sources import feed_pages

SCALES = ["sf001", "odd_dir"]


def _pages(folder):
    return os.path.join(folder, "policy_pages.parquet")


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(df):
    return {tuple(_utc(x) for x in r) for r in df.collect()}


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return request.getfixturevalue(request.param)


def test_entries_hold_the_records_and_the_rejects(spark):
    # Made-up pages: records with and without a key, a value that is no record, and pages that cannot be read.
    made = [(200, '{"items": [{"plcyNo": "a", "x": 2.0}, {"x": 1}, 7, {"plcyNo": null}]}'), (200, '{"result": {"youthPolicyList": [{"plcyNo": 5}]}}'),
            (500, '{"items": [{"plcyNo": "b"}]}'), (200, "{broken"), (200, '{"items": []}'), (None, None)]
    pages = spark.createDataFrame([(f"p{n}", dt.datetime(2024, 3, 1), n, *page) for n, page in enumerate(made)],
                                  "ingest_id string, ingested_at timestamp, page_no int, http_status int, payload string")
    entries = feed_pages.policy_entries(pages).localCheckpoint()
    assert sorted(entries.where("reason IS NULL").drop("reason").collect()) == sorted(feed_pages.policy_records(pages).collect())
    rejects = {(r.raw_ingest_id, r.reason, r.position) for r in entries.where("reason IS NOT NULL").collect()}
    assert rejects == {tuple(r) for r in feed_pages.rejected_policy_records(pages).collect()} and len(rejects) == 6
