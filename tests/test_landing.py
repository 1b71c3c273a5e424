"""Landing: canonical hashes, record extraction, first arrival, rejects, idempotent reruns."""

import datetime as dt
import hashlib
import json
import os

from pyspark.sql import functions as F

from feedlake.functions import json as js
from feedlake.operators import policy_landing as pl
from feedlake.sources import feed_pages

PAGE_COLS = "ingest_id string, ingested_at timestamp, page_no int, page_size int, base_url string, " \
            "query_params string, http_status int, payload string"


def _pages(spark, rows):
    base = [(r[0], r[1], r[2], 100, "u", "{}", r[3], r[4]) for r in rows]
    return spark.createDataFrame(base, PAGE_COLS)


def _ts(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def test_hash_ignores_view_keys_and_key_order(spark):
    df = spark.createDataFrame([('{"plcyNo":"501","inqCnt":"7","plcyNm":"A"}',),
                                ('{"plcyNm":"A","inqCnt":"99","plcyNo":"501"}',)], "t string")
    m = js.as_object(js.parse_object(F.col("t")))
    got = {r[0] for r in df.select(js.content_hash(m, js.POLICY_VOLATILE_KEYS)).collect()}
    assert got == {"b3a8d16ea40113f8312dd7c67ed094cb42baa0281c8858c501f7b6f6d52ecc71"}


def test_canonical_json_matches_python(spark):
    # Made-up records with nested values, numbers, nulls, Hangul and control characters.
    docs = [{"b": "가나\u001f\n\"", "a": 2.0, "c": [1.5, "x", None, {"z": 1, "y": 2}], "d": None, "e": 0},
            {"plcyNo": "1", "n": 80000000, "t": True, "s": "a\\u001Fb", "k": "한"}]
    df = spark.createDataFrame([(json.dumps(d, ensure_ascii=False),) for d in docs], "t string")
    m = js.as_object(js.parse_object(F.col("t")))
    got = [r[0] for r in df.select(js.canonical_json(m)).collect()]
    want = [json.dumps(d, sort_keys=True, separators=(",", ":"), ensure_ascii=False) for d in docs]
    assert got == want


def test_records_envelopes_items_and_rejects(spark):
    good = {"result": {"youthPolicyList": [{"plcyNo": "1", "plcyNm": "A"}, 3, {"plcyNm": "keyless"}]}}
    rootless = {"youthPolicyList": [], "items": [{"plcyNo": "2"}, 3]}
    rows = [
        ("p1", _ts(1), 1, 200, json.dumps(good)),
        ("p2", _ts(1), 2, 200, json.dumps(rootless)),
        ("p3", _ts(1), 3, 500, '{"error": "x"}'),
        ("p4", _ts(1), 4, 200, '{"result": {"youthPolicyList": [{"plcyNo": "9", "plcyNo": "9"}]}}'),
        ("p5", _ts(1), 5, 200, '{"result": {"youthPolicyList": []}}'),
        ("p6", _ts(1), 6, 200, '{"result": {"youthPolicyList": [{"plcyNo": nul'),
        # Records at the root while the result envelope has none: nothing lands.
        ("p7", _ts(1), 7, 200, json.dumps({"result": {"paging": {}}, "youthPolicyList": [{"plcyNo": "8"}]})),
    ]
    pages = _pages(spark, rows)
    recs = feed_pages.policy_records(pages).select("policy_id", "raw_ingest_id", "position").collect()
    assert sorted(tuple(r) for r in recs) == [("1", "p1", 0), ("2", "p2", 0)]
    rej = feed_pages.rejected_policy_records(pages).collect()
    assert sorted(tuple(r) for r in rej) == [("p1", "no_key", 2), ("p3", "http_status", None),
                                            ("p4", "bad_json", None), ("p5", "no_list", None),
                                            ("p6", "bad_json", None), ("p7", "no_list", None)]


def test_first_arrival_and_content_a_b_a(spark):
    def page(name):
        return json.dumps({"result": {"youthPolicyList": [{"plcyNo": "7", "plcyNm": name}]}})
    pages = _pages(spark, [("a1", _ts(1), 1, 200, page("A")), ("b", _ts(2), 1, 200, page("B")),
                           ("a2", _ts(3), 1, 200, page("A")), ("a1", _ts(1), 1, 200, page("A"))])
    landing = pl.landing_from_pages(pages)
    rows = sorted((r.raw_ingest_id, r.ingested_at) for r in landing.collect())
    assert [r[0] for r in rows] == ["a1", "b"]
    latest = pl.latest_records(landing).collect()
    assert latest[0].raw_ingest_id == "b"
    # Landing the same pages again adds nothing.
    assert pl.landing_from_pages(pages, landing).count() == 0


def _python_landing(path):
    """Brute-force landing in plain Python over the stored page log."""
    import pyarrow.parquet as pq
    drop = set(js.POLICY_VOLATILE_KEYS)
    best = {}
    for r in pq.read_table(path).to_pylist():
        if r["http_status"] != 200:
            continue
        try:
            doc = json.loads(r["payload"], object_pairs_hook=_no_dupes)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        root = doc["result"] if isinstance(doc.get("result"), dict) else doc
        items = root.get("youthPolicyList") if isinstance(root.get("youthPolicyList"), list) else None
        if not items:
            items = root.get("items") if isinstance(root.get("items"), list) else []
        for pos, it in enumerate(items):
            if not isinstance(it, dict) or it.get("plcyNo") is None:
                continue
            text = json.dumps({k: v for k, v in it.items() if k not in drop}, sort_keys=True,
                              separators=(",", ":"), ensure_ascii=False)
            key = (str(it["plcyNo"]), hashlib.sha256(text.encode()).hexdigest())
            arrival = (r["ingested_at"], r["page_no"], pos)
            if key not in best or arrival < best[key][0]:
                best[key] = (arrival, r["ingest_id"])
    return {k: v[1] for k, v in best.items()}


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def test_landing_equals_brute_force(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "policy_pages.parquet"))
    got = {(r.policy_id, r.record_hash): r.raw_ingest_id for r in pl.landing_from_pages(pages).collect()}
    assert got == _python_landing(os.path.join(sf001, "policy_pages.parquet"))


def test_expiry_boundary(spark):
    run = dt.datetime(2024, 3, 26, tzinfo=dt.timezone.utc)
    landing = spark.createDataFrame(
        [("a", "h", "{}", "i", 1, run - dt.timedelta(days=14)),
         ("b", "h", "{}", "i", 1, run - dt.timedelta(days=14, seconds=1))],
        "policy_id string, record_hash string, raw_json string, raw_ingest_id string, page_no int, ingested_at timestamp")
    cur = {r.policy_id: r.is_active for r in pl.refresh_current(landing, run, lookback_hours=24).collect()}
    assert cur == {"a": True, "b": False}


def test_run_counts_count_well_formed_pages_without_records(spark):
    rows = [("a", _ts(4, 1), 1, 200, json.dumps({"result": {"youthPolicyList": [{"plcyNo": "1"}, {"plcyNo": "2"}]}})),
            ("b", _ts(4, 1), 2, 200, json.dumps({"result": {"youthPolicyList": []}})),
            ("c", _ts(4, 1), 3, 500, '{"error": "x"}'),
            ("d", _ts(4, 1), 4, 200, '{"result": {"youthPolicyList": [{"plcyNo": "3"'),
            ("b", _ts(4, 1), 2, 200, json.dumps({"result": {"youthPolicyList": []}}))]
    got = [tuple(r) for r in pl.run_counts(_pages(spark, rows)).collect()]
    assert got == [(dt.date(2024, 3, 4), 5, 2, 2, 2, 2)]


def test_lookback_prunes_a_date_partitioned_log(spark, sf001, scratch_dir):
    import contextlib
    import io

    from feedlake.sources import fetch
    pages = spark.read.parquet(os.path.join(sf001, "policy_pages.parquet"))
    fetch.append_log(pages, os.path.join(scratch_dir, "log"))
    log = spark.read.parquet(os.path.join(scratch_dir, "log"))
    run = dt.datetime(2024, 3, 26, tzinfo=dt.timezone.utc)
    landing = pl.landing_from_pages(pages.where(F.col("ingested_at") < F.lit(dt.datetime(2024, 3, 18))))
    pending = pl.pending_pages(log, landing, run, lookback_hours=48)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        pending.explain("formatted")
    assert "PartitionFilters: [isnotnull(ingest_date" in plan.getvalue()
    flat = pl.pending_pages(pages, landing, run, lookback_hours=48)
    assert sorted(r.ingest_id for r in pending.collect()) == sorted(r.ingest_id for r in flat.collect())
