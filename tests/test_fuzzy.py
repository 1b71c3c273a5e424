"""Fuzzy search jobs against a plain-Python trigram similarity and substring test."""

import os
import re

import pyarrow.parquet as pq
import regex

from feedlake.plans import policy_reads, product_reads


def grams(text):
    if text is None:
        return None
    out = set()
    for w in regex.findall(r"[\p{L}\p{Nd}]+", text.lower()):
        padded = "  " + w + " "
        out.update(padded[i:i + 3] for i in range(len(padded) - 2))
    return out


def similarity(text, word):
    a, b = grams(text), grams(word)
    if a is None:
        return None
    if not a or not b:
        return 0.0
    return len(a & b) / len(a | b)


def contains(text, word):
    """Case-insensitive containment with '%' and '_' as wildcards."""
    if text is None:
        return False
    pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in word.lower())
    return re.search(pattern, text.lower(), re.S) is not None


def matches(rows, cols, words, threshold):
    out = {}
    for r in rows:
        for w in words:
            sims = [similarity(r[c], w) for c in cols]
            if any(s is not None and s >= threshold for s in sims) or any(contains(r[c], w) for c in cols):
                known = [s for s in sims if s is not None]
                out[(w, r["id"])] = max(known) if known else None
    return out


def _close(got, want):
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-9, (k, got[k], v)


def test_policy_fuzzy_search(spark, sf001):
    words = ("청년 주거", "월세", "Zx%")
    rows = pq.read_table(os.path.join(sf001, "policy_core.parquet")).to_pylist()
    want = matches(rows, ("title", "summary_raw", "description_raw"), words, 0.1)
    got_rows = policy_reads.policy_fuzzy_search(spark, sf001, words).collect()
    _close({(r.word, r.id): r.score for r in got_rows}, want)
    # Ranks: CLOSED last, then score descending, then id; 1..n within each word.
    status = {r["id"]: r["status"] for r in rows}
    for w in words:
        ranked = sorted((r for r in got_rows if r.word == w), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        keys = [(status[r.id] == "CLOSED", -(r.score or 0.0), r.id) for r in ranked]
        assert keys == sorted(keys)


def test_product_fuzzy_search(spark, sf001):
    words = ("적금", "청년 정기", "ab_")
    rows = pq.read_table(os.path.join(sf001, "product.parquet")).to_pylist()
    want = matches(rows, ("fin_prdt_nm", "join_member", "etc_note"), words, 0.3)
    got = {(r.word, r.id): r.score for r in product_reads.product_fuzzy_search(spark, sf001, words).collect()}
    _close(got, want)


def test_fuzzy_on_odd_rows(spark, odd_dir):
    words = ("청년 주거", "월세", "Zx%")
    rows = pq.read_table(os.path.join(odd_dir, "policy_core.parquet")).to_pylist()
    want = matches(rows, ("title", "summary_raw", "description_raw"), words, 0.1)
    got = {(r.word, r.id): r.score for r in policy_reads.policy_fuzzy_search(spark, odd_dir, words).collect()}
    _close(got, want)
