"""The filter audit against filters applied one after another to made-up documents."""

import re
from collections import Counter
from itertools import permutations

import pytest

from feedlake.llm import filter_orders, jobs

LONG = " ".join(f"w{k}" for k in range(120))
TEXTS = [LONG, LONG, LONG, None, "", "short text", " \t\n", "a " * 200, "ABC " * 150, LONG + " 50%", LONG + " A|B", "x" * 5000,
         " ".join(f"W{k}" for k in range(100)), " ".join(f"w{k % 80}" for k in range(100)), " ".join(f"w{k % 79}" for k in range(100)),
         "é\u00a0漢 " * 60, "\x1f ".join(f"é{k}" for k in range(110)), LONG.upper(), LONG.upper(), "short text"]


def _fails(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}


def _audit(rows, labels):
    """Rows (id, part, text) and labels (id, quality, toxic) to the audit, one order at a time."""
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    docs = [(i, part or "", _fails(text or "", any(i is not None and j is not None and j < i and (t or "") == (text or "") for j, _, t in rows)))
            for i, part, text in rows]
    out, totals = {}, Counter()
    for part in {p for _, p, _ in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[1] == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[2][name]]
                left = [d for d in left if not d[2][name]]
                totals[part, name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(d[2][name] for d in everyone) - len(gone),
                    sum(d[2][name] and sum(d[2].values()) == 1 for d in everyone),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone))
    return {(p, o, s): (*v, totals[p, o[s - 1]]) for (p, o, s), v in out.items()}


def _by_key(frame):
    rows = [tuple(r) for r in frame.collect()]
    found = {r[:3]: r[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_every_order_equals_filters_run_one_by_one(spark):
    rows = [(k * 3 % 20, [None, "", "en", "de"][k % 4], text) for k, text in enumerate(TEXTS)]
    rows += [(None, "en", LONG), (None, "en", "short text"), (5, "de", "one more under a used id"), (0, "de", LONG), (0, "en", LONG)]
    labels = [(k, k % 2, int(k % 3 == 0)) for k in range(0, 20, 2)] + [(3, 1, None), (3, 0, 1), (None, 1, 1), (99, 1, 1), (9, None, None)]
    # Extra columns named like those of the audit.
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 AS mask", "2 AS part", "3 AS first")
    kinds = filter_orders.document_kinds(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert _by_key(filter_orders.removals(kinds, "ABCDE")) == _audit(rows, labels)


def test_no_documents_and_too_many_filters(spark):
    nothing = spark.createDataFrame([], "doc_id long, lang string, text string")
    kinds = filter_orders.document_kinds(nothing, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_orders.removals(kinds, "ABCDE").count() == 0
    for names in ("ABCDEFGH", "AAB"):
        with pytest.raises(ValueError):
            filter_orders.removals(kinds, names)


def test_stored_documents(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("documents", "labels"))
    rows = [tuple(r) for r in docs.select("doc_id", "lang", "text").collect()]
    out = jobs.filter_orders(spark, odd_dir)
    assert out.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert _by_key(out) == _audit(rows, [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])
