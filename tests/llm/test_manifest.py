"""Proofs of a made-up table against trees built one hash at a time."""

import hashlib

import pytest

from feedlake.llm import manifest
from pyspark.sql import functions as F


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def _path(levels, place):
    for nodes in levels[:-1]:
        other = place ^ 1
        yield place % 2, nodes[other] if other < len(nodes) else ""
        place //= 2


def _proofs(rows):
    """(id, group, leaf, received) rows to (id, leaf, subroot, root, proof, folded root)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    trees = [_levels([r[2] for r in groups[name]]) for name in names]
    top = _levels([x[-1][0] for x in trees])
    for k, name in enumerate(names):
        for place, (row, _, leaf, folded) in enumerate(groups[name]):
            path = [*_path(trees[k], place), *_path(top, k)]
            for left, other in path:
                folded = _h(other, folded) if left else _h(folded, other)
            yield row, leaf, trees[k][-1][0], top[-1][0], "".join(x for _, x in path), folded


@pytest.mark.parametrize("span", [3, manifest.SPAN])
def test_proofs_lead_to_the_root_unless_a_row_changed(spark, span):
    # Group sizes around powers of two and of the stored span, one row alone, nulls and repeated rows.
    sizes = {None: 2, "": 1, "Z": 64, "a": 65, "é": 130, "漢": 3}
    rows = [(k, group, f"text {k}") for group, size in sizes.items() for k in range(size)] + [(None, "a", None), (5, "a", "text 5"), (5, "a", "other")]
    table = spark.createDataFrame(rows, "k long, kind string, value string").selectExpr("*", "1 AS tree", "2 AS place", "3 AS hash")
    hashed = table.withColumn("leaf", manifest.row_hash(F.col("k"), F.col("value"))).withColumn(
        "copy", F.when(F.col("k") % 10 == 3, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    stored = manifest.Manifest(hashed, group="kind", order="k", span=span)
    out = stored.proofs("copy").collect()
    want = _proofs([(k, g, _leaf(k, v), _h(_leaf(k, v)) if k is not None and k % 10 == 3 else _leaf(k, v)) for k, g, v in rows])
    got = [(r.k, r.leaf, r.subroot, r.root, r.siblings.hex(), r.folded_root) for r in out]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert all((r.folded_root == r.root) == (r.k is None or r.k % 10 != 3) for r in out)
    assert all(r.folded_root == r.root and r.tree == 1 and r.hash == 3 for r in stored.proofs().collect())


def test_tables_of_one_row_and_none(spark):
    one = spark.range(1).withColumn("leaf", manifest.row_hash(F.col("id"))).withColumn("g", F.lit(None).cast("string"))
    row = manifest.Manifest(one, group="g", order="id").proofs().first()
    assert row.root == row.subroot == row.leaf == row.folded_root == _leaf(0) and row.siblings == b""
    nothing = manifest.Manifest(one.where("id > 5"), group="g", order="id")
    assert nothing.root is None and nothing.proofs().count() == 0
