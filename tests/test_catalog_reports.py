"""Catalog reports against plain Python over the stored tables."""

import datetime as dt
import os

import pytest

from feedlake.plans import catalog_reports
from feedlake.plans.snapshots import RunFolder


def test_covered_nodes_end_in_loops(spark, scratch_dir):
    tree = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 7), (7, 6), (8, 99)], "id long, parent_id long")
    out = catalog_reports.covered_nodes(tree, RunFolder(spark, scratch_dir), "tree").collect()
    want = {(a, b) for a in range(1, 6) for b in range(a, 6)} | {(6, 6), (6, 7), (7, 6), (7, 7), (8, 8)}
    assert {tuple(r) for r in out} == want and len(out) == len(want)
