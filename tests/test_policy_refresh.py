"""The whole policy load over several runs: resuming from the previous run's landing and
current state gives the same landing as one run over the whole log."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedlake.operators import policy_landing as pl
from feedlake.plans import policy_refresh
from feedlake.plans.snapshots import RunFolder, finished_tables


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_two_runs_equal_one(spark, sf001, scratch_dir):
    pages = spark.read.parquet(os.path.join(sf001, "policy_pages.parquet"))
    cutoff = dt.datetime(2024, 3, 18, tzinfo=dt.timezone.utc)
    first, _ = policy_refresh.load_policies(spark, sf001, run_ts=cutoff, state_root=scratch_dir,
                                            pages=pages.where(F.col("ingested_at") < F.lit(cutoff)))
    landing1 = spark.read.parquet(first.written["policy_landing"])
    current1 = spark.read.parquet(first.written["policy_current"])
    second, counts = policy_refresh.load_policies(spark, sf001, state_root=scratch_dir, landing=landing1,
                                                  current=current1)
    landing2 = spark.read.parquet(second.written["policy_landing"])
    assert _rows(landing2, pl.LANDING_COLUMNS) == _rows(pl.landing_from_pages(pages), pl.LANDING_COLUMNS)
    # Every landed policy has exactly one current-state row, and the new run saw only the
    # pages the first run had not landed.
    current2 = spark.read.parquet(second.written["policy_current"])
    assert current2.count() == current2.select("policy_id").distinct().count() == \
        landing2.select("policy_id").distinct().count()
    landed_now = {tuple(r) for r in counts.where("stage = 'landing'").select("rows").collect()}
    assert landed_now == {(landing2.count() - landing1.count(),)}
    # Running the second load again over the same state lands nothing new.
    third, counts3 = policy_refresh.load_policies(spark, sf001, state_root=scratch_dir, landing=landing2,
                                                  current=current2)
    assert spark.read.parquet(third.written["policy_landing"]).count() == landing2.count()


def test_audit_counts_agree_with_written_tables(spark, sf001, scratch_dir):
    run, counts = policy_refresh.load_policies(spark, sf001, state_root=scratch_dir)
    c = {}
    for r in counts.collect():
        c.setdefault(r.stage, {})[r.action] = r.rows

    def rows(name):
        return spark.read.parquet(run.written[name]).count()

    assert c["landing"]["inserted"] == rows("policy_landing")
    assert sum(c["current"].values()) == rows("policy_current")
    assert sum(c["changed"].values()) == rows("policy_changed")
    assert sum(c["policy_core"].values()) == rows("policy_core") == sum(c["status"].values())
    assert c["policy_core"].get("inserted", 0) == c["changed"].get("new", 0)
    assert sum(c["policy_eligibility"].values()) == rows("policy_eligibility")
    links = c["policy_link"]
    assert links.get("inserted", 0) + links.get("kept", 0) == rows("policy_link")


def test_a_stopped_run_cannot_be_read_as_finished(spark, scratch_dir):
    run = RunFolder(spark, scratch_dir)
    run.write("policy_core", spark.range(1))
    with pytest.raises(AnalysisException):
        finished_tables(spark, run.path)
    run.finish()
    assert finished_tables(spark, run.path)["policy_core"].count() == 1
