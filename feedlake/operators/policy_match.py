"""Matching many people to the policies they can apply for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators import policy_read as pr
from feedlake.operators.dimensions import small
from feedlake.plans.snapshots import RunFolder

PROFILE = ("age", "marital", "income", "district_id", "education_id")
LOOK_AHEAD = 4  # offers of a district tried first for each match wanted
WIDEN = 8       # times as many are tried for those who need more


def _offers(policies: DataFrame, eligibility: DataFrame, link: DataFrame, as_of) -> DataFrame:
    """Open policies of every district with their conditions; ``place`` counts a district's by closing day, then id."""
    open_ = pr.with_status(policies.select("id", "apply_type", "apply_start", "apply_end"), as_of) \
              .where(F.col("status") == "OPEN").select(F.col("id").alias("policy_id"), "apply_type", "apply_end")
    districts = link.where(F.col("facet") == "region").select("policy_id", F.col("value_id").alias("district_id")).distinct()
    educations = link.where(F.col("facet") == "education").groupBy("policy_id") \
                     .agg(F.collect_set("value_id").alias("educations"))
    last_day = F.when(F.col("apply_type") == "PERIODIC", F.col("apply_end"))
    soonest = Window.partitionBy("district_id").orderBy(last_day.asc_nulls_last(), F.col("policy_id"))
    return (open_.join(eligibility, "policy_id").join(educations, "policy_id", "left").join(districts, "policy_id")
            .select("district_id", F.row_number().over(soonest).alias("place"), "policy_id", "apply_end", "marital_status", "age_min", "age_max",
                    "income_type", "income_min", "income_max", "restrict_education", "educations"))


def _suits() -> Column:
    """Whether an offer admits a profile."""
    marital = (F.col("marital_status").isNull() | F.col("marital_status").isin("ANY", "UNKNOWN")
               | (F.col("marital_status") == F.col("marital")))
    education = (~F.coalesce("restrict_education", F.lit(False))
                 | F.array_contains("educations", F.col("education_id")))
    return marital & education & pr.age_predicate(F.col("age")) & pr.income_predicate(F.col("income"), F.col("income"))


def _same_profile() -> Column:
    """Whether the rows ``l`` and ``r`` of a join have equal profiles."""
    same = F.lit(True)
    for c in PROFILE:
        same = same & F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    return same


def _first_matches(profiles: DataFrame, offers: DataFrame, per_person: int) -> DataFrame:
    """The first ``per_person`` of ``offers`` that admit each profile; one row without policy if none does."""
    in_district = F.col("l.district_id") == F.col("r.district_id")
    by_place = Window.partitionBy(*PROFILE).orderBy("place")
    return (profiles.alias("l").join(offers.alias("r"), in_district & _suits(), "left")
            .select(*[F.col(f"l.{c}") for c in PROFILE], "place", "policy_id", "apply_end")
            .withColumn("rank", F.row_number().over(by_place)).where(F.col("rank") <= per_person).drop("place"))


def match_people(people: DataFrame, policies: DataFrame, eligibility: DataFrame, link: DataFrame,
                 as_of, per_person: int = 10) -> DataFrame:
    """The ``per_person`` open policies each person is eligible for that close soonest.

    ``people`` has a ``person_id`` and the ``PROFILE`` columns: age in years, marital status
    (SINGLE or MARRIED), yearly income in the unit of the policies' bounds, and the ids of the
    district and education level.  A missing value meets only policies that do not test it; a
    person without district meets none.  Returns ``person_id, rank, policy_id, apply_end``;
    periodic policies come first by their last day, then all others, ties by id.

    People with equal profiles have equal matches, so policies are matched to distinct profiles.
    A profile is tried with the first few offers of its district; only those left with too few
    matches are tried with more, so a task never sorts all the policies that a profile could have.
    """
    folder = RunFolder(people.sparkSession, label="matches")
    offers = folder.write("offers", _offers(policies, eligibility, link, as_of))
    waiting, tried, found = people.select(*PROFILE).distinct(), LOOK_AHEAD * per_person, None
    while True:
        best = folder.write(f"best_{tried}", _first_matches(waiting, small(offers.where(F.col("place") <= tried)), per_person))
        full = best.where((F.col("rank") == per_person) & F.col("policy_id").isNotNull())
        more = offers.where(F.col("place") == tried + 1).select("district_id")
        short = best.where("rank = 1").select(*PROFILE).join(more, "district_id", "left_semi")
        waiting = folder.write(f"waiting_{tried}", short.alias("l").join(full.alias("r"), _same_profile(), "left_anti"))
        last = waiting.isEmpty()
        if not last:
            best = best.alias("l").join(waiting.alias("r"), _same_profile(), "left_anti")
        found = found.unionByName(best) if found else best
        if last:
            break
        tried *= WIDEN
    found = found.where("policy_id IS NOT NULL")
    return people.alias("l").join(found.alias("r"), _same_profile()).select("person_id", "rank", "policy_id", "apply_end")
