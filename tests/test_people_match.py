import datetime as dt

from pyspark.sql import functions as F

from feedlake.operators import policy_match

DAY = dt.date(2024, 3, 15)


def _tables(spark):
    """100 always open policies in district 7, three in district 8; only every 40th admits people over 30."""
    ids = spark.range(100).select(F.format_string("p%02d", "id").alias("id"), (F.col("id") % 40 == 39).alias("any_age"), F.col("id").alias("no"))
    core = ids.select("id", F.lit("ALWAYS_OPEN").alias("apply_type"), F.lit(None).cast("date").alias("apply_start"),
                      F.lit(None).cast("date").alias("apply_end"))
    eligibility = ids.selectExpr("id AS policy_id", "'ANY' AS marital_status", "CAST(NULL AS int) AS age_min", "if(any_age, NULL, 30) AS age_max",
                                 "'ANY' AS income_type", "0L AS income_min", "0L AS income_max", "false AS restrict_education")
    link = ids.selectExpr("id AS policy_id", "'region' AS facet", "7L AS value_id")
    return core, eligibility, link.unionByName(ids.where("no < 3").selectExpr("id AS policy_id", "'region' AS facet", "8L AS value_id"))


def _match(spark, people):
    people = spark.createDataFrame(people, "person_id bigint, age int, marital string, income bigint, district_id bigint, education_id bigint")
    rows = policy_match.match_people(people, *_tables(spark), DAY, per_person=2).collect()
    return sorted((r.person_id, r["rank"], r.policy_id) for r in rows)


def test_late_matches_are_found_and_missing_values_meet_open_conditions(spark):
    people = [(1, 20, "SINGLE", 0, 7, 1), (2, 50, "SINGLE", 0, 7, 1), (3, None, None, None, 7, None), (4, 50, "SINGLE", 0, 8, 1),
              (5, 20, "SINGLE", 0, 8, 1), (6, 20, "SINGLE", 0, None, 1), (7, 20, "SINGLE", 0, 9, 1), (1, 20, "SINGLE", 0, 7, 1)]
    assert _match(spark, people) == [(1, 1, "p00"), (1, 1, "p00"), (1, 2, "p01"), (1, 2, "p01"), (2, 1, "p39"), (2, 2, "p79"),
                                     (3, 1, "p39"), (3, 2, "p79"), (5, 1, "p00"), (5, 2, "p01")]
    assert _match(spark, []) == []


def test_people_with_early_matches_are_not_joined_with_every_policy(spark, monkeypatch):
    tried, first_matches = [], policy_match._first_matches
    monkeypatch.setattr(policy_match, "_first_matches", lambda profiles, offers, n: tried.append(
        (profiles.count(), offers.where("district_id = 7").count())) or first_matches(profiles, offers, n))
    _match(spark, [(k, k, "SINGLE", 0, 7, 1) for k in range(20, 30)] + [(50, 50, "SINGLE", 0, 7, 1)])
    assert tried == [(11, 8), (1, 64), (1, 100)]
