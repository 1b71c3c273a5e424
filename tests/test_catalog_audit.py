"""The table audit on small made-up tables that break each rule once, and people matching."""

import datetime as dt

from feedlake.operators.policy_match import match_people
from feedlake.plans.catalog_audit import audit_catalog

T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
SCHEMAS = {
    "policy_core": "id string, status string, apply_type string, apply_start date, apply_end date",
    "policy_eligibility": "policy_id string",
    "policy_link": "policy_id string, facet string, value_id bigint",
    "district": "id bigint", "category": "id bigint", "policy_code": "id bigint, facet string",
    "product": "id bigint, product_type string, ext_source string, ext_id string, kor_co_nm string, "
               "is_current boolean, valid_from_ts timestamp, valid_to_ts timestamp",
    "product_option": "id bigint, product_id bigint", "bank": "kor_co_nm string",
}
ROWS = {
    "policy_core": [("p1", "OPEN", "ALWAYS_OPEN", None, None), ("p2", None, "CLOSED", None, None),
                    ("p3", "OPEN", "PERIODIC", dt.date(2024, 1, 1), dt.date(2024, 2, 29))],
    "policy_eligibility": [("p1",), ("p2",), ("gone",)],
    "policy_link": [("p1", "region", 1), ("p1", "category", 1), ("p1", "keyword", 5), ("p1", "major", 5),
                    ("p1", "major", 5), ("gone", "region", 1)],
    "district": [(1,)], "category": [(2,)], "policy_code": [(5, "keyword")],
    "product": [(1, "SAVING", "s", "a", "Bank", True, T0, None), (2, "SAVING", "s", "a", "Bank", True, T0, None),
                (3, "SAVING", "s", "b", "Bank", True, T0, T1), (4, "SAVING", "s", "c", "Bank", False, T0, None),
                (5, "SAVING", "s", "d", "Bank", False, T1, T0), (6, "SAVING", "s", "a", None, False, T0, T1)],
    "product_option": [(1, 1), (2, 99)], "bank": [("Bank",)],
}


def _write(spark, folder, rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_broken_rule_is_listed_once(spark, scratch_dir):
    _write(spark, scratch_dir, ROWS)
    found = sorted(tuple(r) for r in audit_catalog(spark, scratch_dir).collect())
    assert found == [
        ("link_policy", "gone|region|1"), ("link_value", "p1|category|1"), ("link_value", "p1|major|5"),
        ("no_bank", "6"), ("no_eligibility", "p3"), ("no_policy", "gone"), ("no_product", "2"),
        ("status", "p2"), ("status", "p3"), ("two_current", "1"), ("two_current", "2"),
        ("validity", "3"), ("validity", "4"), ("validity", "5")]


def test_empty_tables_have_no_faults(spark, scratch_dir):
    _write(spark, scratch_dir, {})
    assert audit_catalog(spark, scratch_dir).count() == 0


def test_people_meet_the_policies_that_admit_them(spark):
    day = dt.date
    core = spark.createDataFrame(
        [("late", "PERIODIC", day(2024, 1, 1), day(2024, 5, 1)), ("soon", "PERIODIC", day(2024, 1, 1), day(2024, 4, 1)),
         ("over", "PERIODIC", day(2024, 1, 1), day(2024, 2, 1)), ("always", "ALWAYS_OPEN", None, None)],
        "id string, apply_type string, apply_start date, apply_end date")
    eligibility = spark.createDataFrame(
        [("late", "SINGLE", 19, None, "ANY", None, None, False), ("soon", None, None, 30, "RANGE", 0, 1000, True),
         ("over", None, None, None, "ANY", None, None, False), ("always", "ANY", None, None, "ANY", None, None, False)],
        "policy_id string, marital_status string, age_min int, age_max int, income_type string, income_min bigint, "
        "income_max bigint, restrict_education boolean")
    link = spark.createDataFrame([(p, "region", 7) for p in ("late", "soon", "soon", "over", "always")]
                                 + [("soon", "education", 3)], "policy_id string, facet string, value_id bigint")
    people = spark.createDataFrame(
        [(1, 25, "SINGLE", 500, 7, 3), (2, 25, "SINGLE", 500, 7, 3), (3, 40, "MARRIED", 500, 7, 3),
         (4, None, None, None, 7, None), (5, 25, "SINGLE", 500, None, 3)],
        "person_id bigint, age int, marital string, income bigint, district_id bigint, education_id bigint")
    rows = match_people(people, core, eligibility, link, day(2024, 3, 15), per_person=2).collect()
    assert sorted((r.person_id, r["rank"], r.policy_id) for r in rows) == [
        (1, 1, "soon"), (1, 2, "late"), (2, 1, "soon"), (2, 2, "late"), (3, 1, "always"), (4, 1, "always")]
