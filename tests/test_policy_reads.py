"""Policy read jobs against plain SQL statements of their results, at sf0.01."""

import pytest

from feedlake.plans import policy_reads, result_sql
from tests.oracle import assert_same

JOBS = [
    "policies_for_age_region", "filter_policies_marital", "filter_policies_age",
    "filter_policies_income", "filter_policies_facet", "filter_policies_restricted_facet",
    "order_policies_deadline", "policy_search_count", "policy_period_labels",
    "policy_eligibility_labels", "policy_facet_rollup", "policy_dominant_category", "policy_category_path",
    "policy_sorted_names", "list_policy_dimension", "list_child_nodes", "policy_local_times",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_statement(spark, sf001, name):
    df = getattr(policy_reads, name)(spark, sf001)
    assert_same(df, sf001, result_sql.load(name))


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_statement_on_odd_rows(spark, odd_dir, name):
    df = getattr(policy_reads, name)(spark, odd_dir)
    assert_same(df, odd_dir, result_sql.load(name))
