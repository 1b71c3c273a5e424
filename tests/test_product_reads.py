"""Product read jobs against plain SQL statements of their results."""

import pytest

from feedlake.plans import product_reads, result_sql
from tests.oracle import assert_same

JOBS = ["product_rate_range", "product_option_summary", "product_rate_table", "product_star_view",
        "option_set_fingerprint", "filter_product_type", "filter_products_min_term", "filter_products_flags",
        "rank_products_by_rate", "list_banks", "product_search_count", "product_display_text",
        "product_channel_set", "replace_join_ways", "product_chips", "filter_products_bank"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_statement(spark, sf001, name):
    assert_same(getattr(product_reads, name)(spark, sf001), sf001, result_sql.load(name))


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_statement_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(product_reads, name)(spark, odd_dir), odd_dir, result_sql.load(name))
