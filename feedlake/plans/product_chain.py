"""Product loads in a chain: every day of the product page log is a load that starts from what the last one left.

The journal works as that of the policy loads (``policy_chain``): a load's entry is written last, so a
load that stopped half-way is repeated and nothing reads its folder.  The landings are only added to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.plans.policy_chain import arrival_day, arrival_days, journal_entry, write_entry
from feedlake.plans.product_enrich import load_products
from feedlake.plans.snapshots import RunFolder
from feedlake.tables import Tables

STATE = ("product", "product_option", "product_flag")
LANDINGS = ("base_landing", "option_landing")


def load_days(spark: SparkSession, tables_dir: str, root: str, pages: DataFrame | None = None) -> dict[dt.date, dict[str, str]]:
    """Loads every UTC day of ``pages`` (default: the stored log) that the chain in ``root`` has not
    finished yet, in order, each as of the midnight that ends it; returns the journal, day by day.

    The first load starts from the stored tables and empty landings.  A finished day is not loaded again.
    """
    pages = Tables(spark, tables_dir).product_pages if pages is None else pages
    journal: dict[dt.date, dict[str, str]] = {}
    for day in arrival_days(pages):
        entry = journal_entry(spark, root, day)
        if entry is None:
            last = journal[max(journal)] if journal else {}
            run, _ = load_products(
                spark, tables_dir, dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc), root,
                pages=pages.where(arrival_day() == F.lit(day)),
                state={name: spark.read.parquet(last[name]) for name in STATE if last},
                join_ways=spark.read.parquet(last["product_join_way"]) if last else None,
                landed={name: spark.read.parquet(*(done[name] for done in journal.values())) for name in LANDINGS if last})
            entry = write_entry(run, root, day)
        journal[day] = entry
    return journal


def replay_product_loads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every product version after all days of the page log were loaded one after another, with the
    number and fingerprint of the options it had when a load last left it current."""
    journal = load_days(spark, tables_dir, root or RunFolder(spark, label="product-chain").path)
    history = spark.read.parquet(journal[max(journal)]["product"]) if journal else Tables(spark, tables_dir).product.withColumns(
        {"options_count": F.lit(None).cast("long"), "options_set_hash": F.lit(None).cast("string")})
    return history.select("product_type", "ext_source", "ext_id", "content_hash", "dcls_month", "is_current", "valid_from_ts",
                          "valid_to_ts", "options_count", "options_set_hash")
