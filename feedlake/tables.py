"""Reading the catalog tables stored as one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POLICY_TABLES = ("policy_pages", "policy_core", "policy_eligibility", "policy_link",
                 "category", "district", "policy_code")
PRODUCT_TABLES = ("product_pages", "product", "product_option", "product_flag", "bank")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).policy_core`` reads that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    A page log stored as a few large row groups would otherwise parse all its JSON in
    one or two tasks; an input already split finely is returned as it is (no shuffle).
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df
