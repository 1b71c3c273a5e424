"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes it as Parquet and
reads it back as the next stage's documents.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import benchmark_index, line_copies, near_documents, packing, quality
from feedlake.plans.snapshots import RunFolder
from feedlake.tables import read_table

NEAR = 80  # percent of their word shingles that two near copies share at least


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept; the rules are learned from the labelled ones."""
    rules = quality.train(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return quality.keep_good(docs, rules)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has; those with nothing left go."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = line_copies.without_repeated_lines(docs, keep=others)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.where("n_removed = 0 OR length(trim(text)) > 0").select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, and one of each group of equal rows."""
    rows = near_documents.distinct_rows(docs, NEAR).where("NOT kept OR kept AND times > 1")
    rows = RunFolder(spark, label="copies").write("rows", rows.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_hit"), "kept"))
    marked = docs.withColumn("_mark", F.xxhash64("text"))
    same = (F.col("doc_id") == F.col("_id")) & (F.col("_mark") == F.col("_hit"))
    repeated = marked.join(rows.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "_mark"])
    return marked.join(rows, same, "left_anti").unionByName(repeated).select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item."""
    hits = benchmark_index.Search(docs, read_table(spark, tables_dir, "benchmark")).exact()
    marked = docs.withColumn("_mark", F.xxhash64("text"))
    hits = hits.select(F.col("id").alias("_id"), F.col("mark").alias("_hit"))
    return marked.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_mark") == F.col("_hit")), "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, like documents side by side."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality classifier", good_quality), ("line dedup", without_repeated_lines), ("near-document dedup", one_of_near_copies),
          ("benchmark decontamination", without_benchmark_passages), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the packed sequences."""
    folder = RunFolder(spark, label="corpus")
    docs = read_table(spark, tables_dir, "documents")
    for k, (name, stage) in enumerate(STAGES):
        docs = folder.write(f"{k}_{name.replace(' ', '_')}", stage(spark, docs, tables_dir))
    return docs
