"""The operators of this package applied to a folder of tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import benchmark_index, bin_packing, filter_orders as orders, line_copies, near_documents, near_vectors, packing, personal_data, quality, token_counts, toxicity, url_rules
from feedlake.llm.url_rules import UrlRule
from feedlake.tables import read_table

TOKEN_LIMIT = 2048


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _bucket(parts: int) -> F.Column:
    """A fixed split of documents into ``parts``, by the checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shingle count and the smallest document it is a near copy of."""
    return near_documents.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences: one row per piece, with a checksum of its token ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fewest_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed whole into as few sequences as possible: one row per piece, with a checksum of its token ids."""
    pieces = bin_packing.pieces(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return bin_packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, with a third of the labels held out of the training."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    rules = quality.train(documents, labels.where(_bucket(3) != 1))
    return quality.score(documents, rules).select(
        "doc_id", (_bucket(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    documents = read_table(spark, tables_dir, "documents")
    counted = token_counts.prefix_counts(documents, _tokenizer("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", token_counts.total(F.col("prefix_tokens")).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, with a quarter of the labels held out of the training."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.train(documents, labels.where(_bucket(4) != 2))
    return toxicity.score(documents, model).select(
        "doc_id", (_bucket(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and which items those are."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return benchmark_index.contamination(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


# Which parts of the web a crawl may keep: whole endings, and language sections of single sites.
URL_RULES = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
             UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL alone."""
    return url_rules.judge(read_table(spark, tables_dir, "pages"), URL_RULES)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or within two edits."""
    return line_copies.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data of every document, revealing terms among the places."""
    found = personal_data.find(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda x: x["kind"].isin(*personal_data.KINDS))
    counts = [personal_data.count(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.written(base), 256).alias("base_sha256"),
                        personal_data.written(F.col("spans")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with the number of near copies under its label and the smallest one reachable."""
    return near_vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from the documents of every language, for all 120 orders of them."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return orders.removals(orders.document_kinds(documents, labels), "ABCDE")
