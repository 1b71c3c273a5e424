"""What each filter of a chain removes, for every order in which the filters could run.

A row is removed at the first filter of an order that it fails.  Rows that fail the same filters
behave alike, so a chain of n filters has at most 2 ** n kinds of rows, and the table is read once
to count them.  Orders are numbered by their lexicographic rank: all orders that begin alike are
neighbours, so the orders in which one step removes a kind of rows form a few intervals of ranks.
Adding the kind's count where an interval begins, taking it off where it ends and summing along the
ranks gives every order's removals at once.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.plans.snapshots import RunFolder

MOST_FILTERS = 7  # 5,040 orders
_WORD_GAP = "[\\x20\\t-\\r]+"


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, first, end): under the orders of rank first to end - 1, ``step`` (from 1)
    removes the rows that fail exactly the filters whose bits are in ``mask``."""
    out = []
    for step in range(1, filters + 1):
        width = factorial(filters - step)
        for block, begin in enumerate(permutations(range(filters), step)):
            *before, last = begin
            for mask in range(1 << filters):
                if mask >> last & 1 and not any(mask >> f & 1 for f in before):
                    out.append((mask, step, block * width, (block + 1) * width))
    return _joined(out)


def _joined(intervals: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Intervals of one mask and step that touch become one."""
    out: list[tuple[int, int, int, int]] = []
    for mask, step, first, end in sorted(intervals):
        if out and out[-1][:2] == (mask, step) and out[-1][3] == first:
            first = out.pop()[2]
        out.append((mask, step, first, end))
    return out


def removals(kinds: DataFrame, names: str) -> DataFrame:
    """Per part, order and step of a chain of filters: what the step does.

    ``kinds`` is (part, mask, rows, good, toxic): how many rows fail exactly the filters in
    ``mask`` (bit k for ``names[k]``), and how many of them are labelled good and toxic.  Repeated
    rows add up.  The result has one row for each part, ``filter_order`` and ``step``, zeros
    included, with the rows kept after the step, removed by it, redundant (they fail its filter but
    went earlier), ``unique_fails`` (they fail only its filter), the labelled rows among those
    removed, and ``shapley``, the rows its filter removes summed over all orders.
    """
    if len(names) > MOST_FILTERS or len(set(names)) != len(names):
        raise ValueError(f"names must be at most {MOST_FILTERS} different letters")
    spark = kinds.sparkSession
    counts = ("rows", "good", "toxic")
    kinds = kinds.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in counts))
    kinds = RunFolder(spark, label="filters").write("kinds", kinds)
    # Fixed tables: they depend on the number of filters only.
    intervals = spark.createDataFrame(removal_intervals(len(names)), "mask int, step int, first int, end int")
    steps = spark.createDataFrame([(rank, "".join(order), step, letter)
                                   for rank, order in enumerate(permutations(names)) for step, letter in enumerate(order, 1)],
                                  "rank int, filter_order string, step int, filter string")
    changes = (kinds.join(F.broadcast(intervals), "mask")
               .select("part", "step", F.explode(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")),
                                                         F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign")))).alias("at"), *counts)
               .groupBy("part", "step", F.col("at.rank").alias("rank")).agg(*(F.sum(F.col(c) * F.col("at.sign")).alias(c) for c in counts)))
    fails = (kinds.select("part", "mask", "rows", F.explode(F.array(*(F.struct(F.lit(x).alias("filter"), F.lit(1 << k).alias("bit"))
                                                                      for k, x in enumerate(names)))).alias("of"))
             .groupBy("part", "of.filter").agg(
                 F.sum("rows").alias("total"),
                 F.sum(F.when(F.col("mask").bitwiseAND(F.col("of.bit")) != 0, F.col("rows")).otherwise(0)).alias("fails"),
                 F.sum(F.when(F.col("mask") == F.col("of.bit"), F.col("rows")).otherwise(0)).alias("unique_fails")))
    along = Window.partitionBy("part", "step").orderBy("rank")
    summed = fails.join(F.broadcast(steps), "filter").join(changes, ["part", "step", "rank"], "left").select(
        "part", "filter_order", "step", "filter", "rank", "total", "fails", "unique_fails",
        *(F.coalesce(F.sum(c).over(along), F.lit(0)).alias(c) for c in counts))
    before = Window.partitionBy("part", "rank").orderBy("step")
    return summed.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("rows").over(before)).alias("kept"), F.col("rows").alias("removed"),
        (F.col("fails") - F.col("rows")).alias("redundant"), "unique_fails", F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"), F.sum("rows").over(Window.partitionBy("part", "filter")).alias("shapley"))


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at it alone: A too few words, B too many repeated
    words, C too many capitals, D symbols of markup or code."""
    words = F.filter(F.split(text, _WORD_GAP), lambda w: w != "")
    capitals = F.octet_length(text) - F.octet_length(F.translate(text, ascii_uppercase, ""))
    return {"A": F.size(words) < 100,
            "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
            "C": capitals.cast("long") * 100 > F.length(text) * 10,
            "D": text.rlike("[#$%&*|]")}


def document_kinds(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents counted by ``part`` and by the filters they fail: those of ``text_filters``, then
    E, a text that a document with a smaller id has too.

    A null text is empty and a null part the empty string.  A document without an id has no smaller
    one, is smaller than none, and has no labels.  A document with several label rows is good or
    toxic if one of them says so.  Texts are compared by their SHA-256, so copies meet as short
    rows, and a text's copies are only ever gathered as one minimum.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_filters(text).values())), F.lit(0))
    folder = RunFolder(documents.sparkSession, label="kinds")
    rows = folder.write("rows", documents.select(
        "doc_id", F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("text_hash")))
    # The row that every text is kept by; joined on the id too, so that no group of copies meets in one task.
    firsts = rows.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    rows = rows.join(firsts, ["text_hash", "doc_id"], "left").select(
        "doc_id", "part", (F.col("mask") + F.when(copy, 1 << 4).otherwise(0)).alias("mask"))
    marks = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic")))).where("good + toxic > 0")
    labelled = rows.join(marks, "doc_id").groupBy("part", "mask").agg(
        F.lit(0).cast("long").alias("rows"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    return rows.groupBy("part", "mask").agg(F.count("*").alias("rows")).select(
        "*", F.lit(0).cast("long").alias("good"), F.lit(0).cast("long").alias("toxic")).unionByName(labelled)
