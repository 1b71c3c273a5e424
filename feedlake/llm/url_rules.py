"""Verdicts on URLs by written rules and by association rules mined from the URLs they decide.

Written rules name a host (with all its subdomains) and the beginning of a path; the longest that
fits decides.  The URLs so decided are the labels for the rest: FP-growth finds combinations of URL
parts that often go with one verdict, and each remaining URL takes the verdict of the most
confident rule whose parts it all has, found through an index from part to rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.005    # of the decided URLs; so at most parts-per-URL / 0.005 parts are in any rule
MIN_CONFIDENCE = 0.7
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """From the first :// to the next /, ? or #, in lower case; empty without ://."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From the host to the next ? or #."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def written_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest fitting rule as a struct (size, rule, verdict), or null."""
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
                   F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in rules]
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.greatest(*fits, none, none)


def url_parts(host: Column, path: Column) -> Column:
    """A URL's distinct parts: host labels, the last two of them together, path segments by depth, file ending."""
    labels, segments = F.split(host, "\\."), F.array_remove(F.split(path, "/"), "")
    parts = F.concat(
        F.transform(labels, lambda x: F.concat(F.lit("host:"), x)),
        F.array(F.concat(F.lit("domain:"), F.substring_index(host, ".", -2))),
        F.transform(segments, lambda x, k: F.concat(F.lit("path"), k.cast("string"), F.lit(":"), x)),
        F.array(F.concat(F.lit("ending:"), F.regexp_extract(path, "\\.([a-z0-9]{1,5})$", 1))))
    return F.array_distinct(parts)


def mine_rules(decided: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(rule_id, parts, outcome, confidence, support) mined from decided URLs (parts, verdict)."""
    baskets = decided.select(F.array_append("parts", F.concat(F.lit("="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.element_at("consequent", 1).isin("=" + ALLOW, "=" + BLOCK))
    return found.select(F.array_sort("antecedent").alias("parts"), F.substring(F.element_at("consequent", 1), 2, 9).alias("outcome"),
                        "confidence", "support").withColumn("rule_id", F.xxhash64("parts", "outcome"))


def match_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(known, outcome) of each distinct set of parts that some mined rule fits.

    The index leads from a part to the rules that need it; a rule fits where as many of its parts
    are found as it has.  The most confident rule wins, then the best supported, then the longest.
    """
    index = rules.select("rule_id", "outcome", "confidence", "support", F.size("parts").alias("needed"), F.explode("parts").alias("part"))
    met = (sets.select("known", F.explode("known").alias("part")).join(index, "part")
           .groupBy("known", "rule_id", "outcome", "confidence", "support", "needed").count().where("count = needed"))
    best = F.max_by("outcome", F.struct("confidence", "support", "needed", "rule_id"))
    return met.groupBy("known").agg(best.alias("outcome"))


def judge(pages: DataFrame, rules: list[UrlRule], default: str = ALLOW, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) of every row of ``pages``.

    ``rule`` is the deciding written rule, or null where a mined rule or else ``default`` decides.
    Null URLs and those without :// have an empty host and path.  Rows that repeat an id are judged
    one by one; if no URL is decided by a written rule, all take ``default``.
    """
    split = pages.select(F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("h"), path_of(F.col(url_column)).alias("p"))
    split = split.select("id", F.coalesce("h", F.lit("")).alias("host"), F.coalesce("p", F.lit("")).alias("path"))
    judged = split.withColumn("written", written_rule(F.col("host"), F.col("path"), rules)).withColumn("parts", url_parts(F.col("host"), F.col("path")))
    decided = judged.where("written IS NOT NULL").select("parts", F.col("written.verdict").alias("verdict"))
    outcome = F.lit(None).cast("string")
    if not decided.isEmpty():
        mined = mine_rules(decided).persist()
        # Only frequent parts are in rules, so this list is bounded by the least support, not by the data.
        frequent = [row.part for row in mined.select(F.explode("parts").alias("part")).distinct().orderBy("part").collect()]
        if frequent:
            judged = judged.withColumn("known", F.when(F.col("written").isNull(), F.array_sort(F.array_intersect("parts", F.lit(frequent)))))
            sets = judged.where("size(known) > 0").select("known").distinct()
            judged = judged.join(match_rules(sets, mined), "known", "left")
            outcome = F.col("outcome")
    return judged.select(F.col("id").alias(id_column), "host", "path", F.col("written.rule").alias("rule"),
                         F.coalesce("written.verdict", outcome, F.lit(default)).alias("verdict"))
