"""Multi-label text classification learned from stored labels, as Spark joins and
aggregations: a Bernoulli Naive Bayes per flag, and a cue-token model per flag.

Training is one pass: (document, token) pairs joined to the labels and counted per
token for every flag at once.  Scoring joins each document's tokens to the per-token
weights (or cues) and aggregates them per document and flag.  Only a few numbers per
flag (totals, biases, best gains, defaults) are collected.  The token table is counted once
and kept; it is broadcast while its row count is within the bound of ``dimensions.small``,
so that a token found in most documents gathers no rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.dimensions import small

WORD =r"([\p{L}\p{Nd}]+)"


def field_tokens(col: Column, prefix: str) -> Column:
    """Lower-cased runs of letters and digits of one text, tagged with the field name."""
    words = F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(WORD), 1)
    return F.transform(words, lambda w: F.concat(F.lit(prefix + ":"), w))


def doc_tokens(docs: DataFrame, id_col: str, fields: dict[str, Column]) -> DataFrame:
    """Distinct (doc_id, token) pairs of each document over the given text fields."""
    arrays = [field_tokens(c, name) for name, c in fields.items()]
    all_tokens = F.array_distinct(F.flatten(F.array(*arrays)))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(all_tokens).alias("token"))


@dataclass
class NaiveBayes:
    """A trained model: per-token weights (token, one weight column per flag) and a bias per flag."""
    flags: tuple[str, ...]
    weights: DataFrame
    bias: dict[str, float]


def train(tokens: DataFrame, labels: DataFrame, flags: Sequence[str], min_docs: int = 2,
          alpha: float = 1.0) -> NaiveBayes:
    """Fit a Bernoulli Naive Bayes for each flag; ``labels`` has ``doc_id`` and a boolean per flag."""
    flags = tuple(flags)
    lab = labels.select("doc_id", *[F.col(f).cast("int").alias(f) for f in flags])
    tot = lab.agg(F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in flags]).first()
    n = tot["n"]
    pos = {f: (tot[f] or 0) for f in flags}
    stats = (tokens.join(lab, "doc_id", "inner")
                   .groupBy("token").agg(F.count(F.lit(1)).alias("_df"), *[F.sum(f).alias(f"_t_{f}") for f in flags])
                   .where(F.col("_df") >= min_docs).persist())
    cols, absent = [], []
    for f in flags:
        p = (F.col(f"_t_{f}") + alpha) / F.lit(pos[f] + 2 * alpha)
        q = (F.col("_df") - F.col(f"_t_{f}") + alpha) / F.lit(n - pos[f] + 2 * alpha)
        cols.append((F.log(p / q) - F.log((1 - p) / (1 - q))).alias(f))
        absent.append(F.sum(F.log((1 - p) / (1 - q))).alias(f))
    weights = stats.select("token", *cols)
    sums = stats.agg(*absent).first()
    bias = {f: math.log((pos[f] + alpha) / (n - pos[f] + alpha)) + (sums[f] or 0.0) for f in flags}
    return NaiveBayes(flags, weights, bias)


def predict(model: NaiveBayes, doc_ids: DataFrame, tokens: DataFrame) -> DataFrame:
    """One row per ``doc_id`` with a boolean per flag (log-odds above zero)."""
    scored = tokens.join(small(model.weights), "token", "inner").groupBy("doc_id").agg(
        *[F.sum(f).alias(f) for f in model.flags])
    out = doc_ids.select("doc_id").join(scored, "doc_id", "left")
    return out.select("doc_id", *[((F.lit(model.bias[f]) + F.coalesce(F.col(f), F.lit(0.0))) > 0).alias(f)
                                  for f in model.flags])


@dataclass
class CueModel:
    """Learned cue tokens per flag: (token, flag, precision, sign) and a default per flag."""
    flags: tuple[str, ...]
    cues: DataFrame
    default: dict[str, bool]


def _cue_hits(tokens: DataFrame, cues: DataFrame) -> DataFrame:
    """Per (doc_id, flag): strongest positive cue precision and weakest negative cue precision."""
    hits = tokens.join(small(cues), "token", "inner")
    return hits.groupBy("doc_id", "flag").agg(
        F.max(F.when(F.col("sign") > 0, F.col("precision"))).alias("pos"),
        F.min(F.when(F.col("sign") < 0, F.col("precision"))).alias("neg"))


def _decide(pos: Column, neg: Column, default: bool) -> Column:
    positive = pos.isNotNull() & (neg.isNull() | (pos >= F.lit(1.0) - neg))
    return F.when(positive, F.lit(True)).when(neg.isNotNull(), F.lit(False)).otherwise(F.lit(default))


def train_cues(tokens: DataFrame, labels: DataFrame, flags: Sequence[str], min_docs: int = 3,
               min_lift: float = 0.3, prior_docs: float = 3.0, min_gain_docs: int = 3,
               min_gain_share: float = 0.15, min_best_share: float = 0.3) -> CueModel:
    """Learn, per flag, the tokens whose presence moves the label rate by at least
    ``min_lift``: positive cues (label mostly true with the token) and negative cues
    (label mostly false with it).  A token's label rate is smoothed toward the overall
    rate with ``prior_docs`` pseudo-documents, so rare tokens need stronger evidence.

    A positive cue must also pay its way as a rule of its own: predicting the flag from
    the token must beat predicting false on the training documents by at least
    ``min_gain_docs`` documents, ``min_gain_share`` of the flag's positives and
    ``min_best_share`` of the best token's gain for that flag (a token on t positive of
    d documents gains 2t - d).  Words that happen to sit beside a flag in a few
    documents fail this; the words that carry the flag, and synonyms that carry a fair
    share of it, pass.
    Documents with no cue take the majority label of the training documents that
    have none."""
    flags = tuple(flags)
    lab = labels.select("doc_id", *[F.col(f).cast("int").alias(f) for f in flags])
    tot = lab.agg(F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in flags]).first()
    n = tot["n"]
    stats = (tokens.join(lab, "doc_id", "inner")
                   .groupBy("token").agg(F.count(F.lit(1)).alias("_df"), *[F.sum(f).alias(f"_t_{f}") for f in flags])
                   .where(F.col("_df") >= min_docs).persist())
    best =stats.agg(*[F.max(F.col(f"_t_{f}") * 2 - F.col("_df")).alias(f) for f in flags]).first()
    rows = []
    for f in flags:
        base = (tot[f] or 0) / n if n else 0.0
        prec = (F.col(f"_t_{f}") + F.lit(prior_docs * base)) / (F.col("_df") + F.lit(prior_docs))
        rest = F.when(F.lit(n) > F.col("_df"),
                      (F.lit(tot[f] or 0) - F.col(f"_t_{f}")) / (F.lit(n) - F.col("_df")))
        gain = F.col(f"_t_{f}") * 2 - F.col("_df")
        pays = gain >= F.lit(max(float(min_gain_docs), min_gain_share * (tot[f] or 0),
                                 min_best_share * (best[f] or 0)))
        sign = (F.when((prec >= 0.5) & (prec - F.coalesce(rest, F.lit(0.0)) >= min_lift) & pays, F.lit(1))
                 .when((prec < 0.5) & (F.coalesce(rest, F.lit(1.0)) - prec >= min_lift), F.lit(-1)))
        rows.append(F.struct(F.lit(f).alias("flag"), prec.alias("precision"), sign.alias("sign")))
    cues = (stats.select("token", F.explode(F.array(*rows)).alias("_c"))
                 .select("token", "_c.flag", "_c.precision", "_c.sign").where(F.col("sign").isNotNull()))
    hits = _cue_hits(tokens.join(lab.select("doc_id"), "doc_id", "left_semi"), cues)
    none = lab.join(hits.groupBy("doc_id").agg(
        *[F.max(F.when(F.col("flag") == f, F.lit(1))).alias(f"_h_{f}") for f in flags]), "doc_id", "left")
    agg = none.agg(*[F.avg(F.when(F.col(f"_h_{f}").isNull(), F.col(f))).alias(f) for f in flags]).first()
    default = {f: bool(agg[f] is not None and agg[f] >= 0.5) if agg[f] is not None
               else (tot[f] or 0) * 2 >= n for f in flags}
    return CueModel(flags, cues, default)


def predict_cues(model: CueModel, doc_ids: DataFrame, tokens: DataFrame) -> DataFrame:
    """One row per ``doc_id`` with a boolean per flag from its cue tokens."""
    hits = _cue_hits(tokens, model.cues)
    wide = hits.groupBy("doc_id").agg(
        *[x for f in model.flags for x in (F.max(F.when(F.col("flag") == f, F.col("pos"))).alias(f"_p_{f}"),
                                           F.min(F.when(F.col("flag") == f, F.col("neg"))).alias(f"_n_{f}"))])
    out = doc_ids.select("doc_id").join(wide, "doc_id", "left")
    return out.select("doc_id", *[_decide(F.col(f"_p_{f}"), F.col(f"_n_{f}"), model.default[f]).alias(f)
                                  for f in model.flags])
