"""Bonus-condition and product-type flags of product versions, learned from stored labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import text as tx
from feedlake.operators import classify as nb
from feedlake.operators.product_read import CONDITION_FLAGS, TYPE_FLAGS

CONDITION_COLUMNS = tuple(CONDITION_FLAGS.values())
TYPE_COLUMNS = tuple(TYPE_FLAGS.values())
NO_CONDITION_TEXTS = ("", "없음", "-")


def condition_fields() -> dict[str, Column]:
    return {"cnd": F.col("spcl_cnd")}


def type_fields() -> dict[str, Column]:
    return {"nm": F.col("fin_prdt_nm"), "mtrt": F.col("mtrt_int"), "cnd": F.col("spcl_cnd"),
            "mem": F.col("join_member"), "note": F.col("etc_note"), "way": F.col("join_way"),
            "type": F.col("product_type")}


def _fit(products: DataFrame, flags: DataFrame, error_col: str, columns, fields, kind: str):
    labelled = flags.where(~F.col(error_col)).select(F.col("product_id").alias("doc_id"), *columns)
    docs = products.join(labelled.select(F.col("doc_id").alias("id")), "id", "left_semi")
    tokens = nb.doc_tokens(docs, "id", fields)
    # Condition texts carry one cue word per line among filler words: a cue list fits
    # them best.  Type flags depend on several fields at once: Naive Bayes fits better.
    if kind == "conditions":
        return nb.train_cues(tokens, labelled, columns, min_docs=2)
    return nb.train(tokens, labelled, columns)


def classify(products: DataFrame, flags: DataFrame, train_on: DataFrame | None, kind: str) -> DataFrame:
    """Flags for every row of ``products``: ``kind`` is 'conditions' or 'types'.

    The model is trained on ``train_on`` (default: ``products``) versions that have a
    label row without an error.  Condition texts that are blank, '없음' or '-' get all
    flags false without the model.  ``error`` is true only when nothing was predicted.
    """
    if kind == "conditions":
        columns, fields, error_col = CONDITION_COLUMNS, condition_fields(), "condition_error"
    else:
        columns, fields, error_col = TYPE_COLUMNS, type_fields(), "type_error"
    model = _fit(train_on if train_on is not None else products, flags, error_col, columns, fields, kind)
    docs = products
    skip = None
    if kind == "conditions":
        skip = tx.strip_all(F.coalesce(F.col("spcl_cnd"), F.lit(""))).isin(*NO_CONDITION_TEXTS)
        docs = products.where(~skip)
    scorer = nb.predict_cues if kind == "conditions" else nb.predict
    predicted = scorer(model, docs.select(F.col("id").alias("doc_id")), nb.doc_tokens(docs, "id", fields))
    out = products.select(F.col("id").alias("product_id")).join(
        predicted.withColumnRenamed("doc_id", "product_id"), "product_id", "left")
    skipped = products.where(skip).select(F.col("id").alias("product_id"), F.lit(True).alias("_skip")) \
        if skip is not None else None
    if skipped is not None:
        out = out.join(skipped, "product_id", "left")
        made = F.col("_skip").isNotNull() | F.col(columns[0]).isNotNull()
    else:
        made = F.col(columns[0]).isNotNull()
    return out.select("product_id", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in columns],
                      (~made).alias("error"))
