"""Idempotent landing and latest-per-key selection.

Landing keeps one row per (key, content hash): its first arrival.  Both operators
are aggregations (``min_by`` / ``max_by`` over an ordering struct), so Spark combines
partially on the map side and no task ever holds more than one key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], which) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    chosen = which(F.struct(*[F.col(c) for c in payload]), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def first_arrival(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the one smallest in ``order``."""
    return _pick(df, keys, order, F.min_by)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the one greatest in ``order`` (end it with a tie-breaker)."""
    return _pick(df, keys, order, F.max_by)


def land(landing: DataFrame | None, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows of ``incoming`` to append to ``landing``: first arrivals of (key, hash)
    pairs not landed yet.  Appending them again lands nothing (content A, B, A stays
    two rows)."""
    fresh = first_arrival(incoming, keys, order)
    if landing is None:
        return fresh
    return fresh.join(landing.select(*keys), list(keys), "left_anti")
