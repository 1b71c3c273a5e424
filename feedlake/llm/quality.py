"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on resampled labelled rows; every path from a root is a rule, a conjunction
of bounds on text statistics.  A lasso logistic regression over the rules keeps the few that add
something, and those are compiled into one Spark column, so scoring is plain arithmetic in the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.statistics import NAMES, text_statistics, with_statistics

MAX_LABELLED = 20_000  # labelled documents that the model is fitted on
TREES, DEPTH, LEAF = 40, 3, 5
PENALTY = 0.002

Bound = tuple[str, bool, float]  # statistic, whether it must be above, bound


@dataclass
class Rules:
    """A logistic model over conjunctions of bounds."""
    base: float
    weighted: list[tuple[float, tuple[Bound, ...]]] = field(default_factory=list)

    def score(self) -> Column:
        """The probability of label 1, from columns named as in ``statistics.NAMES``."""
        total = F.lit(self.base)
        for weight, bounds in self.weighted:
            holds = F.lit(True)
            for name, above, bound in bounds:
                holds = holds & ((F.col(name) > bound) if above else (F.col(name) <= bound))
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _best_split(x: np.ndarray, y: np.ndarray, columns: np.ndarray) -> tuple[float, int, float] | None:
    """The bound that lowers the squared error most: gain, column, bound."""
    best = None
    for k in columns:
        order = np.argsort(x[:, k], kind="stable")
        values, sums = x[order, k], np.cumsum(y[order])
        at = np.arange(1, len(y))
        allowed = (values[1:] > values[:-1]) & (at >= LEAF) & (len(y) - at >= LEAF)
        if not allowed.any():
            continue
        gains = np.where(allowed, sums[:-1] ** 2 / at + (sums[-1] - sums[:-1]) ** 2 / (len(y) - at), -1.0) - sums[-1] ** 2 / len(y)
        cut = int(gains.argmax())
        if gains[cut] > 1e-9 and (best is None or gains[cut] > best[0]):
            best = (float(gains[cut]), int(k), float((values[cut] + values[cut + 1]) / 2))
    return best


def _paths(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, above: tuple[Bound, ...] = ()) -> list[tuple[Bound, ...]]:
    """Every path of one tree, inner nodes included."""
    if len(above) == DEPTH or not (split := _best_split(x, y, rng.permutation(x.shape[1])[: max(2, x.shape[1] // 2)])):
        return []
    _, k, bound = split
    found = []
    for side in (True, False):
        rows = (x[:, k] > bound) == side
        path = (*above, (NAMES[k], side, bound))
        found += [path, *_paths(x[rows], y[rows], rng, path)]
    return found


def _lasso(features: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[float, np.ndarray]:
    """Logistic regression with an absolute penalty on all weights but the base, by accelerated proximal steps."""
    design = np.hstack([np.ones((len(y), 1)), features])
    rate = 4 * len(y) / np.linalg.norm(design, 2) ** 2
    weights = ahead = np.zeros(design.shape[1])
    momentum = 1.0
    for _ in range(steps):
        slope = design.T @ (1 / (1 + np.exp(-design @ ahead)) - y) / len(y)
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        weights, momentum = new, following
    return float(weights[0]), weights[1:]


def fit_rules(x: np.ndarray, y: np.ndarray) -> Rules:
    """Rules of labelled statistics; without both labels, the smoothed share of label 1 for every text."""
    if len(set(y.tolist())) < 2:
        return Rules(float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    rng = np.random.default_rng(11)
    found: dict[tuple[Bound, ...], None] = {}
    for _ in range(TREES):
        rows = rng.integers(0, len(y), min(len(y), 4000))
        found |= dict.fromkeys(_paths(x[rows], y[rows], rng))
    paths = list(found)
    holds = np.ones((len(y), len(paths)))
    for j, path in enumerate(paths):
        for name, above, bound in path:
            holds[:, j] *= (x[:, NAMES.index(name)] > bound) == above
    base, weights = _lasso(holds, y, PENALTY)
    return Rules(base, [(float(w), path) for w, path in zip(weights, paths, strict=True) if abs(w) > 1e-6])


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int, id_column: str = "doc_id") -> DataFrame:
    """Documents with a 0/1 ``label``, at most ``most`` of them by a fixed hash order: (id, label, text).

    Labels of one id that differ, and null labels, are left out.
    """
    known = (labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_column).cast("long").alias("id"))
             .agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other AND id IS NOT NULL")
             .orderBy(F.xxhash64("id"), "id").limit(most).select("id", "label"))
    return documents.select(F.col(id_column).cast("long").alias("id"), "text").join(F.broadcast(known), "id")


def train(documents: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Rules:
    """Fit the rules on at most ``most`` labelled documents; everything else is scored, never read here."""
    sample = labelled_sample(documents, labels, "quality", most)
    marked = sample.select("id", "label").distinct()
    rows = text_statistics(sample, "id").join(marked, "id").orderBy("id", *NAMES).limit(2 * most).toPandas()
    return fit_rules(rows[list(NAMES)].to_numpy(), rows["label"].to_numpy(dtype=float))


def score(documents: DataFrame, rules: Rules) -> DataFrame:
    """(doc_id, score) of every row: the probability of good quality, also for null and empty texts.

    Rows that repeat an id are scored one by one; other columns are ignored.
    """
    return text_statistics(documents).select(F.col("id").alias("doc_id"), rules.score().alias("score"))


def keep_good(documents: DataFrame, rules: Rules, least: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns, that score at least ``least``."""
    known = F.struct(*(F.col(c) for c in documents.columns))
    scored = with_statistics(documents.select(known.alias("row"), F.col("text").alias("text")))
    return scored.where(rules.score() >= least).select("row.*")
