"""Toxicity of whole texts by a weighted grammar over clauses.

The insult lexicon is learned from labelled documents: words and word beginnings that occur in
toxic ones far more often than chance allows.  Every clause with an insult or a threat is read by
the composed transducers of ``grammar``; the strongest clause and the sum over clauses give the
score through a logistic curve fitted on the same labelled sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import grammar
from feedlake.llm.quality import labelled_sample
from feedlake.llm.shingles import chunks, mix, shingle_hashes, text_bytes

MAX_LABELLED = 20_000   # labelled documents the lexicon and the curve are fitted on
MAX_TERMS = 20_000      # of the lexicon, the most certain first
STEMS = range(4, 9)     # lengths of word beginnings that may be terms
EVIDENCE = 10.0         # natural log of how much likelier a term's labels are under its own rate
REMEMBERED = 500_000    # words whose symbols a worker keeps

# Words of the grammar in English, French, Spanish and German.
TARGETS = "you your yours he she him her they them people tu toi vous ton votre eux usted ustedes ellos tú vosotros du dich dir ihr euch sie"
NEGATIONS = "not no never neither don't isn't aren't ne pas jamais ni nunca jamás tampoco nicht kein keine nie niemals"
REPORTS = "said says wrote writes called quoted claimed reported dit disait écrit dijo dice escribió sagte sagt schrieb nannte"
THREATS = "kill hurt destroy beat punch shoot stab strangle tuer frapper détruire matar golpear destruir töten schlagen umbringen"

_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")
_FIXED = {word: symbol for words, symbol in ((TARGETS, grammar.TARGET), (NEGATIONS, grammar.NEGATION), (REPORTS, grammar.REPORT),
                                             (THREATS, grammar.THREAT)) for word in words.split()} | dict.fromkeys(".!?;:\n", grammar.END)


@dataclass
class Model:
    """Insult terms with their strength ("1" to "9"; beginnings end in "*"), and the logistic curve."""
    terms: dict[str, str] = field(default_factory=dict)
    curve: tuple[float, float, float] = (-3.0, 4.0, 1.0)  # base, strongest clause, log of the sum


class _Symbols(dict):
    """The symbol of each word, looked up once; neutral words have none."""

    def __init__(self, terms: dict[str, str]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> str:
        if len(self) > REMEMBERED:
            self.clear()
        found = [self.terms[x] for x in (word, *(word[:n] + "*" for n in STEMS if len(word) >= n)) if x in self.terms]
        self[word] = symbol = max(found) if found else _FIXED.get(word, "")
        return symbol


def clause_weights(text: str, symbols: dict[str, str]) -> list[float]:
    """The weight of every clause that holds an insult or a threat."""
    read = "".join(map(symbols.__getitem__, _TOKEN.findall(text.lower())))
    return [grammar.clause_weight(clause) for clause in read.split(grammar.END) if not grammar.HITS.isdisjoint(clause)]


def _weigh(terms: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = _Symbols(terms)
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for a, b in chunks(offsets):
                found = [clause_weights(x or "", symbols) for x in batch.column(1).slice(a, b - a).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([max(x, default=0.0) for x in found], pa.float64()),
                     pa.array([float(np.log1p(sum(x))) for x in found], pa.float64())], names=["id", "strongest", "total"])
    return run


def weigh(documents: DataFrame, model: Model, id_column: str = "doc_id") -> DataFrame:
    """(id, strongest, total) of every row: its heaviest clause and the log of the sum over clauses."""
    return documents.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(
        _weigh(model.terms), "id long, strongest double, total double")


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct word and word beginning of each labelled text."""
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = {x for x in _TOKEN.findall((text.as_py() or "").lower()) if len(x) > 2}
            own = list(words.union(*({x[:n] + "*" for x in words if len(x) >= n} for n in STEMS)))
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([label] * len(own), pa.int32())], names=["term", "label"])


def _minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Three shingle minima of each text; near copies share most of theirs."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(2))
        for a, b in chunks(offsets):
            hashes, first = shingle_hashes(data, offsets[a:b + 1])
            full = np.flatnonzero(np.diff(first))
            minima = np.zeros((3, b - a), np.uint64)
            for k in range(3 if len(full) else 0):
                minima[k, full] = np.minimum.reduceat(mix(hashes + np.uint64(k)), first[full])
            yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(a, b - a) for k in range(2)), *(pa.array(m.view(np.int64)) for m in minima)],
                                             names=["id", "label", "m0", "m1", "m2"])


def _without_copies(sample: DataFrame) -> DataFrame:
    """(id, label) of one of each group of near copies, or the chance words of a copied text would look telling.

    Only ids and minima are shuffled, never texts.
    """
    marked = sample.select("id", F.col("label").cast("int").alias("label"), "text").mapInArrow(
        _minima, "id long, label int, m0 long, m1 long, m2 long")
    for name in ("m0", "m1", "m2"):
        chosen = marked.groupBy(name).agg(F.min_by(F.struct("id", "label", "m0", "m1", "m2"), "id").alias("x"))
        marked = chosen.select("x.*")
    return marked.select("id", "label").distinct()


def _learn_terms(sample: DataFrame) -> dict[str, str]:
    chosen = _without_copies(sample).persist()
    size, toxic = chosen.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == size:
        return {}
    rate = toxic / size
    counts = (sample.join(F.broadcast(chosen.select("id")), "id", "left_semi").select(F.col("label").cast("int").alias("label"), "text")
              .mapInArrow(_terms, "term string, label int")
              .groupBy("term").agg(F.sum("label").alias("bad"), F.count("*").alias("all")).where("bad > 2 AND bad > 0.6 * all"))
    share, clean = F.col("bad") / F.col("all"), F.col("all") - F.col("bad")
    evidence = F.col("bad") * F.log(share / rate) + F.when(clean > 0, clean * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    strength = F.ceil(9 * F.col("bad") / (F.col("all") + 1))
    best = (counts.withColumn("evidence", evidence).where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "term")
            .limit(MAX_TERMS).select("term", F.least(strength, F.lit(9)).cast("string")))
    return dict(map(tuple, best.collect()))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a slight quadratic penalty, by Newton steps; slopes are not negative."""
    design = np.column_stack([np.ones(len(y)), x])
    weights, ridge = np.zeros(3), np.diag([1e-6, 1e-3, 1e-3]) * len(y)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge
        weights = weights - np.linalg.solve(hessian, design.T @ (p - y) + ridge @ weights)
    return float(weights[0]), max(0.0, float(weights[1])), max(0.0, float(weights[2]))


def train(documents: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Model:
    """Learn the lexicon and the curve from at most ``most`` labelled documents.

    Without labelled documents of both kinds only the fixed threat words count.
    """
    sample = labelled_sample(documents, labels, "toxic", most)
    model = Model(_learn_terms(sample))
    if model.terms:
        marked = sample.select("id", "label").distinct()
        rows = weigh(sample, model, "id").join(marked, "id").limit(2 * most).toPandas()
        model.curve = _fit_curve(rows[["strongest", "total"]].to_numpy(), rows["label"].to_numpy(dtype=float))
    return model


def score(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row, 0 to 1; null and empty texts get the score of a text without insults.

    Rows that repeat an id are scored one by one; other columns are ignored.
    """
    base, strongest, total = model.curve
    raised = F.lit(base) + strongest * F.col("strongest") + total * F.col("total")
    return weigh(documents, model).select(F.col("id").alias("doc_id"), (1 / (1 + F.exp(-raised))).alias("score"))
