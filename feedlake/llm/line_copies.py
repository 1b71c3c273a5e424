"""Removal of lines that repeat an earlier line of the corpus, exactly or within a few edits.

Exact repeats of any length go.  How many edits a line may differ by grows with its length, as two
short lines can be a letter apart and say different things.

Two lines within k edits agree in at least one of k + 1 equal segments, shifted by no more than k
characters.  Each distinct line is indexed by its segments and looked up by the substrings that
could match one of a line as long or slightly shorter.  Pairs that meet pass a check of their letter
pairs and then the edit distance.  Where very many lines share a segment, such as those of one
template, the rest of each line is cut into segments again, until few lines meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.edit_distance import within
from feedlake.llm.shingles import BASE, INVERSE, mix, power_table
from feedlake.operators.dimensions import small
from feedlake.plans.snapshots import RunFolder

EDITS = 2
PER_EDIT = 10        # characters that a line needs for each edit
SEEN = 200_000       # lines whose keys a task remembers to have given out
CHUNK_CHARS = 1 << 17
CROWD = 100_000      # pairs under one key beyond which its lines are told apart by their other parts


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _lines(text: str | None, least: int = 1) -> Iterator[tuple[int, str]]:
    """The places and stripped texts of the lines of at least so many characters; blank lines have none."""
    for place, line in enumerate((text or "").split("\n")):
        if len(line := line.strip()) >= least:
            yield place, line


def segment_keys(lines: list[str], edits: int, salt: np.ndarray | None = None, bound: np.ndarray | None = None,
                 gap: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, key, stored, at, size, allowed, shorter): the keys of lines, and the substrings they are made of.

    A line meets every line as long as itself or ``shorter`` by a few characters under the key of an
    equal segment; ``stored`` keys are those of its own segments.  Segment k of the shorter line
    can only have moved so far that the edits before and after it stay within the allowed ones.
    What is left of lines after a segment is taken out keeps the allowed edits (``bound``) and the
    difference in length (``gap``) of the whole lines, and the segment's key as ``salt``.
    """
    length = np.array([len(x) for x in lines], np.int64)
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    first = np.cumsum(length) - length
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes + np.uint64(1)) * power_table(BASE, len(codes)), out=sums[1:])
    back = power_table(INVERSE, len(codes) + 1)
    for shorter in range(edits + 1):
        shared = length - shorter
        allowed = np.minimum(edits, shared // PER_EDIT) if bound is None else bound
        for most in range(max(1, shorter), edits + 1):
            rows = np.flatnonzero((allowed == most) & (shared > most) & (True if gap is None else gap == shorter))
            if not len(rows):
                continue
            size, longer = np.divmod(shared[rows], most + 1)
            for k in range(most + 1):
                own = size + (k > most - longer)
                at = k * size + np.maximum(0, k - (most + 1 - longer))
                name = mix((shared[rows] * 64 + most * 8 + k).astype(np.uint64) + (np.uint64(0) if salt is None else salt[rows]))
                for move in range(max(-k, shorter - (most - k)), min(k, shorter + most - k) + 1):
                    begin = first[rows] + at + move
                    key = mix((sums[begin + own] - sums[begin]) * back[begin] + name)
                    yield (rows, key.view(np.int64), np.full(len(rows), shorter == move == 0), at + move, own,
                           np.full(len(rows), most), np.full(len(rows), shorter))


def letter_pairs(lines: list[str]) -> np.ndarray:
    """64 bits for each line that tell whether it has an odd number of certain letter pairs; an edit flips at most 4."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    mixed = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(0xD6E8FEB86659FD93)
    ends = np.cumsum([len(x) for x in lines])
    bits = np.append(np.uint64(1) << (mixed >> np.uint64(58)), np.uint64(0))
    bits[ends - 1] = 0
    return np.bitwise_xor.reduceat(bits, np.append(0, ends[:-1])).view(np.int64)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            rows = [(_hash(line), name, place) for name, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)
                    for place, line in _lines(text)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], names=["line", "id", "place"])


def _keys(edits: int):
    def keyed(lines: list[str], names: list[int]) -> pa.RecordBatch:
        rows, keys, stored = (np.concatenate(x) for x in list(zip(*segment_keys(lines, edits), strict=True))[:3])
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.array(names, np.int64)[rows]), pa.array(letter_pairs(lines)[rows]),
                                           pa.array(stored)], names=["key", "line", "pairs", "stored"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        lines, names, size = [], [], 0
        for batch in batches:
            for text in batch.column(1):
                for _, line in _lines(text.as_py(), PER_EDIT):
                    if (name := _hash(line)) in seen:
                        continue
                    if len(seen) >= SEEN:
                        seen.clear()
                    seen.add(name)
                    lines.append(line)
                    names.append(name)
                    size += len(line)
                    if size >= CHUNK_CHARS:
                        yield keyed(lines, names)
                        lines, names, size = [], [], 0
        if lines:
            yield keyed(lines, names)
    return run


def _rest_keys(edits: int):
    """Keys of what is left of lines without the segment that they share with a crowd."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                given = {name: part.column(name) for name in part.schema.names}
                lines, crowd, own = given["rest"].to_pylist(), given["key"].to_numpy(), given["stored"].to_numpy(zero_copy_only=False)
                known = [None if given["salt"].null_count else given[name].to_numpy(zero_copy_only=False) for name in ("salt", "bound", "gap")]
                salt = None if known[0] is None else known[0].view(np.uint64)
                rows, texts, bounds, gaps = [], [], [], []
                for row, key, stored, at, size, most, shorter in segment_keys(lines, edits, salt, *known[1:]):
                    for k in np.flatnonzero((key == crowd[row]) & (stored == own[row])):
                        rows.append(row[k])
                        texts.append(lines[row[k]][:at[k]] + lines[row[k]][at[k] + size[k]:])
                        bounds.append(most[k])
                        gaps.append(shorter[k])
                if not rows:
                    continue
                rows, bounds, gaps = np.array(rows), np.array(bounds), np.array(gaps)
                found = list(segment_keys(texts, edits, crowd[rows].view(np.uint64), bounds, gaps))
                if not found:
                    continue
                row, key, stored = (np.concatenate(x) for x in list(zip(*found, strict=True))[:3])
                at = pa.array(rows[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), given["line"].take(at), given["pairs"].take(at), pa.array(stored & own[rows[row]]), given["first"].take(at),
                     pa.array(texts).take(pa.array(row)), pa.array(crowd[rows[row]]), pa.array(bounds[row]), pa.array(gaps[row])],
                    names=["key", "line", "pairs", "stored", "first", "rest", "salt", "bound", "gap"])
    return run


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            own = {_hash(line): line for text in batch.column(1).slice(start, 500).to_pylist() for _, line in _lines(text, PER_EDIT)}
            yield pa.RecordBatch.from_arrays([pa.array(list(own), pa.int64()), pa.array(list(own.values()), pa.string())], names=["line", "content"])


def _close(edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within(a, b, min(edits, min(len(a), len(b)) // PER_EDIT))
                    for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield batch.filter(pa.array(near, pa.bool_())).select(["earlier", "later"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines given for them, with the numbers of lines before and removed."""
    for whole in batches:
        for start in range(0, len(whole), 500):
            batch = whole.slice(start, 500)
            sizes, removed, texts = [], [], []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                lines = text.split("\n") if text else []
                drop = {(x["place"], x["line"]) for x in gone or ()}
                drop = {place for place, line in _lines(text) if (place, _hash(line)) in drop} if drop else drop
                sizes.append(len(lines))
                removed.append(len(drop))
                texts.append("\n".join(x for k, x in enumerate(lines) if k not in drop) if drop else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string()),
                                              *(batch.column(k) for k in range(3, batch.num_columns))],
                                             names=["id", "n_lines", "n_removed", "text", *batch.schema.names[3:]])


def _near(documents: DataFrame, firsts: DataFrame, edits: int, folder: RunFolder) -> DataFrame:
    """(line) of distinct lines that an earlier line is near to.

    Under each key the earliest line is compared with all others first, so that many variants of
    one line fall at once.  The lines that are left are compared with every earlier one they meet.
    """
    given = documents.mapInArrow(_keys(edits), "key long, line long, pairs long, stored boolean").where("key IS NOT NULL AND line IS NOT NULL")
    given = given.repartition("key").dropDuplicates(["key", "line", "stored"])
    met = given.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b"), F.bool_or("stored").alias("x"), F.max("pairs").alias("p"))
    # Reading every column here, and no nulls above, lets both sides of the next join share one shuffle.
    met = met.where("a != b AND x AND p IS NOT NULL").select("key")
    shared = folder.write("shared", given.join(met, "key").join(firsts.select("line", "first"), "line"))
    texts = folder.write("texts", documents.mapInArrow(_texts, "line long, content string").join(
        small(shared.select("line").distinct(), 1_000_000), "line", "left_semi").dropDuplicates(["line"]))

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        pairs = pairs.select("earlier", "later").distinct()
        both = (pairs.join(texts.select(F.col("line").alias("earlier"), F.col("content").alias("a")), "earlier")
                .join(texts.select(F.col("line").alias("later"), F.col("content").alias("b")), "later").select("earlier", "later", "a", "b"))
        return folder.write(name, both.mapInArrow(_close(edits), "earlier long, later long").select(F.col("later").alias("line")).distinct())

    alike = f"first_a < first_b AND bit_count(pairs_a ^ pairs_b) <= {4 * edits}"
    gone, depth = None, 0
    while True:
        heads = shared.groupBy("key").agg(F.min(F.struct("first", "line", "pairs")).alias("head"))
        met = heads.selectExpr("key", "head.line AS earlier", "head.first AS first_a", "head.pairs AS pairs_a").join(
            shared.selectExpr("key", "line AS later", "first AS first_b", "pairs AS pairs_b"), "key")
        near = compared(met.where(alike), f"near_heads_{depth}")
        gone = near if gone is None else gone.union(near).distinct()
        open_ = shared.join(heads.selectExpr("key", "head.line AS line"), ["key", "line"], "left_anti").join(gone, "line", "left_anti")
        sizes = shared.groupBy("key").agg(F.count("*").alias("all")).join(open_.groupBy("key").agg(F.count("*").alias("open")), "key")
        sizes = folder.write(f"sizes_{depth}", sizes.withColumn("crowded", F.expr(f"all * open > {CROWD}")))
        few, many = sizes.where("NOT crowded").select("key"), sizes.where("crowded").select("key")
        pairs = (shared.join(few, "key").selectExpr("key", "line AS earlier", "first AS first_a", "pairs AS pairs_a", "stored AS stored_a")
                 .join(open_.selectExpr("key", "line AS later", "first AS first_b", "pairs AS pairs_b", "stored AS stored_b"), "key"))
        gone = gone.union(compared(pairs.where(f"(stored_a OR stored_b) AND {alike}"), f"near_rest_{depth}")).distinct()
        if many.isEmpty():
            return gone
        crowd = shared.join(many, "key")
        if not depth:
            crowd = crowd.join(texts, "line").selectExpr("*", "content AS rest", "CAST(NULL AS LONG) AS salt", "0L AS bound", "0L AS gap")
        depth += 1
        shared = folder.write(f"shared_{depth}", crowd.select("key", "line", "pairs", "stored", "first", "rest", "salt", "bound", "gap").mapInArrow(
            _rest_keys(edits), "key long, line long, pairs long, stored boolean, first struct<id: long, place: long>, rest string, salt long, "
                               "bound long, gap long").dropDuplicates(["key", "line", "stored", "rest"]))


def without_repeated_lines(documents: DataFrame, edits: int = EDITS, id_column: str = "doc_id", text_column: str = "text",
                           keep: tuple[str, ...] = (), folder: RunFolder | None = None) -> DataFrame:
    """(id, n_lines, n_removed, text, *keep) of every row, without lines that repeat an earlier line.

    Lines are compared without white space at their ends; order is by document id, then place.  Of
    equal lines the first stays.  A line also goes when any different line that first occurs earlier
    is near to it, whether or not that one stays; so of a chain of near lines only the first stays.
    Near means one edit for every ``PER_EDIT`` characters of the shorter line, and no more than
    ``edits``.  Blank lines stay.  Null texts stay null with no lines.  Rows that repeat an id count as the same place, so equal ones are treated alike;
    rows with a null id come first.
    ``keep`` names further columns to carry along.
    """
    folder = folder or RunFolder(documents.sparkSession, label="lines")
    texts = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("id"), F.col(text_column).alias("text"))
    lines = folder.write("lines", texts.mapInArrow(_occurrences, "line long, id long, place long"))
    firsts = folder.write("firsts", lines.groupBy("line").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("times")))
    near = (_near(texts, firsts, edits, folder) if edits else firsts.select("line").limit(0)).withColumn("near", F.lit(True))
    doubtful = firsts.join(near, "line", "left").where("times > 1 OR near")
    gone = lines.join(doubtful, "line").where("near OR struct(id, place) != first")
    gone = folder.write("gone", gone.groupBy("id").agg(F.collect_set(F.struct("place", "line")).alias("gone")))
    whole = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("id"), F.col(text_column).alias("text"),
                             *(F.col(c).alias(f"k{k}") for k, c in enumerate(keep)))
    kinds = {f"k{k}": documents.schema[c].dataType.simpleString() for k, c in enumerate(keep)}
    cut = whole.join(small(gone), "id", "left").select("id", "text", "gone", *kinds).mapInArrow(
        _cut, "id long, n_lines long, n_removed long, text string" + "".join(f", {k} {t}" for k, t in kinds.items()))
    return cut.select(F.when(F.col("id") != -(1 << 63), F.col("id")).alias(id_column), "n_lines", "n_removed", F.col("text").alias(text_column),
                      *(F.col(f"k{k}").alias(c) for k, c in enumerate(keep)))
