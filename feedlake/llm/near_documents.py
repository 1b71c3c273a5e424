"""Near-duplicate documents by MinHash signatures, banding and exact checks of the full sets.

1. Each document's distinct word shingles are hashed; many universal hash functions give their
   minima, groups of minima give band keys, and the low bits of all minima give a short signature.
2. Documents with equal shingle sets are one text from here on: copies never form pairs.
3. Texts sharing a band key are candidates.  In each band the text with most company over all its
   bands, the centre, is compared first; what it links is one component at once, so a group of
   thousands of near copies costs thousands of comparisons, not millions.  After that every
   remaining candidate pair between different components is compared.
4. A pair is linked only if its full shingle sets reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import connected_components
from feedlake.llm.shingles import chunks, mix, shingle_hashes, text_bytes
from feedlake.operators.dimensions import small
from feedlake.plans.snapshots import RunFolder

WORDS = 5
THRESHOLD = 85             # percent of the union that two sets share
HASHES = 384               # minima of a signature; 24 longs of 4 bits each
ROWS = 6                   # minima of a band
MISSED = 1 / 80_000        # share of the pairs at the threshold that meet in no band
DEVIATIONS = 4.2           # standard deviations above the mean that signatures at the threshold may differ
MEMBERS_PER_TASK = 256     # of one centre; more are split over several groups
BROADCAST_IDS = 1_000_000  # 8 bytes each

_RANDOM = np.random.default_rng(7)
_FACTORS = (_RANDOM.integers(0, 1 << 31, HASHES, dtype=np.uint32) << 1) | 1
_SHIFTS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_SIGNATURE = [f"g{k}" for k in range(HASHES // 16)]


def _bands(threshold: int) -> int:
    """How many bands let a pair at the threshold meet in one of them, but for ``MISSED``; as many as the minima allow."""
    apart = 1 - (threshold / 100) ** ROWS
    return min(HASHES // ROWS, math.ceil(math.log(MISSED) / math.log(apart))) if 0 < apart < 1 else 1


def _most_different(threshold: int) -> int:
    """The signature places in which a pair at the threshold may differ; one in 16 unequal minima has equal low bits."""
    share = (1 - threshold / 100) * 15 / 16
    return math.ceil(HASHES * share + DEVIATIONS * math.sqrt(HASHES * share * (1 - share)))


def _minima(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over each row's shingles; rows must not be empty."""
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(x * _FACTORS[k] + _SHIFTS[k], first)
    return out


def _describe(n_bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in chunks(offsets):
                hashes, first = shingle_hashes(data, offsets[a:b + 1], WORDS)
                sizes, sums, mixed = (np.zeros(b - a, t) for t in (np.int64, np.uint64, np.uint64))
                for row in range(b - a):
                    own = np.unique(hashes[first[row]:first[row + 1]])
                    sizes[row], sums[row], mixed[row] = len(own), own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
                full = np.flatnonzero(sizes)
                bands = np.zeros((b - a, n_bands), np.uint64)
                signature = np.zeros((b - a, len(_SIGNATURE)), np.uint64)
                if len(full):
                    minima = _minima(hashes, first[full]).astype(np.uint64)
                    for band in range(n_bands):
                        key = np.full(len(full), band, np.uint64)
                        for k in range(band * ROWS, band * ROWS + ROWS):
                            key = mix(key + minima[:, k] + np.uint64(k << 33))
                        bands[full, band] = key
                    low = mix(minima) & np.uint64(15)
                    for k in range(HASHES):
                        signature[full, k // 16] |= low[:, k] << np.uint64(4 * (k % 16))
                lists = pa.ListArray.from_arrays(np.arange(0, (b - a + 1) * n_bands, n_bands, dtype=np.int32),
                                                 pa.array(bands.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(a, b - a) for k in (0, 2, 3)), pa.array(sizes), pa.array(sums.view(np.int64)),
                     pa.array(mixed.view(np.int64)), lists, *(pa.array(signature[:, k].copy().view(np.int64)) for k in range(len(_SIGNATURE)))],
                    names=["id", "own_id", "mark", "n", "s1", "s2", "bands", *_SIGNATURE])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for a, b in chunks(offsets):
            hashes, first = shingle_hashes(data, offsets[a:b + 1], WORDS)
            own = [np.unique(hashes[first[row]:first[row + 1]]).tobytes() for row in range(b - a)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(own, pa.binary())], names=["id", "items"])


def _linked(threshold: int):
    """Compare the members that follow each centre with it; only one centre is held at a time."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = np.zeros(0, np.uint64)
        for batch in batches:
            found: list[tuple[int, int]] = []
            for a, is_member, b, raw in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3)), batch.column(4), strict=True):
                own = np.frombuffer(raw.as_buffer(), np.uint64)
                if not is_member:
                    items = own
                    continue
                at = np.searchsorted(items, own)
                shared = int((items[np.minimum(at, len(items) - 1)] == own).sum())
                if 100 * shared >= threshold * (len(items) + len(own) - shared):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
    return compare


def verify(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose sets share at least ``threshold`` percent of their union."""
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).alias("parts"))
    dealt = pairs.join(sizes, "a").select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), "b")
    members = dealt.join(sets, dealt.b == sets.id).select("a", "part", F.lit(1).alias("member"), "b", "items")
    heads = dealt.select("a", "part").distinct()
    centres = heads.join(sets, heads.a == sets.id).select("a", "part", F.lit(0).alias("member"), F.col("a").alias("b"), "items")
    return (centres.unionByName(members).repartition("a", "part").sortWithinPartitions("a", "part", "member")
            .mapInArrow(_linked(threshold), "a long, b long"))


def _alike(left: str, right: str, threshold: int) -> F.Column:
    """Whether two signatures differ in few enough of their 4-bit places."""
    terms = []
    for g in _SIGNATURE:
        x = f"({left}.{g} ^ {right}.{g})"
        terms.append(f"bit_count(({x} | shiftright({x}, 1) | shiftright({x}, 2) | shiftright({x}, 3)) & 1229782938247303441L)")
    return F.expr(f"{' + '.join(terms)} <= {_most_different(threshold)}")


def _in_mixed_bands(company: DataFrame, joined: DataFrame) -> DataFrame:
    """(key, id, component) of the texts in bands that hold more than one component; a text without links is its own."""
    placed = company.join(joined, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return placed.join(mixed.select("key"), "key", "left_semi")


def near_duplicates(documents: DataFrame, threshold: int = THRESHOLD, id_column: str = "doc_id",
                    text_column: str = "text", folder: RunFolder | None = None) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row of ``documents``, as in ``distinct_rows``.

    Of several rows with the same id and text only one can be kept.
    """
    rows = distinct_rows(documents, threshold, id_column, text_column, folder)
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return rows.select(id_column, "n_shingles", "component_id", F.when(F.col("copy") == 1, F.col("kept")).when(
        F.col(id_column).isNotNull(), False).alias("kept"))


def distinct_rows(documents: DataFrame, threshold: int = THRESHOLD, id_column: str = "doc_id",
                  text_column: str = "text", folder: RunFolder | None = None) -> DataFrame:
    """(id, mark, n_shingles, component_id, kept, times) of every distinct row of ``documents``.

    ``mark`` is a hash of the text and ``times`` how many rows have this id and text.  Two documents are linked when their sets of 5-word shingles share at least ``threshold``
    percent of their union; ``component_id`` is the smallest id reachable over links and ``kept``
    marks one row that has it.  Null and empty texts, and texts of white space, have no shingles
    and are linked with nothing.  Rows with a null id keep a null component.  Different texts of
    one id are compared like any others, and each can be kept.  Other columns are ignored.
    """
    folder = folder or RunFolder(documents.sparkSession, label="near")
    # Ids may repeat, so up to the last step ``id`` is a hash of a row's id and text.
    own_id = F.col(id_column).cast("long")
    texts = documents.select(F.xxhash64(own_id, text_column).alias("id"), F.col(text_column).alias("text"), own_id.alias("own_id"),
                             F.xxhash64(text_column).alias("mark"))
    described = folder.write("described", texts.mapInArrow(
        _describe(_bands(threshold)), "id long, own_id long, mark long, n long, s1 long, s2 long, bands array<long>, " + ", ".join(f"{g} long" for g in _SIGNATURE)))
    same = ["n", "s1", "s2"]
    filled = described.where("n > 0 AND own_id IS NOT NULL")
    copies = filled.groupBy(same).agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    copies = folder.write("copies", copies)
    grouped = filled.select("id", *same).join(copies, same).select("id", "first_id").where("id != first_id")
    grouped = folder.write("grouped", grouped.distinct())
    texts_left = filled.join(grouped.select("id"), "id", "left_anti")

    keys = texts_left.select("id", F.explode("bands").alias("key")).distinct()
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    company = folder.write("company", keys.join(shared, "key"))
    degree = company.groupBy("id").agg(F.sum("size").alias("degree"))
    ranked = company.join(degree, "id")
    centres = ranked.groupBy("key").agg(F.max_by("id", F.struct("degree", -F.col("id"))).alias("centre"))
    ids = small(degree.select("id"), BROADCAST_IDS)
    signatures = folder.write("signatures", described.join(ids, "id", "left_semi").select("id", "bands", *_SIGNATURE))
    sets = folder.write("sets", texts.join(ids, "id", "left_semi").mapInArrow(_sets, "id long, items binary")
                        .where("length(items) > 0"))

    around = company.join(centres, "key").where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    left, right = signatures.alias("l"), signatures.alias("r")
    around = (around.join(left, F.col("a") == F.col("l.id")).join(right, (F.col("b") == F.col("r.id")) & _alike("l", "r", threshold))
              .select("a", "b").distinct())
    around = folder.write("around", around)
    first_links = folder.write("first_links", verify(around, sets, threshold))
    joined = connected_components(first_links, folder, "first")

    # Signatures are wide, so they are joined last, to the texts that still need comparing.
    marked = folder.write("marked", _in_mixed_bands(company, joined).join(signatures, "id").where("array_contains(bands, key)"))
    left, right = marked.alias("l"), marked.alias("r")
    across = left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.id") < F.col("r.id"))
                       & (F.col("l.component") != F.col("r.component")) & _alike("l", "r", threshold)
                       # A pair that shares several bands is compared under the first of them only.
                       & (F.array_intersect("l.bands", "r.bands")[0] == F.col("l.key")))
    across = folder.write("across", across.select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct())
    links = first_links.unionByName(verify(across, sets, threshold))
    reached = connected_components(links, folder, "all").groupBy("id").agg(F.min("component").alias("component"))
    # Exact copies take the component of the text they repeat, without being part of the graph.
    copied = grouped.join(reached.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "id", F.coalesce("component", "first_id").alias("component"))
    linked = reached.unionByName(copied)
    linked = linked.unionByName(linked.select(F.col("component").alias("id"), "component")).groupBy("id").agg(F.min("component").alias("component"))
    rows = described.groupBy("id").agg(*(F.first(c).alias(c) for c in ("own_id", "mark", "n")), F.count("*").alias("times"))
    linked = folder.write("linked", linked.join(described.select("id", "own_id", "mark").distinct(), "id"))
    heads = linked.groupBy("component").agg(F.min(F.struct("own_id", "mark")).alias("head"))
    placed = rows.join(linked.join(small(heads), "component").select("id", "head"), "id", "left")
    return placed.select(
        F.col("own_id").alias(id_column), "mark", F.col("n").alias("n_shingles"), F.coalesce("head.own_id", "own_id").alias("component_id"),
        F.when(F.col("own_id").isNotNull(), F.coalesce(F.col("head") == F.struct("own_id", "mark"), F.lit(True))).alias("kept"), "times")
