"""Near-duplicate embedding vectors by a pivot-permutation index.

Every vector is described by the few reference vectors (pivots) nearest to it, in order.  Close
vectors see nearly the same pivots, so each vector is listed under its very nearest ones, and those of
one list that share enough of all their pivots are compared by cosine.  The number of pivots grows
with the square root of the rows, which keeps lists short.  A pivot's list is cut into
blocks and each pair of blocks is one small task, which returns counts and a spanning set of links,
never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import connected_components
from feedlake.plans.snapshots import RunFolder

THRESHOLD = 0.93
FEWEST, MOST = 64, 8192  # bounds of the number of pivots, the only part that is not computed from all rows
NEAREST = 10     # pivots that describe a vector
LISTED = 4       # of these, the nearest ones, under which it is looked up
SHARED = 3       # pivots that a pair must have in common to be compared
BLOCK = 512


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as rows of length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(pivots: list[list[float]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                if width not in known:  # any vector can be a reference, so those of other lengths are cut or filled up
                    fitted = np.array([(p + [0.0] * int(width))[:width] for p in pivots])
                    known = {width: fitted / np.maximum(np.linalg.norm(fitted, axis=1, keepdims=True), 1e-300)}
                part = batch.filter(pa.array(widths == width))
                near = np.argsort(-(_unit(part.column("v")) @ known[width].T), axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32), pa.array(near.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "pivots"])
    return run


def _compare(threshold: float):
    def run(cell: pa.Table) -> pa.Table:
        """Links between two blocks of one pivot's list (or within one), counted for both sides."""
        pivot = cell.column("pivot")[0].as_py()
        names, weights = cell.column("id").to_numpy(), cell.column("copies").to_numpy()
        second = cell.column("second").to_numpy(zero_copy_only=False)
        vectors = _unit(cell.column("v"))
        pivots = cell.column("pivots").combine_chunks().flatten().to_numpy().reshape(len(names), -1)
        seen, places = np.unique(pivots, return_inverse=True)
        places = places.reshape(pivots.shape)
        has, listed = np.zeros((2, len(names), len(seen)), np.float32)
        np.put_along_axis(has, places, 1, axis=1)
        np.put_along_axis(listed, places[:, :LISTED], 1, axis=1)
        linked = has @ has.T >= min(SHARED, pivots.shape[1])
        listed = listed[:, seen < pivot]
        linked &= listed @ listed.T == 0  # only under the first list that both are on
        linked &= vectors @ vectors.T >= threshold
        if second.any():
            linked &= second[:, None] != second[None, :]
        np.fill_diagonal(linked, False)
        lowest = names.copy()
        while True:
            reached = np.minimum(lowest, np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
            if (reached == lowest).all():
                break
            lowest = reached
        counts = linked @ weights
        some = counts > 0
        return pa.table({"a": names[some], "b": lowest[some], "links": counts[some].astype(np.int64)})
    return run


def near_duplicates(embeddings: DataFrame, threshold: float = THRESHOLD, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", folder: RunFolder | None = None) -> DataFrame:
    """(id, n_links, component_id, kept) of every row.

    Vectors are linked when their labels are equal and their cosine reaches ``threshold``.  A null
    label, and a vector that is null, empty, zero or holds a null, NaN or infinity, links with
    nothing; neither do vectors of different lengths with each other.  ``n_links`` counts other rows, copies included; ``component_id`` is the smallest id
    reachable.  Rows that repeat an id count as copies with one name.  Other columns are ignored.
    """
    folder = folder or RunFolder(embeddings.sparkSession, label="vectors")
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                             F.col(vector_column).cast("array<double>").alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    useful = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & (F.size("v") > 0) & ~bad & F.exists("v", lambda x: x != 0))
    useful = useful.withColumn("same", F.xxhash64("v", "label")).withColumn("same2", F.hash("v"))
    key = ["label", "same", "same2"]
    distinct = folder.write("distinct", useful.groupBy(key).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("v").alias("v")))
    wanted = min(MOST, max(FEWEST, 2 * math.isqrt(distinct.count())))
    chosen = distinct.orderBy("same", "id").limit(wanted).select("v").collect()
    if not chosen:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    described = distinct.select("label", F.size("v").alias("width"), "id", "copies", "v").mapInArrow(
        _nearest([x.v for x in chosen]), f"label {dict(rows.dtypes)['label']}, width int, id long, copies long, v array<double>, pivots array<int>")
    lists = folder.write("described", described).withColumn("pivot", F.explode(F.slice("pivots", 1, LISTED)))
    group = ["label", "width", "pivot"]
    sizes = lists.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    dealt = lists.join(sizes, group).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        *group, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), (F.col("part") > F.col("other")).alias("second"),
        "id", "copies", "v", "pivots")
    links = folder.write("links", cells.groupBy(*group, "low", "high").applyInArrow(_compare(threshold), "a long, b long, links long"))
    components = connected_components(links.select("a", "b"), folder, "vectors").groupBy("id").agg(F.min("component").alias("component"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    found = (distinct.select(*key, "id", "copies").join(counts, "id", "left").join(components, "id", "left")
             .select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    linked = useful.select("id", *key).join(found.where("n_links > 0"), key).groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component", "id")).alias("kept"))
