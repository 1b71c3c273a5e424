"""Documents packed whole into as few training sequences as possible.

Only documents longer than a sequence are cut.  Which lengths share a sequence is decided from the
number of pieces of each length, a table of at most as many rows as a sequence has tokens
(``bin_completion``).  Spark numbers the pieces of each length, and a piece's number tells its
sequence and its place there, so the pieces themselves never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from feedlake.llm import bin_completion, word_ids
from feedlake.llm.shingles import chunks, text_bytes
from feedlake.operators.ordering import positions
from feedlake.plans.snapshots import RunFolder

LENGTH = 4096
END_OF_DOCUMENT = 1
_NUMBERS = 40  # bits for the number of a piece among those of its length


def _cut(path: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_ids.load(path)
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for a, b in chunks(offsets):
                texts = [x or "" for x in batch.column(1).slice(a, b - a).to_pylist()]
                ids = tokenizer.encode(texts, END_OF_DOCUMENT)
                sizes = np.array([len(x) for x in ids])
                pieces = -(-sizes // length)
                row = np.repeat(np.arange(len(ids)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                own = np.minimum(length, sizes[row] - start)
                ends = np.concatenate([[0], np.cumsum(own * 4)]).astype(np.int64)
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(ids))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(own), data.cast(pa.binary())], names=["id", "piece", "start", "length", "ids"])
    return run


def pieces(documents: DataFrame, tokenizer_path: str, length: int = LENGTH, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """(id, piece, start, length, ids): each document's token ids and one 1, cut every ``length`` ids.

    ``start`` counts the document's ids before the piece; ``ids`` are little-endian unsigned 32-bit
    numbers.  Null and empty texts are a single 1.  Repeated rows give pieces each; other columns
    are ignored.
    """
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_cut(tokenizer_path, length), "id long, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", id_column))


class _Plan:
    """Where the n-th piece of each length goes: its sequence and its offset there."""

    def __init__(self, bins: bin_completion.Bins):
        rows, taken, sequence = [], {}, 0
        for times, pattern in bins:
            offset = 0
            for length, copies in pattern:
                first = taken.get(length, 0)
                rows.append(((length << _NUMBERS) + first, first, sequence, copies, offset))
                taken[length] = first + times * copies
                offset += length * copies
            sequence += times
        self.keys, self.first, self.sequence, self.copies, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T.copy()

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("_length", "_number"))
            at = np.searchsorted(self.keys, (length << _NUMBERS) + number - 1, "right") - 1
            place = number - 1 - self.first[at]
            columns = [*batch.columns[:-2], pa.array(self.sequence[at] + place // self.copies[at]),
                       pa.array(self.offset[at] + place % self.copies[at] * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-2], "sequence_id", "offset"])


def pack(rows: DataFrame, capacity: int = LENGTH, length_column: str = "length", nodes: int = bin_completion.NODES) -> DataFrame:
    """``rows`` with the sequence of each and its offset there: (..., sequence_id, offset).

    Lengths lie between 1 and ``capacity``; other values, or none, are an error.  No sequence holds
    more than ``capacity``, offsets leave no gaps, and all other columns pass through.  Rows of one
    length are interchangeable, so ties and repeated rows need no rule.  ``nodes`` bounds the
    search for fewer sequences.  An empty table gives no rows.
    """
    clash = {"sequence_id", "offset"} & set(rows.columns)
    if clash:
        raise ValueError(f"rows already have {sorted(clash)}")
    stored = RunFolder(rows.sparkSession, label="pieces").write("rows", rows.withColumn("_length", F.col(length_column).cast("long")))
    # At most ``capacity`` rows: one per length.
    counts = {r["_length"]: r["count"] for r in stored.groupBy("_length").count().collect()}
    if any(x is None or not 0 < x <= capacity for x in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    numbered = positions(stored, [F.xxhash64(*rows.columns)], groups=["_length"], name="_number")
    kept = StructType([*rows.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())
    plan = _Plan(bin_completion.complete(counts, capacity, nodes))
    return numbered.select(*rows.columns, "_length", "_number").mapInArrow(plan.__call__, kept)
