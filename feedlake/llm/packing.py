"""Training sequences of full length, packed from documents in the order of a space-filling curve.

Each document's hashed word vector is projected to four dimensions; its place on a Hilbert curve
through them is the sort key, so that texts with like words come to lie side by side.  Spark
range-sorts the texts by that key.  Each range is then tokenized and cut into sequences as it
streams past, so no task holds more than one document and one sequence.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.curve import text_keys
from feedlake.llm.shingles import chunks, text_bytes

LENGTH = 1024
END_OF_DOCUMENT = 0
OUT_ROWS = 20_000
# How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a tokenizers .json file, run by a faster library.

    The file spells each byte as one printable character: printable ones as themselves, the others
    from U+0100 on, in order.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(x for x in range(256) if x not in set(plain))}
    special = {x["content"]: x["id"] for x in stored["added_tokens"]}
    ranks = {bytes(spelled[c] for c in token): number for token, number in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for a, b in chunks(offsets):
            keys = pa.array(text_keys(data, offsets[a:b + 1]))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), keys], names=["id", "text", "key"])


def _lengths(left: int, length: int) -> list[int]:
    """Powers of two, largest first, that add up to what is left at the end of a range."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if left >> k & 1]


def _pack(path: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(path)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        waiting: list[tuple] = []  # pieces of the sequence being filled: id, start, token ids, tokens of the document
        filled = 0

        def close(at_most: int) -> None:
            """Give out the first ``at_most`` waiting tokens as one sequence."""
            nonlocal sequence, filled
            offset = 0
            while offset < at_most:
                name, start, ids, size = waiting.pop(0)
                take = min(len(ids), at_most - offset)
                rows.append((name, start, take, size, sequence, offset, ids[:take].tobytes()))
                if take < len(ids):
                    waiting.insert(0, (name, start + take, ids[take:], size))
                offset += take
            sequence, filled = sequence + 1, filled - at_most

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=names)

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                ids = np.empty(len(own) + 1, "<u4")
                ids[:-1], ids[-1] = own, END_OF_DOCUMENT
                waiting.append((name, 0, ids, len(ids)))
                filled += len(ids)
                while filled >= length:
                    close(length)
                if len(rows) >= OUT_ROWS:
                    yield batch_of(rows)
                    rows.clear()
        for part in _lengths(filled, length):
            close(part)
        yield batch_of(rows)
    return run


def pack(documents: DataFrame, tokenizer_path: str, length: int = LENGTH, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence: (id, start, length, doc_tokens, sequence_id, offset, ids).

    A document is its token ids and one 0.  It may be cut anywhere and each id lies in exactly one
    piece: ``start`` counts the document's ids before the piece, ``offset`` the sequence's.  ``ids``
    holds the piece's ids as little-endian 32-bit numbers.  Sequences have ``length`` ids (a power
    of two); what is left at the end of a sorted range fills shorter ones whose lengths are powers
    of two, so nothing needs padding.  Null and empty texts are a single 0.  Rows that repeat an
    id are packed one by one; an empty table gives no rows.  Other columns are ignored.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_with_keys, "id long, text string, key long")
            .repartitionByRange("key", "id").sortWithinPartitions("key", "id", F.length("text"))
            .mapInArrow(_pack(tokenizer_path, length),
                        "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
            .withColumnRenamed("id", id_column))
