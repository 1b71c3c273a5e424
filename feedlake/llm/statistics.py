"""Surface statistics of whole texts, computed with numpy over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.shingles import chunks, text_bytes, word_hashes

_BYTES = np.arange(256)
_ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_SENTENCE = np.isin(_BYTES, [ord(c) for c in ".,;:'\"-()?"])
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "sentence_mark": _SENTENCE,
    "symbol": ~_ALNUM & ~_SENTENCE & ~_SPACE,
    "line_end": _BYTES == 10,
    "beyond_ascii": _BYTES >= 128,
}
NAMES = ("log_words", "word_bytes", "distinct_words", "top_word", "repeated_pairs", *CLASSES)


def _describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words, first = word_hashes(data, offsets)
    rows = len(offsets) - 1
    out = np.zeros((rows, len(NAMES)))
    sizes, counts = np.diff(offsets), np.diff(first)
    out[:, 0] = np.log1p(counts)
    out[:, 1] = sizes / np.maximum(counts, 1)
    for row in np.flatnonzero(counts):
        own = words[first[row]:first[row + 1]]
        times = np.unique(own, return_counts=True)[1]
        pairs = np.unique(own[1:] * np.uint64(3) + own[:-1])
        out[row, 2:5] = len(times) / len(own), times.max() / len(own), 1 - len(pairs) / max(1, len(own) - 1) if len(own) > 1 else 0
    for k, table in enumerate(CLASSES.values(), 5):
        sums = np.concatenate([[0], np.cumsum(table[data[offsets[0]:offsets[-1]]])])
        at = offsets - offsets[0]
        out[:, k] = (sums[at[1:]] - sums[at[:-1]]) / np.maximum(sizes, 1)
    return out


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for a, b in chunks(offsets):
            found = _describe(data, offsets[a:b + 1])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *(pa.array(found[:, k]) for k in range(len(NAMES)))],
                                             names=[batch.schema.names[0], *NAMES])


def text_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, one double per name in ``NAMES``) of every row.

    Shares are of words (distinct_words, top_word), of neighbouring word pairs (repeated_pairs) or
    of bytes.  Null and empty texts have zeros everywhere.  Repeated ids give a row each.
    """
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_run, "id long, " + ", ".join(f"{name} double" for name in NAMES)))


def with_statistics(rows: DataFrame) -> DataFrame:
    """(row, one double per name in ``NAMES``) of rows (row, text), where ``row`` is any struct."""
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_run, f"row {kind}, " + ", ".join(f"{name} double" for name in NAMES))
