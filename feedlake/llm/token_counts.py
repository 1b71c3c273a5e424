"""Exact token counts at every prefix of a text, so that later questions need no tokenizer.

For a tokenizer that drops white space and never joins tokens across it, the count of a prefix is
the count of the prefix before its last unit (a run without white space) plus the tokens of that
unit.  The counts of one text are therefore one running sum over its units, and each distinct unit
is encoded once per worker, with the library itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm.shingles import chunks, text_bytes

REMEMBERED = 600_000  # units whose counts a worker keeps
LONGEST = 64          # longer units are encoded anew each time, so memory stays bounded
# str.split() also splits at the four separators U+001C to U+001F, which tokenizers take as text.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_UNIT = re.compile("[^\t-\r \x85\xa0  -     　]+")
_ODD = ("\x1c", "\x1d", "\x1e", "\x1f")


@lru_cache(maxsize=2)
def load(path: str) -> tuple[Tokenizer, dict[str, int]]:
    """The tokenizer of a .json file and this worker's counts of units."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def units(text: str) -> list[str]:
    """The runs of ``text`` without white space."""
    return [x for x in _SPACE.split(text) if x] if any(c in text for c in _ODD) else text.split()


def _costs(path: str, split: list[list[str]]) -> list[np.ndarray]:
    """Tokens of each unit of each text."""
    tokenizer, known = load(path)
    if len(known) > REMEMBERED:
        known.clear()
    new = list(set(chain.from_iterable(split)).difference(known))
    counts = known
    if new:
        found = dict(zip(new, map(len, tokenizer.encode_batch(new, add_special_tokens=False)), strict=True))
        known.update((k, v) for k, v in found.items() if len(k) <= LONGEST)
        if any(len(k) > LONGEST for k in found):
            counts = known | found
    return [np.fromiter(map(counts.__getitem__, x), np.int32, len(x)) for x in split]


def _word_prefixes(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for a, b in chunks(offsets):
                texts = [x or "" for x in batch.column(1).slice(a, b - a).to_pylist()]
                sums = [np.cumsum(x, dtype=np.int32) for x in _costs(path, [units(x) for x in texts])]
                yield _batch(batch.column(0).slice(a, b - a), np.diff(offsets[a:b + 1]), sums)
    return run


def _character_prefixes(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(text_bytes(batch.column(1))[1])
            for row, text in enumerate(batch.column(1).to_pylist()):
                sums = np.zeros(len(text or ""), np.int32)
                before = 0
                for unit in _UNIT.finditer(text or ""):
                    start, end = unit.span()
                    costs = _costs(path, [list(accumulate(unit.group()))])[0]
                    sums[start:end] = before + costs
                    before += int(costs[-1])
                    sums[end:] = before
                yield _batch(batch.column(0).slice(row, 1), sizes[row:row + 1], [sums])
    return run


def _batch(ids: pa.Array, sizes: np.ndarray, sums: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in sums])]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sums) if sums else np.zeros(0, np.int32)))
    return pa.RecordBatch.from_arrays([ids, pa.array(sizes), lists], names=["id", "n_bytes", "prefix_tokens"])


def prefix_counts(documents: DataFrame, tokenizer_path: str, every: str = "word", id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(id, n_bytes, prefix_tokens) of every row: element k is the token count of the text's first k + 1 units.

    ``every="character"`` stores the count at every character instead: element k is the count of
    the first k + 1 characters.  That encodes every prefix of each distinct unit, so it suits short
    selections.  Null, empty and blank texts have an empty array (zeros at blank characters).
    Special tokens written inside a text count as the library counts them by default; begin and
    end tokens, truncation and padding are off.  Rows that repeat an id are counted one by one.
    """
    run = {"word": _word_prefixes, "character": _character_prefixes}[every]
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run(tokenizer_path), "id long, n_bytes long, prefix_tokens array<int>")
            .withColumnRenamed("id", id_column))


def total(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def fitting(prefix_tokens: Column, budget: int) -> Column:
    """How many leading units (or characters) fit into ``budget`` tokens."""
    return F.size(F.filter(prefix_tokens, lambda count: count <= budget))
