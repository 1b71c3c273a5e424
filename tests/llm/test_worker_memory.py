"""What a Python worker holds at once while it reads many texts."""

import tracemalloc

import pyarrow as pa
import pytest

from feedlake.llm import line_copies, near_documents, statistics

TEXTS = [" ".join(f"w{(k * 7919 + n) % 5000}" for n in range(300)) for k in range(3000)]  # made up for the test; 5 MB
IDS = pa.array(range(len(TEXTS)), pa.int64())


@pytest.mark.parametrize("read", [near_documents._describe(2), near_documents._sets, statistics._run])
def test_texts_are_read_in_small_parts(read):
    batch = pa.RecordBatch.from_arrays([IDS, pa.array(TEXTS), IDS, IDS], names=["id", "text", "own_id", "mark"])
    tracemalloc.start()
    rows = sum(len(part) for part in read(iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(TEXTS)
    assert most < 15_000_000


def test_cut_texts_are_passed_on_in_small_parts():
    gone = pa.nulls(len(TEXTS), pa.list_(pa.struct([("place", pa.int64()), ("line", pa.int64())])))
    batch = pa.RecordBatch.from_arrays([IDS, pa.array(TEXTS), gone, IDS], names=["id", "text", "gone", "k0"])
    parts = list(line_copies._cut(iter([batch])))
    assert max(map(len, parts)) <= 500
    assert [x for part in parts for x in part.column("text").to_pylist()] == TEXTS
    assert [x for part in parts for x in part.column("k0").to_pylist()] == IDS.to_pylist()
