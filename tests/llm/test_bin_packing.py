"""Whole documents in few sequences: the search against every possible packing, the rows against the tokenizer."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedlake.llm import bin_completion, bin_packing, word_ids


def _fewest_by_trying_all(items, capacity):
    items, best = sorted(items, reverse=True), [len(items)]

    def place(k, rooms):
        if len(rooms) >= best[0]:
            return
        if k == len(items):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= items[k]}:
            rest = list(rooms)
            rest.remove(room)
            place(k + 1, [*rest, room - items[k]])
        place(k + 1, [*rooms, capacity - items[k]])

    place(0, [])
    return best[0]


def _size(bins, counts, capacity):
    """The number of bins, after checking that they hold exactly the items and none is overfull."""
    held = Counter()
    for times, pattern in bins:
        assert times > 0 and sum(x * n for x, n in pattern) <= capacity
        held.update({x: times * n for x, n in pattern})
    assert held == Counter(counts)
    return sum(times for times, _ in bins)


def test_search_finds_the_fewest_bins():
    rng, better = random.Random(1), 0
    for _ in range(300):
        capacity = rng.choice([20, 50, 100])
        items = [rng.randint(capacity // 8, capacity * 2 // 3) for _ in range(rng.randint(0, 10))]
        counts = Counter(items)
        found = _size(bin_completion.complete(counts, capacity), counts, capacity)
        by_fit = _size(bin_completion.best_fit(counts, capacity), counts, capacity)
        assert bin_completion.fewest(counts, capacity) <= found == (_fewest_by_trying_all(items, capacity) if items else 0)
        better += found < by_fit
    assert better


def test_search_improves_on_best_fit_for_many_items():
    counts = Counter(np.random.default_rng(1).integers(900, 2500, 20_000).tolist())
    assert _size(bin_completion.complete(counts, 4096), counts, 4096) < _size(bin_completion.best_fit(counts, 4096), counts, 4096)


def test_fillings_are_not_dominated():
    # 7 alone fills the room, so no filling with shorter items is needed.
    assert bin_completion.fillings(7, {7: 1, 4: 2, 3: 1}) == [(7,)]
    # 5 fits where 4 or 3 would, and nothing fits beside it.
    assert bin_completion.fillings(6, {5: 1, 4: 1, 3: 1}) == [(5,)]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizer(path):
    tokenizer, own, rng = Tokenizer.from_file(path), word_ids.load(path), random.Random(4)
    assert own.fast is not None
    letters = "abcSTMDREVElüßÉ漢각Жς'''  \n\t0129½,.!?-" + "".join(word_ids._SAMPLES)
    odd = ["\x01", "\0", "́", "ﬁ", "\U0001f600", "\x1c", "<|endoftext|>", "İ", "　", "가"]
    texts = ["".join(rng.choice(letters) if rng.random() < 0.99 else rng.choice(odd) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["", "ab" * 20_000]
    for k in range(0, len(texts), 100):
        for text, ids in zip(texts[k:k + 100], own.encode(texts[k:k + 100], 1), strict=True):
            assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], text


def test_every_id_lies_in_one_piece_and_one_sequence(spark, path):
    texts = [None, "", "a b c", "word " * 50, "word " * 50, "x1 " * 70, "one two three four five six seven"]
    rows = [(k % 6, text) for k, text in enumerate(texts)] + [(None, "no id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS length", "'x' AS sequence_id")
    packed = bin_packing.pack(bin_packing.pieces(documents, path, length=32), capacity=32).collect()
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for name, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.update((name, k // 32, k, tuple(ids[k:k + 32])) for k in range(0, len(ids), 32))
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in packed) == want
    sequences = {r.sequence_id for r in packed}
    for sequence in sequences:
        own = sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))] and sum(r.length for r in own) <= 32
    assert len(sequences) == -(-sum(r.length for r in packed) // 32)


def test_empty_tables_and_impossible_lengths(spark, path):
    assert bin_packing.pack(bin_packing.pieces(spark.createDataFrame([], "doc_id long, text string"), path)).count() == 0
    for length in (0, 5000, None):
        with pytest.raises(ValueError):
            bin_packing.pack(spark.createDataFrame([(1, length)], "k int, length long"))
