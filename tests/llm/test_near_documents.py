"""Near-duplicate groups against all pairs of the same sets in plain Python."""

import random

import pytest

import corpus_pipeline
from feedlake.llm.near_documents import _in_mixed_bands, near_duplicates


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows, threshold=85):
    sets = [(i, shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= threshold * len(a | b):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return {i: (len(s), top(i)) for i, s in sets}


def made_up_rows():
    """Made-up words: unrelated texts, chains and stars of edited copies, exact copies, odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = []
    for _ in range(30):
        texts.append(" ".join(word() for _ in range(rng.randint(1, 200))))
    base = [word() for _ in range(150)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    for _ in range(40):
        base = list(base)
        base[rng.randrange(len(base))] = word()
        texts.append("\n".join(base))
    texts += [texts[40]] * 7 + [texts[40].upper(), None, "", " \t\n", "One two", "one  TWO", "one two three", "É é " * 9, "x " * 3000]
    return list(enumerate(texts, 5))


@pytest.fixture(scope="module")
def found(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS n", "1 AS id", "2 AS component")
    return rows, near_duplicates(df).collect()


def test_components_match_all_pairs(found):
    rows, out = found
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute(rows)


def test_one_kept_per_component(found):
    rows, out = found
    assert len(out) == len(rows) and sum(r.kept for r in out) == len({r.component_id for r in out})


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []
    twice = spark.createDataFrame([(4, "a b c d e f"), (4, "a b c d e f"), (9, "A b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    out = near_duplicates(twice).collect()
    assert sorted((r.doc_id, r.component_id) for r in out if r.doc_id) == [(4, 4), (4, 4), (9, 4)] and len(out) == 4


def test_every_text_of_a_shared_id_is_compared(spark):
    one, other = (" ".join(f"{name}{k}" for k in range(120)) for name in ("a", "b"))  # made-up words
    rows = [(1, one), (1, other), (2, one + " end"), (3, other + " end"), (4, "c d e f g h")]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in out) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_pairs_just_above_a_lower_threshold(spark):
    # Made-up words; each pair shares 89 of 111 shingles, 80.2 %.
    rows = []
    for k in range(300):
        words = [f"w{k}x{n}" for n in range(104)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join([*words[:93], *(f"v{k}x{n}" for n in range(11))]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_near_copies(spark, df, "").collect()) == list(range(0, 600, 2))
    assert all(r.kept for r in near_duplicates(df).collect())


def test_rows_of_a_shared_id_are_kept_one_by_one(spark):
    one, other = (" ".join(f"{name}{k}" for k in range(120)) for name in ("a", "b"))  # made-up words
    rows = [(2, one), (5, one), (5, other), (7, other + " end"), (8, "c d e f g h"), (8, "c d e f g h")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = near_duplicates(df).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in out) == [
        (2, 2, True), (5, 2, False), (5, 5, True), (7, 5, False), (8, 8, False), (8, 8, True)]
    assert sorted(map(tuple, corpus_pipeline.one_of_near_copies(spark, df, "").collect())) == [(2, one), (5, other), (8, "c d e f g h")]


def test_only_texts_of_bands_with_several_components_are_left_to_compare(spark):
    company = spark.createDataFrame([(10, 1), (10, 2), (20, 1), (20, 3), (30, 4), (30, 5)], "key long, id long")
    joined = spark.createDataFrame([(1, 1), (2, 1)], "id long, component long")
    left = _in_mixed_bands(company, joined)
    assert left.columns == ["key", "id", "component"]
    assert sorted(map(tuple, left.collect())) == [(20, 1, 1), (20, 3, 3), (30, 4, 4), (30, 5, 5)]
