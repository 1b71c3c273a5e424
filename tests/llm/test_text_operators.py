"""Operators on single texts against plain Python or the tokenizer itself, odd rows included."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm import grammar, packing, personal_data, quality, token_counts, toxicity
from feedlake.plans.snapshots import RunFolder

# Made-up texts, with made-up personal data.
TEXTS = ["Hello  world\n\tagain ", None, "", "  \n", "é́ \U0001f600 it's IT'S 12 34\x1cx", "<|endoftext|> a<|startoftext|>", "x" * 3000, "word " * 3000,
         "mail a.b@c-d.example.com, b@x or 1.2.3.4 and 300.1.1.1", "card 4111 1111 1111 1111 phone +1 (555) 010-9999", "Hello  world\n\tagain "]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k if k < 10 else 0, t) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS id", "1 AS score", "2 AS start")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_equal_the_tokenizer(documents, nothing):
    path, tokenizer = _tokenizer("word_bpe_49k.json")
    size = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    out = token_counts.prefix_counts(documents, path).select("doc_id", "n_bytes", token_counts.total(F.col("prefix_tokens"))).collect()
    want = [(k if k < 10 else 0, len((t or "").encode()), size(t)) for k, t in enumerate(TEXTS)]
    assert sorted(map(tuple, out)) == sorted(want)
    assert token_counts.prefix_counts(nothing, path).count() == 0
    short = documents.where("doc_id IN (4, 8)")
    for row in token_counts.prefix_counts(short, path, every="character").collect():
        text = TEXTS[row.doc_id]
        assert row.prefix_tokens == [size(text[:k + 1]) for k in range(len(text))]


def test_packing_is_a_round_trip_without_padding(documents, nothing):
    path, tokenizer = _tokenizer("byte_bpe_50k.json")
    rows = packing.pack(documents.where("doc_id > 0"), path).collect()
    for k, text in enumerate(TEXTS[:10]):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = [int(x) for r in own for x in np.frombuffer(r.ids, "<u4")]
        assert k == 0 or ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.doc_tokens == len(ids) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        total = sum(r.length for r in own)
        assert total <= 1024 and total & (total - 1) == 0 and [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    assert packing.pack(nothing, path).count() == 0


def test_base_spans_and_sanitised_text(documents, nothing):
    found = personal_data.find(documents)
    spans = {r.doc_id: [(s.kind, TEXTS[r.doc_id][s.start:s.end]) for s in r.spans] for r in found.collect() if r.spans}
    assert spans == {8: [("email", "a.b@c-d.example.com"), ("ip", "1.2.3.4")], 9: [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]}
    clean = documents.where("doc_id = 9").select(personal_data.sanitised(F.col("text"), personal_data.base_spans(F.col("text")))).first()[0]
    assert clean == "card [card] phone [phone]"
    assert found.count() == len(TEXTS) and personal_data.find(nothing).count() == 0


def test_terms_that_reveal_a_value(spark):
    # A made-up name stands beside one made-up address in four documents and nowhere else.
    rows = [(k, f"note {w} from Zelphina now at z@mail.example.com {w}") for k, w in enumerate(("alpha", "gamma", "delta", "theta"))]
    rows += [(k, "note from nobody now") for k in range(10, 60)]
    out = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0] == [("secret", "Zelphina"), ("email", "z@mail.example.com")] and out[10] == []


def test_only_revealing_terms_are_looked_up_in_the_documents(spark, scratch_dir):
    # Made-up notes: "note" and "from" stand beside the made-up address, but in most other documents too.
    rows = [(k, f"note {w} from Zelphina at z@mail.example.com {w}") for k, w in enumerate(("alpha", "gamma", "delta", "theta"))]
    rows += [(k, "note from nobody now") for k in range(10, 60)]
    folder = RunFolder(spark, scratch_dir)
    personal_data.find(spark.createDataFrame(rows, "doc_id long, text string"), folder=folder)
    assert {r.term for r in spark.read.parquet(folder.written["holding"]).collect()} == {"zelphina"}


def test_clause_weights():
    symbols = toxicity._Symbols({"fool": "9", "dolt*": "9"})
    weigh = lambda text: toxicity.clause_weights(text, symbols)
    assert weigh("a calm day. kill time") == [0.0]
    assert weigh("I will kill you") == weigh("you I will kill") == [0.75] and 0 < weigh("I will not kill you")[0] < 0.75
    assert weigh("you fool")[0] > weigh("a fool")[0] > weigh("he said fool")[0] > weigh("not a fool")[0] > 0
    assert weigh("doltish! fool") == [0.9, 0.9] and grammar.clause_weight("") == 0


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_scores_without_labels_and_on_odd_rows(spark, documents, nothing, kind):
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1), (2, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int")
    module = toxicity if kind == "toxic" else quality
    out = module.score(documents, module.train(documents, labels)).collect()
    assert len(out) == len(TEXTS) and all(0 <= r.score <= 1 for r in out)
    assert module.score(nothing, module.train(nothing, labels)).count() == 0


def test_scores_separate_held_out_texts(spark):
    # Made-up prose; made-up insults mark the toxic texts and symbols the bad ones.
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 5))
    rows = []
    for k in range(600):
        words = [word() for _ in range(40)]
        if k % 4 == 0:
            words[7] = ("grumbolt", "snarvik")[k % 8 // 4]
        rows.append((k, " ".join(w + "##" if k % 3 == 0 else w for w in words)))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(k, int(k % 3 != 0), int(k % 4 == 0)) for k in range(400)], "doc_id long, quality int, toxic int")
    good = {r.doc_id: r.score >= 0.5 for r in quality.score(documents, quality.train(documents, labels)).collect()}
    toxic = {r.doc_id: r.score >= 0.3 for r in toxicity.score(documents, toxicity.train(documents, labels)).collect()}
    assert np.mean([good[k] == (k % 3 != 0) for k in range(400, 600)]) > 0.98
    assert np.mean([toxic[k] == (k % 4 == 0) for k in range(400, 600)]) > 0.98
