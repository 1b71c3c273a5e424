"""Operators over a whole corpus against brute force on small made-up rows."""

import random
import re

import numpy as np

from feedlake.llm import benchmark_index, line_copies, near_vectors, url_rules
from feedlake.llm.edit_distance import _table, within


def test_edit_distance_bound():
    rng = random.Random(1)
    for _ in range(3000):
        a = "".join(rng.choice("ab") for _ in range(rng.randint(0, 30)))
        b = "".join(c for c in a if rng.random() > 0.05) + rng.choice(["", "b", "ab"])
        assert all(within(a, b, k) == (_table(a, b) <= k) for k in (1, 2, 3))


def test_lines_that_stay_are_far_apart(spark):
    rng = random.Random(2)
    base = ["".join(rng.choice("abcdef ") for _ in range(50)).strip() + "x" for _ in range(12)]
    rows = []
    for k in range(40):
        lines = []
        for _ in range(4):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                line[rng.randrange(len(line))] = rng.choice("uvw")
            lines.append("".join(line))
        rows.append((k, "\n".join([*lines, "short"])))
    rows += [(90, None), (91, ""), (92, "short"), (None, "short\n\nshort")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS line", "1 AS id")
    out = {r.doc_id: r for r in line_copies.without_repeated_lines(df, keep=("line", "id")).collect()}
    assert len(out) == len(rows) and out[90].text is None and out[None].text == "short\n" and out[92].text == "" and out[0].line == "x"
    stay = [x for k in range(40) for x in out[k].text.split("\n") if x]
    assert all(_table(a, b) > 2 for i, a in enumerate(stay) for b in stay[:i])
    assert "short" not in stay
    earlier = ["short"]
    for k in range(40):
        kept = out[k].text.split("\n")
        for line in rows[k][1].split("\n"):
            assert line in kept or any(_table(line, x) <= 2 for x in earlier)
            earlier.append(line)
    assert line_copies.without_repeated_lines(df.limit(0)).count() == 0


def _kept_lines(rows: list[tuple[int, str]], edits: int = 2) -> dict[int, str]:
    """The texts without every line that an earlier different line is near to, or that is repeated, by comparing all."""
    earlier, out = [], {}
    for name, text in rows:
        kept = []
        for line in text.split("\n"):
            if line not in earlier:
                if not any(_table(line, x) <= min(edits, min(len(line), len(x)) // line_copies.PER_EDIT) for x in earlier):
                    kept.append(line)
                earlier.append(line)
        out[name] = "\n".join(kept)
    return out


def test_lines_near_an_earlier_one_go_also_in_crowds(spark, monkeypatch):
    monkeypatch.setattr(line_copies, "CROWD", 20)
    rng = random.Random(8)
    rows = []
    for k in range(60):
        day = "".join(rng.choice("0123456789") for _ in range(8))
        lines = [f"Posted by the editors on {day} in all regions", f"No {day[:5]} {day[5:]}", f"{day} {day[::-1]} " + "ab" * rng.randint(1, 9)]
        lines.append(lines[0][:rng.randrange(40)] + lines[0][rng.randrange(36, 44):])
        rows.append((k, "\n".join(x.strip() for x in lines)))
    out = {r.doc_id: r.text for r in line_copies.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == _kept_lines(rows)


def test_chains_of_near_lines_leave_the_first(spark):
    chain = ["the quick brown fox jumps over it", "the quick brown fox jumps over 12", "the quick brown fox jumps 3ver412", "Page 10 of 11", "Page 19 of 12"]
    df = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    assert [r.text for r in line_copies.without_repeated_lines(df).orderBy("doc_id").collect()] == [chain[0], "", "", chain[3], chain[4]]
    assert [r.n_removed for r in line_copies.without_repeated_lines(df, edits=0).collect()] == [0] * 5


def test_passages_match_every_window(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("the of and in to was for".split()) if rng.random() < 0.6 else rng.choice("abcdefgh") + str(rng.randint(0, 40))
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate([3, 9, 10, 11, 25, 40, 1])] + [(7, None), (8, " .. ")]
    texts = []
    for k in range(60):
        words = [word() for _ in range(rng.randint(0, 60))]
        source = items[k % 7][1].split()
        cut = rng.randint(0, 3)
        texts.append((k, "-".join([*words, *source[cut:cut + rng.randint(5, 40)], word()]).upper()))
    texts += [(70, None), (71, ""), (1, texts[1][1]), (1, "other text")]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    want = []
    for k, text in texts:
        words, hit, met = find(text), set(), set()
        for item, passage in items:
            passage = find(passage)
            size = min(10, len(passage))
            windows = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if size else set()
            for i in range(len(words) - size + 1 if size else 0):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    met.add(str(item))
        want.append((k, len(words), len(hit), sorted(met)))
    documents, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    out = benchmark_index.contamination(documents, benchmark).drop("mark").collect()
    assert sorted(map(tuple, out)) == sorted(want)
    assert benchmark_index.contamination(documents.limit(0), benchmark).count() == 0
    assert benchmark_index.contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_vectors_link_as_in_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    vectors = np.concatenate([c + rng.normal(size=(25, 16)) * 0.22 for c in centres])
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)] + [(900, vectors[0].tolist(), 0)]
    odd = [(901, None, 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, vectors[0].tolist(), None), (905, [None] * 16, 1)]
    out = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    links = ((unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])).sum(axis=1) - 1
    found = np.array([out[r[0]].n_links for r in rows])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum() > 0
    assert all(out[k[0]].n_links == 0 and out[k[0]].kept for k in odd) and out[900].component_id == 0


def test_url_verdicts(spark):
    rules = [url_rules.UrlRule("allow", "org", "/"), url_rules.UrlRule("block", "a.org", "/x/")]
    urls = ["http://A.ORG/x/1?q", "https://b.a.org/x/", "http://ba.org/x/", "http://a.org", "http://a.org/xy#/x/", None, "", "no scheme", "z://org/", "://net/x/2"]
    many = [f"http://a.org/x/{k}" for k in range(30)] + [f"http://c.org/y/{k}" for k in range(30)]
    df = spark.createDataFrame(list(enumerate(urls + many)), "page_id long, url string").selectExpr("*", "'h' AS host", "1 AS id")
    out = {r.page_id: tuple(r)[1:] for r in url_rules.judge(df, rules).collect()}
    assert out[0] == ("a.org", "/x/1", "a.org/x/", "block") and out[1][2:] == ("a.org/x/", "block") and out[2][2:] == ("org/", "allow")
    assert out[3] == ("a.org", "", None, "allow") or out[3][2] is None
    assert out[4][2:] == ("org/", "allow") and out[5][:3] == out[6][:3] == out[7][:3] == ("", "", None)
    assert out[8][2] == "org/" and out[9] == ("net", "/x/2", None, "block")
    assert url_rules.judge(df.limit(0), rules).count() == 0


def test_passages_in_documents_without_an_id(spark):
    item = "one two three four five six seven eight nine ten"  # made-up text
    documents = spark.createDataFrame([(None, f"so {item} then"), (None, "clean"), (3, item)], "doc_id long, text string")
    out = benchmark_index.contamination(documents, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_hit) for r in out) == [(0, 0), (0, 10), (3, 10)]


def test_parts_deep_in_a_path_decide(spark):
    # Made-up pages; only the sixth segment tells which are blocked.
    deep = lambda k, part: (k, f"https://s{k}.example/a{k}/b{k}/c{k}/d{k}/e{k}/{part}/{k}")
    rows = [(k, f"https://{host}.example/a{k}/b{k}/c{k}/d{k}/e{k}/{part}/{k}") for k, (host, part) in enumerate([("bad", "ads"), ("good", "news")] * 20)]
    pages = spark.createDataFrame([*rows, deep(90, "ads"), deep(91, "news")], "page_id long, url string")
    rules = [url_rules.UrlRule("block", "bad.example", ""), url_rules.UrlRule("allow", "good.example", "")]
    out = {r.page_id: r.verdict for r in url_rules.judge(pages, rules).collect()}
    assert (out[90], out[91]) == ("block", "allow")


def test_most_links_are_found_among_many_vectors_of_two_lengths(spark):
    rng = np.random.default_rng(5)
    rows = []
    for width in (48, 32):
        base = rng.normal(size=(1500, width))
        base /= np.linalg.norm(base, axis=1, keepdims=True)
        other = rng.normal(size=base.shape)
        other -= (other * base).sum(axis=1, keepdims=True) * base
        other /= np.linalg.norm(other, axis=1, keepdims=True)
        cosine = rng.uniform(0.93, 0.95, (len(base), 1))
        rows += [(len(rows) + k, v.tolist(), 1) for k, v in enumerate(np.concatenate([base, cosine * base + np.sqrt(1 - cosine ** 2) * other]))]
    links = 0
    for width in (48, 32):
        vectors = np.array([v for _, v, _ in rows if len(v) == width])
        links += int((vectors @ vectors.T >= 0.93).sum()) - len(vectors)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(8)
    found = near_vectors.near_duplicates(df).selectExpr("sum(n_links)").first()[0]
    assert 0.95 * links <= found <= links
