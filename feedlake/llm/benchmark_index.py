"""Passages of a benchmark inside training documents, through a positional inverted index.

Every run of ten words of a benchmark item is a phrase to find.  The index holds where in the
corpus the rarest words of the phrases stand.  A phrase's two rarest words are looked up first;
where their lists agree after adjusting for their places in the phrase, the whole phrase is
compared.  Common words are never indexed, so the index stays a small part of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.dimensions import small
from feedlake.plans.snapshots import RunFolder

WINDOW = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROW = ["id", "mark"]  # a document row: its id and a hash of its text, as ids may repeat
NO_ID = -(1 << 63)    # stands for a null id, which no join would find


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, A-Z in lower case; null has none."""
    cut = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(cut, ""), F.array().cast("array<string>"))


def _rows(documents: DataFrame, id_column: str) -> DataFrame:
    return documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("mark"), "text")


def _given_id() -> Column:
    return F.when(F.col("id") != NO_ID, F.col("id"))


def phrases(benchmark: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """(item_id, at, term, at2, term2): the places and words of the two rarest words of each phrase.

    Phrases that share both are one row.  ``counts`` has the corpus count of each benchmark word.
    """
    placed = benchmark.select("item_id", F.posexplode("item").alias("at", "term")).join(counts, "term", "left")
    order = placed.groupBy("item_id").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("count", F.lit(0)).alias("count"), "term"))).alias("places"))
    starts = order.select("item_id", "places", F.explode(F.sequence(F.lit(1), F.greatest(F.size("places") - window + 1, F.lit(1)))).alias("start"))
    ranked = starts.select("item_id", F.array_sort(F.transform(
        F.slice("places", F.col("start"), window), lambda x: F.struct(x["count"].alias("count"), x["at"].alias("at"), x["term"].alias("term")))).alias("r"))
    second = F.coalesce(F.try_element_at("r", F.lit(2)), F.col("r")[0])
    return ranked.select("item_id", F.col("r")[0]["at"].alias("at"), F.col("r")[0]["term"].alias("term"),
                         second["at"].alias("at2"), second["term"].alias("term2")).distinct()


def postings(documents: DataFrame, terms: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(term, id, mark, place): every place of the given terms in the documents."""
    return _rows(documents, id_column).select(*ROW, F.posexplode(words_of(F.col("text"))).alias("place", "term")).join(small(terms), "term")


def alignments(found: DataFrame, index: DataFrame, slack: int = 0) -> DataFrame:
    """(id, mark, item_id, shift): where an item, laid over a document from word ``shift`` on, has both rare words of a phrase.

    With ``slack`` the second may stand that many words away from its exact place, which finds
    reworded passages as well.
    """
    first = index.join(small(found), "term").select("item_id", *ROW, (F.col("place") - F.col("at")).alias("shift"), "at2", F.col("term2").alias("term"))
    places = F.sequence(F.col("shift") + F.col("at2") - slack, F.col("shift") + F.col("at2") + slack)
    wanted = first.select("item_id", *ROW, "shift", "term", F.explode(places).alias("place")) if slack else first.select(
        "item_id", *ROW, "shift", "term", (F.col("shift") + F.col("at2")).alias("place"))
    return wanted.join(index, ["term", *ROW, "place"], "left_semi").select(*ROW, "item_id", "shift").distinct()


class Search:
    """An index of ``documents`` for the phrases of ``benchmark`` (item_id, text)."""

    def __init__(self, documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                 folder: RunFolder | None = None):
        folder = folder or RunFolder(documents.sparkSession, label="phrases")
        self.documents, self.window, self.id_column = documents, window, id_column
        items = benchmark.select("item_id", words_of(F.col("text")).alias("item")).where("size(item) > 0").distinct()
        # Items that repeat an id are told apart by a number of their own.
        self.items = folder.write("items", items.withColumn("name", F.col("item_id")).withColumn("item_id", F.xxhash64("name", "item")))
        terms = self.items.select(F.explode("item").alias("term")).distinct()
        counts = folder.write("counts", documents.select(F.explode(words_of(F.col("text"))).alias("term")).join(small(terms), "term").groupBy("term").count())
        self.phrases = folder.write("phrases", phrases(self.items, counts, window))
        rare = self.phrases.select("term").union(self.phrases.select("term2")).distinct()
        self.index = folder.write("index", postings(documents, rare, id_column))
        self.folder = folder

    def near(self, slack: int = 3) -> DataFrame:
        """(id, item_id): documents with both rare words of a phrase at most ``slack`` words out of place."""
        return (alignments(self.phrases, self.index, slack).join(small(self.items.select("item_id", "name")), "item_id")
                .select(_given_id().alias(self.id_column), F.col("name").alias("item_id")).distinct())

    def exact(self) -> DataFrame:
        """(id, mark, n_hit, items) of documents with a whole phrase: the words inside any, and the items they belong to."""
        laid = alignments(self.phrases, self.index).join(small(self.items), "item_id")
        laid = self.folder.write("laid", laid.groupBy(ROW).agg(F.collect_list(F.struct("name", "item", "shift")).alias("laid")))
        texts = _rows(self.documents, self.id_column).join(small(laid.select(ROW), 1_000_000), ROW, "left_semi").dropDuplicates(ROW)
        both = texts.select(*ROW, words_of(F.col("text")).alias("words")).join(laid, ROW)
        size = lambda x: F.least(F.size(x["item"]), F.lit(self.window))

        def covered(x: Column) -> Column:
            """The places in the document that whole phrases of one laid item cover."""
            starts = F.sequence(F.lit(0), F.size(x["item"]) - size(x))
            whole = F.filter(starts, lambda s: (x["shift"] + s >= 0) & (
                F.slice(x["item"], s + 1, size(x)) == F.slice(F.col("words"), F.greatest(x["shift"] + s, F.lit(0)) + 1, size(x))))
            return F.flatten(F.transform(whole, lambda s: F.sequence(x["shift"] + s, x["shift"] + s + size(x) - 1)))

        hits = both.select(*ROW, F.transform("laid", lambda x: F.struct(x["name"].alias("name"), covered(x).alias("places"))).alias("hits"))
        hits = hits.select(*ROW, F.filter("hits", lambda x: F.size(x["places"]) > 0).alias("hits")).where("size(hits) > 0")
        return hits.select(_given_id().alias("id"), "mark", F.size(F.array_distinct(F.flatten("hits.places"))).cast("long").alias("n_hit"),
                           F.array_sort(F.array_distinct(F.transform("hits", lambda x: x["name"].cast("string")))).alias("items"))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id") -> DataFrame:
    """(id, mark, n_words, n_hit, items) of every document row.

    A phrase is ``window`` words in a row of a benchmark item; an item with fewer words, but some,
    is one phrase.  ``n_hit`` counts the document's words inside any occurrence, ``items`` has the
    sorted ids, as text, of the items that occur.  Null and empty texts have no words.  Rows that
    repeat an id are judged by their own text; other columns are ignored.
    """
    hits = Search(documents, benchmark, window, id_column).exact()
    counted = _rows(documents, id_column).select(_given_id().alias("id"), "mark", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    same = (F.col("d.id").eqNullSafe(F.col("h.id"))) & (F.col("d.mark") == F.col("h.mark"))
    return counted.alias("d").join(hits.alias("h"), same, "left").select(
        F.col("d.id").alias(id_column), "d.mark", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
