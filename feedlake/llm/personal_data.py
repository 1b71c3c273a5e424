"""Personal data in texts, and the terms that give it away.

Emails, IP addresses, card and phone numbers are found by pattern.  A term can reveal one of them as
well as the value itself: a name that the corpus uses almost only where one address stands.  So the
words around every value are counted over the corpus, and a term whose presence makes one value
likely is generalised, or removed where it is all but certain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.dimensions import small
from feedlake.plans.snapshots import RunFolder

KINDS = ("email", "ip", "card", "phone")
TERM, HIDDEN = "term", "secret"   # kinds of the spans that the method adds: to generalise, to remove
CONTEXT = 60                      # characters on each side of a value that count as around it
SUPPORT = 3                       # different contexts a term must share with a value
GENERALISE, REMOVE = 0.5, 0.9     # share of a term's documents that hold the value
MIN_TERM = 4                      # characters of a term
ROW = ["id", "mark"]

# Possessive repeats and the look-behinds only spare fruitless attempts; they match what the plain
# patterns match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    from_right = F.split(F.reverse(digits), "")
    worth = F.transform(F.array_remove(from_right, ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def matches(text: Column, pattern: Column, order: int, kind: str) -> Column:
    """Every match as (start, order, end, kind, value), counted in characters, end exclusive.

    The pieces between the matches give their places.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.split(text, pattern, -1)
    span = "struct<start:int,order:int,end:int,kind:string,value:string>"
    placed = F.aggregate(
        F.arrays_zip(pieces.alias("piece"), found.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["piece"]) + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
            F.when(x["value"].isNull(), done["spans"]).otherwise(F.array_append(done["spans"], F.struct(
                (done["at"] + F.length(x["piece"])).alias("start"), F.lit(order).alias("order"),
                (done["at"] + F.length(x["piece"]) + F.length(x["value"])).alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value")))).alias("spans")))
    return F.when(F.regexp_like(text, pattern), placed["spans"]).otherwise(F.array().cast(f"array<{span}>"))


def base_spans(text: Column) -> Column:
    """The valid matches of all four patterns, by start, then kind."""
    def valid(order: int, kind: str) -> Column:
        return F.filter(matches(text, F.lit(PATTERNS[kind]), order, kind), lambda x: _valid(kind, x["value"]))

    return F.array_sort(F.concat(*(valid(order, kind) for order, kind in enumerate(KINDS))))


def count(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def terms_of(text: Column) -> Column:
    """The distinct longer words of a text, in lower case."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), lambda x: F.length(x) >= MIN_TERM)


def revealing_terms(found: DataFrame, documents: DataFrame, folder: RunFolder) -> tuple[DataFrame, DataFrame]:
    """(term, share) of terms that reveal a value, and (id, mark, term) of the documents with them.

    ``share`` is how many of the term's documents have it beside one and the same value.  Equal
    surroundings count once, so copies of a document are no evidence.
    """
    around = found.select(*ROW, "text", F.explode("spans").alias("s")).select(*ROW, F.xxhash64("s.value").alias("value"), F.concat(
        F.substring("text", F.greatest(F.col("s.start") - CONTEXT, F.lit(0)) + 1, F.least(F.col("s.start"), F.lit(CONTEXT))), F.lit(" "),
        F.substring("text", F.col("s.end") + 1, F.lit(CONTEXT))).alias("near"))
    beside = around.select("value", *ROW, F.xxhash64("near").alias("context"), F.explode(terms_of(F.col("near"))).alias("term"))
    shared = (beside.groupBy("term", "value", "context").agg(F.min("id").alias("id")).groupBy("term", "value").agg(F.count("*").alias("together"))
              .where(F.col("together") >= SUPPORT))
    shared = folder.write("shared", shared.groupBy("term").agg(F.max_by("value", F.struct("together", "value")).alias("value")))
    terms = documents.select(*ROW, F.explode(terms_of(F.col("text"))).alias("term"))
    whole = terms.groupBy("term").agg(F.count("*").alias("documents"))
    with_value = beside.join(shared, ["term", "value"], "left_semi").select("term", "value", *ROW).distinct().join(
        shared, ["term", "value"]).groupBy("term").agg(F.count("*").alias("together"))
    rated = with_value.join(whole, "term").select("term", (F.col("together") / F.col("documents")).alias("share"))
    rated = folder.write("rated", rated.where(F.col("share") >= GENERALISE))
    # Many terms stand beside some value, few reveal one: only these are looked up in the documents.
    return rated, folder.write("holding", terms.join(small(rated.select("term")), "term"))


def find(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", folder: RunFolder | None = None) -> DataFrame:
    """(id, mark, spans) of every row: all spans by start, then kind; ``mark`` is a hash of the text.

    A span is (start, order, end, kind, value) with kinds ``KINDS``, then ``TERM`` and ``HIDDEN``
    for revealing terms.  Null and empty texts have no spans.  Rows that repeat an id are read one
    by one; other columns are ignored.
    """
    folder = folder or RunFolder(documents.sparkSession, label="private")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("mark"), F.coalesce(text_column, F.lit("")).alias("text"))
    base = texts.withColumn("spans", base_spans(F.col("text"))).where("size(spans) > 0")
    found = folder.write("found", base.dropDuplicates(ROW))
    rated, holding = revealing_terms(found, texts, folder)
    listed = holding.join(small(rated), "term").groupBy(ROW).agg(F.collect_set(F.when(F.col("share") < REMOVE, F.col("term"))).alias("general"),
                                                              F.collect_set(F.when(F.col("share") >= REMOVE, F.col("term"))).alias("secret"))
    listed = folder.write("listed", listed)

    def words(terms: str) -> Column:
        return F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.array_sort(terms), "|"), F.lit(r")(?!\p{L})"))

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
    extra = texts.join(small(listed, 1_000_000), ROW).dropDuplicates(ROW).select(*ROW, F.concat(
        F.when(F.size("general") > 0, matches(F.col("text"), words("general"), 4, TERM)).otherwise(none),
        F.when(F.size("secret") > 0, matches(F.col("text"), words("secret"), 5, HIDDEN)).otherwise(none)).alias("extra"))
    both = found.select(*ROW, "spans").join(extra, ROW, "full").select(
        *ROW, F.array_sort(F.concat(F.coalesce("spans", none), F.coalesce("extra", none))).alias("spans"))
    same = F.col("t.id").eqNullSafe(F.col("b.id")) & (F.col("t.mark") == F.col("b.mark"))
    return texts.select(*ROW).alias("t").join(both.alias("b"), same, "left").select(
        F.col("t.id").alias(id_column), "t.mark", F.coalesce("b.spans", none).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, or by nothing if it must be removed.

    A span that begins inside an earlier one is covered by that one's replacement.
    """
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda so_far, x: F.when(x["start"] < so_far["at"], F.struct(F.greatest(so_far["at"], x["end"]).alias("at"), so_far["text"].alias("text"))).otherwise(
            F.struct(x["end"].alias("at"), F.concat(so_far["text"], F.substring(text, so_far["at"] + 1, x["start"] - so_far["at"]), F.when(
                x["kind"] == HIDDEN, "").otherwise(F.concat(F.lit("["), x["kind"], F.lit("]")))).alias("text"))))
    return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
