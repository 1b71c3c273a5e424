"""Text column expressions: white-space stripping, blanks to NULL, lenient numbers,
comma lists and trigram similarity.  All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading / trailing Unicode white space, as str.strip() removes it.
_EDGE_SPACE = r"^[\s\p{Z}\u0085\u001c-\u001f]+|[\s\p{Z}\u0085\u001c-\u001f]+$"


def strip_all(col: Column) -> Column:
    """Remove every Unicode white-space character at both ends (Spark's trim only drops spaces)."""
    return F.regexp_replace(col, F.lit("(?U)" + _EDGE_SPACE), F.lit(""))


def empty_to_null(col: Column) -> Column:
    """'' becomes NULL; other text is kept exactly."""
    return F.nullif(col, F.lit(""))


def strip_dash_to_null(col: Column) -> Column:
    """Strip white space, then '' or '-' become NULL."""
    s = strip_all(col)
    return F.when(s.isin("", "-"), F.lit(None).cast("string")).otherwise(s)


def lenient_long(col: Column) -> Column:
    """Integer text after stripping; blank or junk gives NULL."""
    s = strip_all(col)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def comma_tokens(col: Column, strip: bool = False) -> Column:
    """Split a comma list, dropping empty tokens; NULL gives an empty array."""
    parts = F.split(F.coalesce(col, F.lit("")), ",")
    if strip:
        parts = F.transform(parts, strip_all)
    return F.filter(parts, lambda t: t != F.lit(""))


def like_pattern(word: str) -> str:
    """ILIKE pattern for a substring test; '%' and '_' in the word stay wildcards.

    A backslash escapes only '%', '_' or another backslash; elsewhere it is dropped,
    because Spark rejects a backslash before an ordinary character.
    """
    out = []
    i = 0
    while i < len(word):
        ch = word[i]
        if ch == "\\":
            nxt = word[i + 1] if i + 1 < len(word) else ""
            if nxt in ("%", "_", "\\"):
                out.append(ch + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def trigrams(col: Column) -> Column:
    """Set of trigrams: lower-case, runs of letters and digits, each padded with two
    spaces before and one after, all 3-character pieces, duplicates removed."""
    words = F.regexp_extract_all(F.lower(col), F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(grams))


def trigram_similarity(text: Column, word_grams: Column, text_grams: Column | None = None) -> Column:
    """|A∩B| / |A∪B| of trigram sets; 0 if either is empty, NULL for NULL text.

    Pass ``text_grams`` when the text's trigram set is already a column, so it is not
    computed again for every use in this formula.
    """
    grams = trigrams(text) if text_grams is None else text_grams
    # Both are sets, so the union's size follows from the intersection's without building
    # the union (a long text's set is large); the small word set is the probed side.
    inter = F.size(F.array_intersect(grams, word_grams))
    union = F.size(grams) + F.size(word_grams) - inter
    return (F.when(text.isNull(), F.lit(None).cast("double"))
             .when((F.size(grams) == 0) | (F.size(word_grams) == 0), F.lit(0.0))
             .otherwise(inter / union))


def join_sorted_distinct(values: Column, sep: str = ", ") -> Column:
    """Distinct values sorted by code point and joined; empty input gives ''."""
    return F.array_join(F.array_sort(F.array_distinct(values)), sep)
