"""JSON column expressions on Spark's Variant type: object tests, canonical text and
content hashes, all evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level policy record keys that change on every fetch (views and paging noise);
# they are removed before hashing so only real content changes the hash.
POLICY_VOLATILE_KEYS = ("inqCnt", "totCount", "pageNo", "pageNum", "pageIndex", "pageSize",
                        "nowTs", "requestId", "timestamp")


def parse_object(text: Column) -> Column:
    """Variant of a JSON object text; NULL if it is not valid JSON, has a repeated key
    anywhere, or is not an object."""
    v = F.try_parse_json(text)
    return F.when(text.rlike(r"^[ \t\r\n]*\{"), v)


def as_object(v: Column) -> Column:
    """map<string, variant> of a variant object, NULL for anything else."""
    return v.try_cast("map<string,variant>")


def _value_text(v: Column) -> Column:
    # Variant keeps 2.0 as the scale-0 decimal 2; the number was written with a
    # fraction, so print it as a float the way Python does ('2.0').
    text = F.to_json(v)
    return F.when(F.schema_of_variant(v).like("DECIMAL(%,0)"), F.concat(text, F.lit(".0"))).otherwise(text)


def _lowercase_hex_escapes(s: Column) -> Column:
    # Control characters come out as \u001F; canonical text uses lower-case hex.
    out = s
    for h in "ABCDEF":
        out = F.regexp_replace(out, r"(?<!\\)((?:\\\\)*)\\u00([01])" + h, r"$1\\u00$2" + h.lower())
    return F.when(F.instr(s, "\\u00") > 0, out).otherwise(s)


def canonical_pairs(obj: Column) -> Column:
    """The entries of a ``map<string, variant>`` object as (k, t) structs sorted by key,
    ``t`` being the entry's compact ``"key":value`` text.

    The map is walked once through ``map_entries`` (a per-key lookup would evaluate
    the map again for every key).  Build the pairs once and join them into as many
    texts as needed (``join_pairs``).
    """
    return F.array_sort(F.transform(F.map_entries(obj), lambda e: F.struct(
        e["key"].alias("k"),
        F.concat(F.to_json(e["key"].cast("variant")), F.lit(":"), _value_text(e["value"])).alias("t"))))


def join_pairs(pairs: Column, drop_keys: Sequence[str] = ()) -> Column:
    """Compact JSON object text of sorted ``canonical_pairs``, optionally without some keys."""
    if drop_keys:
        drop = F.array(*[F.lit(k) for k in drop_keys])
        pairs = F.filter(pairs, lambda p: ~F.array_contains(drop, p["k"]))
    body = F.concat(F.lit("{"), F.array_join(F.transform(pairs, lambda p: p["t"]), ","), F.lit("}"))
    return F.when(pairs.isNull(), F.lit(None).cast("string")).otherwise(body)


def finish_text(text: Column) -> Column:
    """Canonical spelling of escapes in joined JSON text (lower-case hex)."""
    return _lowercase_hex_escapes(text)


def canonical_json(obj: Column, drop_keys: Sequence[str] = ()) -> Column:
    """Compact JSON of a ``map<string, variant>`` object with keys sorted at every level,
    non-ASCII unescaped, optionally without some top-level keys.  NULL for NULL."""
    return finish_text(join_pairs(canonical_pairs(obj), drop_keys))


def content_hash(obj: Column, drop_keys: Sequence[str] = ()) -> Column:
    """Lower-case hex SHA-256 of the canonical UTF-8 JSON text."""
    return F.sha2(canonical_json(obj, drop_keys), 256)


def field_text(obj: Column, key: str) -> Column:
    """A top-level field as text: strings unquoted, other values as JSON; NULL if absent or null."""
    v = F.try_element_at(obj, F.lit(key))
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(v, "$", "string"))


def has_field(obj: Column, key: str) -> Column:
    """True when the object carries ``key`` (even with a JSON null)."""
    return F.map_contains_key(obj, F.lit(key))


def is_json_null(obj: Column, key: str) -> Column:
    """True when ``key`` is present with a JSON null."""
    v = F.try_element_at(obj, F.lit(key))
    return v.isNotNull() & F.is_variant_null(v)
