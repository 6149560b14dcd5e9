"""JSON documents stored as text, queried as VARIANT.

Documents follow these rules:

* A document is well formed when the whole text is one JSON value (RFC 8259,
  any top-level type, surrounding white space allowed) and no object repeats a
  key.  ``try_parse_json`` refuses duplicate keys and bad syntax but ignores
  anything after the first value, so trailing content is checked separately.
* Numbers compare by value (``2`` equals ``2.0`` and ``2e0``), types matter
  (``2`` is not ``"2"``), strings compare exactly after unescaping.
* Containment is recursive; array containment ignores order and repeats, and
  a top-level array contains a scalar equal to one of its elements.
* A document has key ``k`` when it is an object with top-level key ``k`` (any
  value, JSON null included), an array with a string element ``k``, or the
  string ``k``.

Literal documents (the right-hand side of a filter) are walked on the driver
and turned into a single Column expression, so a filter is one projection over
the whole table with no Python in the data path.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = "[ \\t\\n\\r]"
# A JSON string token; possessive quantifiers keep the regex engine from
# backtracking on long strings.
_STRING_TOKEN = '"(?:[^"\\\\]++|\\\\.)*+"'
_SCALAR = ('^(?:' + _STRING_TOKEN + '|-?(?:0|[1-9][0-9]*)(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?'
           '|true|false|null)\\z')
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ends_at_end(text: Column) -> Column:
    """True when nothing but white space follows the first JSON value of ``text``.

    Strings are replaced by a placeholder so brackets inside them do not count;
    a composite value then ends at the first bracket where the depth returns to
    zero, which must be the last bracket and the last character."""
    stripped = F.regexp_replace(F.regexp_replace(text, _STRING_TOKEN, "0"), _WS, "")
    brackets = F.regexp_replace(stripped, "[^\\[\\]{}]", "")
    depth = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("z")),
        lambda acc, ch: F.struct(
            (acc["d"] + F.when(ch.isin("{", "["), 1).when(ch.isin("}", "]"), -1).otherwise(0)).alias("d"),
            (acc["z"] + F.when(
                (ch != "") & (acc["d"] + F.when(ch.isin("{", "["), 1).otherwise(-1) == 0), 1
            ).otherwise(0)).alias("z")),
    )
    flat = brackets.isin("{}", "[]")  # most documents; their brackets need no counting
    composite = stripped.rlike("[\\]}]\\z") & (flat | ((depth["z"] == 1) & (depth["d"] == 0)))
    trimmed = F.regexp_replace(text, "^" + _WS + "+|" + _WS + "+$", "")
    return F.when(text.rlike("^" + _WS + "*[\\[{]"), composite).otherwise(trimmed.rlike(_SCALAR))


def well_formed(c) -> Column:
    """NULL for a NULL document, else whether it is one well-formed JSON value."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.try_parse_json(c).isNotNull() & _ends_at_end(c), F.lit(False)))


def document(c) -> Column:
    """The document as VARIANT; NULL when the text is NULL or not well formed."""
    c = _col(c)
    return F.when(well_formed(c), F.try_parse_json(c))


# ---- typed views of a VARIANT value -------------------------------------------------

def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def is_string(v: Column) -> Column:
    return _type(v) == "STRING"


def string_value(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def is_number(v: Column) -> Column:
    t = _type(v)
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def is_json_null(v: Column) -> Column:
    return _type(v) == "VOID"


def field(v: Column, key: str) -> Column:
    """The value of top-level key ``key`` of an object; NULL when absent or not an object."""
    return F.try_element_at(as_object(v), F.lit(key))


# ---- literals -----------------------------------------------------------------------

def _reject_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("JSON literal repeats a key")
    return dict(pairs)


def parse_literal(text: str):
    """Parse a JSON literal on the driver with the same rules as documents."""
    return json.loads(text, parse_float=Decimal, parse_int=Decimal,
                      object_pairs_hook=_reject_duplicates)


def _scalar_equals(v: Column, lit) -> Column:
    if lit is None:
        return is_json_null(v)
    if isinstance(lit, bool):
        return (_type(v) == "BOOLEAN") & (F.try_variant_get(v, "$", "boolean") == F.lit(lit))
    if isinstance(lit, Decimal):
        return is_number(v) & _same_number(v, lit)
    if isinstance(lit, str):
        return is_string(v) & (string_value(v) == F.lit(lit))
    raise TypeError(f"not a JSON scalar: {lit!r}")


def _same_number(v: Column, lit: Decimal) -> Column:
    """Equality by value.  Decimals and integers are compared as decimals with as many
    places as fit beside the literal's whole digits, and as doubles too, which tells
    apart what those places cannot hold; numbers written with an exponent are doubles."""
    as_double = F.try_variant_get(v, "$", "double") == F.lit(float(lit))
    whole = max(1, lit.adjusted() + 1) if lit else 1
    if whole > 38:
        return as_double
    places = min(38 - whole, max(18, -lit.as_tuple().exponent))
    exact = F.try_variant_get(v, "$", f"decimal(38,{places})") == F.lit(f"{lit:f}").cast(f"decimal(38,{places})")
    return F.when(_type(v).isin("DOUBLE", "FLOAT"), as_double).otherwise(as_double & exact)


def equals_value(v: Column, lit) -> Column:
    """``v`` equals the parsed literal: same type, numbers by value, objects as
    key sets in any order, arrays position by position."""
    if isinstance(lit, dict):
        obj = as_object(v)
        cond = obj.isNotNull() & (F.size(obj) == len(lit))
        for k, sub in lit.items():
            cond = cond & F.coalesce(equals_value(F.try_element_at(obj, F.lit(k)), sub), F.lit(False))
        return cond
    if isinstance(lit, list):
        arr = as_array(v)
        cond = arr.isNotNull() & (F.size(arr) == len(lit))
        for i, sub in enumerate(lit):
            cond = cond & F.coalesce(equals_value(F.try_element_at(arr, F.lit(i + 1)), sub), F.lit(False))
        return cond
    return _scalar_equals(v, lit)


def contains_value(v: Column, lit, top: bool = True) -> Column:
    """``v`` contains the parsed literal, recursively."""
    if isinstance(lit, dict):
        obj = as_object(v)
        cond = obj.isNotNull()
        for k, sub in lit.items():
            child = F.try_element_at(obj, F.lit(k))
            cond = cond & child.isNotNull() & F.coalesce(contains_value(child, sub, False), F.lit(False))
        return cond
    if isinstance(lit, list):
        arr = as_array(v)
        cond = arr.isNotNull()
        for sub in lit:
            cond = cond & F.exists(arr, _contained_by(sub))
        return cond
    cond = F.coalesce(_scalar_equals(v, lit), F.lit(False))
    if top:
        cond = cond | F.coalesce(F.exists(as_array(v), lambda e: F.coalesce(_scalar_equals(e, lit), F.lit(False))),
                                 F.lit(False))
    return cond


def _contained_by(sub):
    """One-argument predicate for ``exists``: the element contains ``sub``."""
    return lambda e: F.coalesce(contains_value(e, sub, False), F.lit(False))


def has_key(v: Column, key: str) -> Column:
    """Object with top-level key ``key``, array with string element ``key``, or string ``key``."""
    obj_has = F.coalesce(F.map_contains_key(as_object(v), F.lit(key)), F.lit(False))
    arr_has = F.coalesce(F.exists(as_array(v), lambda e: is_string(e) & (string_value(e) == F.lit(key))),
                         F.lit(False))
    str_is = F.coalesce(is_string(v) & (string_value(v) == F.lit(key)), F.lit(False))
    return obj_has | arr_has | str_is


# ---- filters over a text column -----------------------------------------------------
# Each returns a boolean Column that is true only for well-formed documents that match;
# NULL and malformed documents never match.

def doc_equals(c, literal: str) -> Column:
    return F.coalesce(equals_value(document(c), parse_literal(literal)), F.lit(False))


def doc_contains(c, literal: str) -> Column:
    return F.coalesce(contains_value(document(c), parse_literal(literal)), F.lit(False))


def doc_has_any_key(c, keys) -> Column:
    v = document(c)
    cond = F.lit(False)
    for k in keys:
        cond = cond | has_key(v, k)
    return v.isNotNull() & cond


def doc_has_all_keys(c, keys) -> Column:
    v = document(c)
    cond = v.isNotNull()
    for k in keys:
        cond = cond & has_key(v, k)
    return F.coalesce(cond, F.lit(False))


def field_text(c, key: str) -> Column:
    """Text of top-level field ``key``: a string unescaped; numbers and booleans
    as JSON text; NULL for JSON null; objects and arrays as JSON text.  NULL
    when the document is not a well-formed object or lacks the key."""
    child = field(document(c), key)
    # The document's own text keeps 2.0 apart from 2 and the order of keys; its path
    # syntax has no way to write a quote.
    written = F.to_json(child) if "'" in key else F.get_json_object(_col(c), f"$['{key}']")
    return F.when(is_string(child), string_value(child)).when(child.isNotNull() & ~is_json_null(child), written)


def field_string(c, key: str) -> Column:
    """The field's value only when it is a JSON string, else NULL."""
    child = field(document(c), key)
    return F.when(is_string(child), string_value(child))


def canonical_text(c) -> Column:
    """One text for all documents that are equal: no spacing, keys in order, numbers by value.
    NULL when the document is NULL or malformed.  It serves as a grouping key, which a
    VARIANT cannot be."""
    tokens = F.regexp_extract_all(F.to_json(document(c)), F.lit(r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.E+-]*|[^"0-9-]+'), F.lit(0))

    def by_value(token: Column) -> Column:
        # numbers written with an exponent are kept as doubles, which print as 2.0 or 1.0E10
        places = [token.try_cast(f"decimal(38,{n})") for n in (18, 0)]
        plain = F.coalesce(*[F.when(d.cast("double") == token.try_cast("double"), d.cast("string")) for d in places], token)
        plain = F.when(plain.contains("E"), plain).otherwise(F.regexp_replace(plain, r"\.0*$|(\.[0-9]*[1-9])0+$", "$1"))
        return F.when(token.rlike(r"^-?[0-9]") & token.rlike(r"E|\.0$"), plain).otherwise(token)

    return F.array_join(F.transform(tokens, by_value), "")
