"""JSON access on staged payloads.

A payload is parsed once into a VARIANT with ``try_parse_json``; every field
is then read from that value.  Parsing fails (NULL) for malformed text, for text
after a complete value and for objects that repeat a key, which the loader
treats as a bad row.  Paths use
the ``$.a.b`` syntax.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant types of text, flags and whole numbers as they stand in the JSON. A
# number with a fraction of zeros turns into a short decimal without one.
PLAIN_TYPES = ["STRING", "BOOLEAN", "BIGINT"]
LONG_WHOLE_NUMBER = r"^DECIMAL\((19|[23][0-9]),0\)\z"


def parse_payload(payload: Column | str) -> Column:
    """VARIANT of a JSON text; NULL when it does not parse or repeats a key.

    The parser stops after the first value, so the text is read as the first
    element of an array that ends with the text's own hash. No text can close
    the array itself and still end in its hash."""
    seal = F.xxhash64(_col(payload)).cast("string")
    framed = F.struct(F.try_parse_json(F.concat(F.lit("["), _col(payload), F.lit(',"'), seal, F.lit('"]'))).alias("doc"),
                      seal.alias("seal"))

    def first(a: Column) -> Column:
        whole = (F.try_variant_get(a["doc"], "$[1]", "string") == a["seal"]) & F.try_variant_get(a["doc"], "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(a["doc"], "$[0]", "variant"))

    return F.get(F.transform(F.array(framed), first), F.lit(0))


def has_exact_text(t: Column) -> Column:
    """Whether a value of variant type ``t`` is text, a flag or a whole number."""
    return t.isin(*PLAIN_TYPES) | t.rlike(LONG_WHOLE_NUMBER)


def node(v: Column | str, path: str) -> Column:
    """The VARIANT found at ``path``; NULL when absent."""
    return F.try_variant_get(_col(v), path, "variant")


def node_type(v: Column | str, path: str) -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``VOID`` for
    JSON null, ``OBJECT<...>``, ...); NULL when absent."""
    return F.schema_of_variant(node(v, path))


def is_scalar_type(t: Column) -> Column:
    return (t != F.lit("VOID")) & ~t.startswith("OBJECT") & ~t.startswith("ARRAY")


def text_at(v: Column | str, path: str) -> Column:
    """Text of the value at ``path`` without regard to its type: strings
    unquoted, numbers and booleans as text, objects and arrays as JSON."""
    return F.try_variant_get(_col(v), path, "string")


def exact_text(v: Column | str, path: str) -> Column:
    """Text of the string, flag or whole number at ``path``; NULL for numbers
    written with a fraction or an exponent, objects and arrays."""
    return F.when(has_exact_text(node_type(v, path)), text_at(v, path))


def json_scalar(v: Column | str, path: str, payload: Column | str) -> Column:
    """``JSON_VALUE``: the scalar at ``path`` as text; NULL when missing, JSON
    null, an object or an array. ``payload`` is the text that ``v`` was parsed
    from: numbers with a fraction or an exponent are read from it, since a parsed
    ``1.0`` is a plain 1."""
    t = node_type(v, path)
    return (F.when(has_exact_text(t), text_at(v, path))
            .when(is_scalar_type(t), F.get_json_object(_col(payload), path)))


def string_at(v: Column | str, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(node_type(v, path) == F.lit("STRING"), text_at(v, path))


def json_fragment(v: Column | str, path: str) -> Column:
    """``JSON_QUERY``: the object or array at ``path`` as JSON text; NULL for a
    scalar, JSON null or a missing value."""
    t = node_type(v, path)
    return F.when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.to_json(node(v, path)))


def is_object(v: Column | str) -> Column:
    """True when the parsed payload is a JSON object."""
    return F.coalesce(F.schema_of_variant(_col(v)).startswith("OBJECT"), F.lit(False))


def string_of(v: Column) -> Column:
    """The text of a variant that is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
