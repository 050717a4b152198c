"""Typed reads of top-level keys of a JSON text payload.

Payloads are flat JSON objects stored as text. A value counts as a number when
it is a JSON number or a JSON string holding only a number (``"12.50"``). A
repeated key uses its first occurrence, also when that is null, and a text that
is not exactly one JSON object has no keys. The patterns below reject text that
is not a plain decimal number (``'NaN'``, ``'12d'``, ``' 12'``, a number followed
by a line break), which a bare cast would accept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional fraction and exponent.
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An integral number written without fraction or exponent.
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_text(doc: Column | str, key: str) -> Column:
    """Raw text of a top-level key: a string's value, or a scalar's JSON text."""
    # Inside an array, text after the object makes a second element or an error.
    found = F.from_json(F.concat(F.lit("["), _col(doc), F.lit("]")), "array<map<string,string>>")
    entries = F.filter(F.map_entries(F.get(found, F.lit(0))), lambda e: e.key == key)
    return F.when(F.size(found) == 1, F.get(entries, F.lit(0)).value)


def json_number(doc: Column | str, key: str) -> Column:
    """A top-level numeric value as double; NULL when missing or not a number."""
    raw = json_text(doc, key)
    return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double"))


def json_integer(doc: Column | str, key: str, dtype: str = "int") -> Column:
    """A top-level integral value; ``2.0`` and out-of-range values give NULL."""
    raw = json_text(doc, key)
    return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(dtype))


def _kind(value: Column) -> Column:
    """What the parser took a JSON value for: text, number, boolean, nested or null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), F.lit("null"))
        .when(kind == "STRING", F.lit("text"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit("nested"))
        .otherwise(F.lit("number"))
    )


def payload_entries(doc: Column | str) -> Column:
    """The top-level keys of a payload with their kind and text, as an array of
    ``(key, kind, text)``; a repeated key counts once, with its first value. NULL
    unless the text is exactly one well-formed JSON object."""
    listed = F.concat(F.lit("["), _col(doc), F.lit("]"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    typed, texts = (F.from_json(listed, f"array<map<string,{kind}>>", strict) for kind in ("variant", "string"))
    text_entries = F.map_entries(F.get(texts, F.lit(0)))
    entries = F.transform(
        F.map_entries(F.get(typed, F.lit(0))),
        lambda e, i: F.struct(e.key.alias("key"), _kind(e.value).alias("kind"), F.get(text_entries, i).value.alias("text")),
    )
    keys = F.map_keys(F.get(texts, F.lit(0)))
    return F.when(F.size(typed) == 1, F.filter(entries, lambda e, i: F.array_position(keys, e.key) == i + F.lit(1)))


def json_scalar_text(doc: Column | str, key: str) -> Column:
    """A top-level string's value or a number's text; NULL for objects, arrays,
    booleans and JSON null. The parser tells a string ``"true"`` or ``"[x]"``
    from the literal true and from an array."""
    found = F.filter(payload_entries(doc), lambda e: (e.key == key) & e.kind.isin("text", "number"))
    return F.get(found, F.lit(0)).text


def build_payload(**fields: Column) -> Column:
    """A flat JSON object text from named columns; NULL values are written as
    JSON null rather than left out."""
    return F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]), {"ignoreNullFields": "false"})


def is_json_object(doc: Column | str) -> Column:
    """True when the text is exactly one JSON object, False otherwise (NULL text
    and text after the object give False)."""
    return payload_entries(doc).isNotNull()
