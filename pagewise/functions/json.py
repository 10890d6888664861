"""Column expressions over JSON text held in string columns.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Three facts about Spark's JSON readers shape them:

* ``from_json(text, 'array<string>')`` returns object and array elements as
  compact JSON text with their keys in document order (duplicates included),
  but returns string elements without their quotes.
* ``from_json`` ignores text after the first JSON value, so validity is tested
  by wrapping the text in brackets and asking for exactly one element.
* ``try_parse_json`` (variant) gives exact JSON types and last-wins lookups for
  repeated keys, but sorts object keys; it is used for types and values only,
  never for record text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no NaN/Infinity, no unquoted names.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON value type names, as reported to users.
JSON_TYPES = ("object", "array", "string", "number", "boolean", "null")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_char(text: Column | str) -> Column:
    """First character after JSON white space (space, tab, CR, LF)."""
    return F.regexp_extract(col(text), r"^[ \t\r\n]*([^ \t\r\n])", 1)


def is_json(text: Column | str) -> Column:
    """True when the text is exactly one valid JSON value; false for null."""
    alone = F.from_json(F.concat(F.lit("["), col(text), F.lit("]")), "array<string>", STRICT)
    # the reader stops at a surplus bracket and ignores what follows: then the second element is missing
    followed = F.from_json(F.concat(F.lit("["), col(text), F.lit(",0]")), "array<string>", STRICT)
    return F.coalesce((F.size(alone) == 1) & (F.size(followed) == 2), F.lit(False))


def json_type(text: Column | str) -> Column:
    """Top-level JSON type of text already known to be valid JSON."""
    c = first_char(text)
    return (
        F.when(c == "{", "object")
        .when(c == "[", "array")
        .when(c == '"', "string")
        .when(c.isin("t", "f"), "boolean")
        .when(c == "n", "null")
        .otherwise("number")
    )


def is_json_object(text: Column | str) -> Column:
    """True when the text is one valid JSON object."""
    return is_json(text) & (first_char(text) == "{")


def variant_kind(variant_type: Column) -> Column:
    """JSON type name from a ``schema_of_variant`` string."""
    return (
        F.when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.isNotNull(), "number")
    )


def object_keys(text: Column | str) -> Column:
    """Top-level keys of a JSON object in document order, repeats included."""
    return F.json_object_keys(col(text))


def entries(text: Column | str) -> Column:
    """Top-level (key, value) pairs of a JSON object in document order.

    Values are cell text: strings without quotes, numbers and booleans as
    text, arrays and objects as compact JSON, JSON null as null.  Repeated
    keys stay as separate entries.
    """
    return F.map_entries(F.from_json(col(text), "map<string,string>"))


def last_value(entry_array: Column, key: Column | str) -> Column:
    """Value of the last entry named ``key`` (the one JSON readers keep)."""
    k = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(F.filter(entry_array, lambda e: e["key"] == k), F.lit(-1))["value"]


def integer_field(text: Column | str, name: str) -> Column:
    """Top-level JSON integer ``name`` as bigint; null for any other type."""
    return F.from_json(col(text), f"`{name}` bigint")[name]


def string_field(text: Column | str, name: str) -> Column:
    """Top-level value ``name`` as text (numbers and booleans as their text)."""
    return F.from_json(col(text), f"`{name}` string")[name]


def utf8_bytes(text: Column | str) -> Column:
    return F.octet_length(col(text))


def strip_json_space(text: Column | str) -> Column:
    return F.regexp_replace(col(text), r"^\s+|\s+$", "")
