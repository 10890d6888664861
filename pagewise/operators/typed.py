"""Strictly typed reads of JSON record fields.

A field is read from a top-level key (or a dotted path into nested objects)
of exactly that name.  A value of the wrong JSON type, or an absent key, reads
as null; values are never coerced from one JSON type to another.  Records are
parsed once into a variant (repeated keys keep their last value) and every
field is a variant lookup plus a type test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagewise.functions.timestamps import parse_date_prefix, parse_utc_timestamp

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def variant(record: Column | str) -> Column:
    c = F.col(record) if isinstance(record, str) else record
    return F.call_function("try_parse_json", c)


def _get(v: Column, path: str, to: str = "variant") -> Column:
    return F.call_function("try_variant_get", v, F.lit(path), F.lit(to))


def kind(v: Column, path: str = "$") -> Column:
    """``schema_of_variant`` of the value at path; null when absent."""
    return F.call_function("schema_of_variant", _get(v, path))


def text(v: Column, path: str) -> Column:
    return F.when(kind(v, path) == "STRING", _get(v, path, "string"))


def integer(v: Column, path: str) -> Column:
    return F.when(kind(v, path).isin(*INTEGER_TYPES), _get(v, path, "bigint"))


def boolean(v: Column, path: str) -> Column:
    return F.when(kind(v, path) == "BOOLEAN", _get(v, path, "boolean"))


def amount(v: Column, path: str, precision: str = "decimal(18,2)") -> Column:
    """A JSON number rounded to 2 decimals; text amounts read as null."""
    k = kind(v, path)
    numeric = k.isin(*INTEGER_TYPES) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")
    floating = k.isin("DOUBLE", "FLOAT")
    return (F.when(floating, F.round(_get(v, path, "double"), 2).try_cast(precision))
            .when(numeric, F.round(_get(v, path, "decimal(38,10)"), 2).try_cast(precision)))


def timestamp(v: Column, path: str) -> Column:
    return parse_utc_timestamp(text(v, path))


def date(v: Column, path: str) -> Column:
    return parse_date_prefix(text(v, path))


def string_array(v: Column, path: str) -> Column:
    """An array whose elements are strings or null; any other element makes it null."""
    items = _get(v, path, "array<variant>")
    k = kind(v, path)
    elem_kinds = F.transform(items, lambda x: F.call_function("schema_of_variant", x))
    ok = k.startswith("ARRAY") & F.forall(elem_kinds, lambda t: t.isin("STRING", "VOID"))
    return F.when(ok, F.transform(items, lambda x: F.call_function("try_variant_get", x, F.lit("$"), F.lit("string"))))


def present(v: Column, path: str) -> Column:
    """True when the key exists with a non-null value."""
    k = kind(v, path)
    return k.isNotNull() & (k != "VOID")
