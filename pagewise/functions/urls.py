"""Request rendering: form-encoded query strings and merged JSON bodies.

Query parameters are encoded the way common Python HTTP clients do it: keys
in order, null values dropped, a list repeats its key once per non-null
element, booleans spelled ``True``/``False``, numbers as Python prints them (``100.0`` stays, ``1.50`` goes as ``1.5``), space
as ``+``, and only letters, digits and ``_.-~`` left unescaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_escape(text: Column) -> Column:
    """Form escaping; Java's encoder differs from the Python one on '*' and '~' only."""
    encoded = F.call_function("url_encode", text)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def _kind(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def _scalar_text(v: Column, written: Column) -> Column:
    """Text of a value in a query; ``written`` is the value as a string reader gives it."""
    kind = _kind(v)
    as_bool = F.call_function("variant_get", v, F.lit("$"), F.lit("boolean"))
    return (F.when(kind == "VOID", F.lit(None).cast("string"))
            .when(kind == "BOOLEAN", F.when(as_bool, "True").otherwise("False"))
            .otherwise(written))


def param_pairs(params_json: Column) -> Column:
    """Array of (key, text) pairs a JSON params object sends, lists expanded, nulls dropped."""
    typed = F.map_entries(F.from_json(params_json, "map<string,variant>"))
    written = F.map_entries(F.from_json(params_json, "map<string,string>"))

    def expand(e, w):
        v = e["value"]
        items = F.call_function("try_variant_get", v, F.lit("$"), F.lit("array<variant>"))
        texts = F.from_json(w["value"], "array<string>")
        each = F.zip_with(items, texts, lambda x, t: F.struct(e["key"].alias("k"), _scalar_text(x, t).alias("t")))
        return F.when(_kind(v).startswith("ARRAY"), each).otherwise(
            F.array(F.struct(e["key"].alias("k"), _scalar_text(v, w["value"]).alias("t"))))

    return F.filter(F.flatten(F.zip_with(typed, written, expand)), lambda p: p["t"].isNotNull())


def encode_pairs(pairs: Column) -> Column:
    """``k=v&k=v`` for an array of (k, t) pairs; empty string for none."""
    return F.array_join(F.transform(pairs, lambda p: F.concat(form_escape(p["k"]), F.lit("="), form_escape(p["t"]))), "&")


def form_encode(params_json: Column) -> Column:
    return F.coalesce(encode_pairs(param_pairs(params_json)), F.lit(""))


def paging_query(skip: str, take: str, params_json: Column) -> Column:
    """Query string of a GET page request: skip, take, then the params."""
    extra = form_encode(params_json)
    head = F.concat(F.lit("skip="), F.col(skip).cast("string"), F.lit("&take="), F.col(take).cast("string"))
    return F.when(extra == "", head).otherwise(F.concat(head, F.lit("&"), extra))


def paging_body(default_body: str, skip: str, take: str, params_json: Column) -> Column:
    """JSON body of a POST page request: default body, then skip and take, then params; later keys win."""
    def entries(text: Column) -> Column:
        return F.coalesce(F.map_entries(F.from_json(text, "map<string,variant>")),
                          F.array().cast("array<struct<key:string,value:variant>>"))

    paging = F.array(
        F.struct(F.lit("skip").alias("key"), F.call_function("parse_json", F.col(skip).cast("string")).alias("value")),
        F.struct(F.lit("take").alias("key"), F.call_function("parse_json", F.col(take).cast("string")).alias("value")),
    )
    merged = F.concat(entries(F.col(default_body)), paging, entries(params_json))
    last_only = F.filter(merged, lambda e, i: ~F.exists(
        F.slice(merged, i + 2, F.greatest(F.size(merged), F.lit(1))), lambda x: x["key"] == e["key"]))
    return F.to_json(F.map_from_entries(last_only))
