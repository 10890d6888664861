"""A copy of records without personal data, in which equal values stay equal.

Every text and number under a personal key is replaced by a keyed hash (HMAC)
of its value.  The same secret gives the same copy; without it, nobody can
compute replacements to find or confirm an original.  The secret travels to
the tasks inside the function only, never as a literal of the plan, so it
reaches no plan text, event log or table, and no table of originals exists.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import re
import secrets
from collections.abc import Callable
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.plans.snapshot import Snapshot

PERSONAL_KEYS = ("firstName", "lastName", "companyName", "email", "phone", "address", "name", "title", "subject", "notes", "body")
SPACE = " \t\n\x0b\f\r"


class Number(str):
    """A JSON number as it was written."""


def number_value(text: str) -> str:
    """One spelling per number, however it was written."""
    sign, digits, exponent = Decimal(text).as_tuple()
    short = "".join(map(str, digits)).strip("0")
    if not short:
        return "0"
    end = len("".join(map(str, digits)).rstrip("0"))
    return f"{'-' * sign}{short}e{exponent + len(digits) - end}"


def replacement(secret: bytes, key: str, value: str) -> str:
    """What stands for a text or number under a top-level key; always another value of the same type.

    E-mail addresses are told apart without case and outer space, phone numbers by their digits.
    """
    number = isinstance(value, Number)
    kind, same = "text", value
    if number:
        kind, same = "number", number_value(value)
    elif key == "email":
        same = value.strip(SPACE).lower()
    elif key == "phone" and re.search("[0-9]", value):
        kind, same = "digits", re.sub("[^0-9]", "", value)
    message = json.dumps([key, kind, same]).encode()
    mark = hmac.new(secret, message, hashlib.sha256).digest()[:16]
    if kind != "text":
        # 37 digits, which a decimal column holds; the first one keeps the length
        return Number("1" + str(int.from_bytes(mark[:15])).zfill(36)) if number else "+1" + str(int.from_bytes(mark)).zfill(39)
    # letters only, as digits would make a phone number of a text without any
    letters = mark.hex().translate(str.maketrans("0123456789", "ghijklmnop"))
    return f"{letters}@example.invalid" if key == "email" else letters


def render(value, change: Callable[[str], str]) -> str:
    """JSON text of a parsed value, with ``change`` applied to its numbers and texts that aren't blank."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{quoted(k)}:{render(v, change)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(render(v, change) for v in value) + "]"
    if isinstance(value, str):
        new = change(value) if value.strip(SPACE) else value
        return new if isinstance(new, Number) else quoted(new)
    return json.dumps(value)


def quoted(text: str) -> str:
    plain = json.dumps(text, ensure_ascii=False)
    # half of a surrogate pair has no UTF-8 form and stays escaped
    return json.dumps(text) if re.search("[\ud800-\udfff]", plain) else plain


def pseudonymised(record: str, secret: bytes) -> str:
    """The JSON object ``record`` with every value under a personal key replaced."""
    fields = json.loads(record, parse_int=Number, parse_float=Number, strict=False)
    return "{" + ",".join(
        f"{quoted(key)}:" + render(value, (lambda v, key=key: replacement(secret, key, v)) if key in PERSONAL_KEYS else lambda v: v)
        for key, value in fields.items()) + "}"


def pseudonymise(records: DataFrame, secret: str) -> DataFrame:
    """``records`` with the JSON objects in column ``record`` freed of personal data."""
    @F.pandas_udf("string")
    def without_persons(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else pseudonymised(text, secret.encode()))

    return records.withColumn("record", without_persons("record"))


def pseudonymised_snapshot(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """All current records without personal data; without a ``secret``, a new one is drawn and forgotten."""
    return pseudonymise(Snapshot.at(spark, root).current.select("entity", "id", "record"), secret or secrets.token_hex(32))
