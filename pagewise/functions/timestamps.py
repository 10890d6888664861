"""Parsing of the API's date and time text, independent of the session time zone.

Accepted spellings (all read as UTC):

* ``YYYY-MM-DD``
* ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction and an optional ``Z`` or
  ``+00:00`` suffix

Anything else, including impossible calendar dates, reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(T(\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|\+00:00)?)?$"


def _parts(text: Column) -> Column:
    """[year, month, day, hour, minute, second, fraction] of text matching the pattern."""
    bare = F.regexp_replace(text, r"(Z|\+00:00)$", "")
    return F.split(bare, r"[-T:.]")


def _from_parts(text: Column, p: Column) -> Column:
    def at(i: int) -> Column:
        return F.try_element_at(p, F.lit(i))

    fraction = F.rpad(F.substring(F.coalesce(at(7), F.lit("")), 1, 6), 6, "0")
    sec_whole = F.coalesce(at(6), F.lit("0"))
    seconds = F.concat(sec_whole, F.lit("."), fraction).cast("decimal(8,6)")
    ts = F.call_function(
        "try_make_timestamp",
        at(1).cast("int"), at(2).cast("int"), at(3).cast("int"),
        F.coalesce(at(4), F.lit("0")).cast("int"), F.coalesce(at(5), F.lit("0")).cast("int"),
        seconds, F.lit("UTC"),
    )
    return F.when(text.rlike(TIMESTAMP_PATTERN) & (sec_whole.cast("int") < 60), ts)


def parse_utc_timestamp(text: Column) -> Column:
    # the one-element transform binds the split parts once per value; written
    # inline, each field would split the text again inside the conditional
    bound = F.array(F.struct(text.alias("t"), _parts(text).alias("p")))
    return F.element_at(F.transform(bound, lambda x: _from_parts(x["t"], x["p"])), 1)


def parse_date_prefix(text: Column) -> Column:
    """The calendar date of text that parses as a timestamp above."""
    return F.when(parse_utc_timestamp(text).isNotNull(), F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_date_text(ts: Column) -> Column:
    return F.date_format(utc_date(ts), "yyyy-MM-dd")
