"""Column discovery and wide layout of ragged JSON records.

Headers are the distinct top-level keys of a group's records in first-seen
order.  Keys are exploded per record and reduced with a partial aggregate, so
the work splits however large one group is; only the distinct keys of a group
(bounded by the width of its records, not their number) meet in one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.operators.records import with_run_facts

KEYS_MAX = 1 << 31  # positions in an array are below this


def record_keys(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per key occurrence: ``keep`` columns, ``key_pos`` and ``key``."""
    return records.select(*keep, F.posexplode(J.object_keys("record")).alias("key_pos", "key"))


def discover_keys(records: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Header of each group: ``key``, 0-based ``col`` and ``first_record_no``.

    A key first seen at a smaller record number comes first; keys first seen
    in the same record keep their order there.  A key repeated inside one
    object counts at its first position.  Both numbers are compared as one, as
    Spark takes the smallest number of a group without sorting its rows.
    """
    group = list(group)
    keys = record_keys(records, [*group, "record_no"])
    place = F.col("record_no").cast("decimal(20,0)") * F.lit(KEYS_MAX) + F.col("key_pos")
    first = keys.groupBy(*group, "key").agg(F.min(place).alias("_first"))
    order = Window.partitionBy(*group).orderBy("_first")
    return first.select(*group, "key",
                        (F.row_number().over(order) - 1).cast("int").alias("col"),
                        F.expr(f"_first div {KEYS_MAX}").alias("first_record_no"))


def header_arrays(header: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """One row per group with its header as an array of (col, key), in col order."""
    return header.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("col", "key"))).alias("header"))


def widen(records: DataFrame, header: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (record, key of its run's header) with the record's cell for that key, and the columns ``keep``.

    Cells: strings as they are, numbers and booleans as text, arrays and
    objects as compact JSON, null for absent keys and JSON null.  With a key
    repeated in one object the last value counts, as in JSON readers.
    """
    kept = ["run_id", *keep, "record_no"]
    df = (with_run_facts(records, header_arrays(header))
          .select(*kept, F.from_json("record", "map<string,string>").alias("_m"), "header")
          .withColumn("_rep", has_repeats(F.col("_m"))))
    df = df.select(*kept, "_m", "_rep", F.explode("header").alias("_h"))
    return df.select(*kept, F.col("_h.col").alias("col"), F.col("_h.key").alias("key"),
                     cell_of(F.col("_m"), F.col("_h.key"), F.col("_rep")).alias("cell"))


def has_repeats(m):
    keys = F.map_keys(m)
    return F.size(keys) != F.size(F.array_distinct(keys))


def cell_of(m, key, repeats=None):
    """Cell of ``key`` in a parsed record map; the last value when the key repeats."""
    repeats = has_repeats(m) if repeats is None else repeats
    return F.when(repeats, J.last_value(F.map_entries(m), key)).otherwise(F.try_element_at(m, key))


def last_entries_typed(record: str = "record"):
    """Top-level (key, value variant) pairs with repeated keys reduced to their last value."""
    ents = F.map_entries(F.from_json(F.col(record), "map<string,variant>"))
    keys = F.transform(ents, lambda e: e["key"])
    repeats = F.size(keys) != F.size(F.array_distinct(keys))
    last_only = F.filter(
        ents,
        lambda e, i: ~F.exists(F.slice(ents, i + 2, F.greatest(F.size(ents), F.lit(1))),
                               lambda x: x["key"] == e["key"]),
    )
    return F.when(repeats, last_only).otherwise(ents)


def widen_arrays(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per record with the ``header`` of its run: its cells in header order (``cells``), the header keys (``keys``) and the columns ``keep``."""
    df = (records.withColumn("_m", F.from_json("record", "map<string,string>"))
          .withColumn("_rep", has_repeats(F.col("_m"))))
    cells = F.transform("header", lambda h: cell_of(F.col("_m"), h["key"], F.col("_rep")))
    keys = F.transform("header", lambda h: h["key"])
    return df.select("run_id", *keep, "record_no", cells.alias("cells"), keys.alias("keys"))
