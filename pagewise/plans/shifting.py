"""Whole lists from offset paging, though records come and go while pages are fetched.

A record deleted before the current offset moves all later ones up, and plain
paging skips one.  Here each request overlaps what was read before.  The last
known record in an answer shows where reading goes on, and how far the list
has moved; an answer without any known record is followed by one further back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.sinks import tables

OVERLAP = 10
REMEMBERED_PAGES = 20
READ_SCHEMA = "run_id long, key string, record string, skip long, moved long"
BATCH_ROWS = 10_000


def read_list(ask: Callable[[int, int], list[tuple[str, str]]], take: int = 100) -> Iterator[tuple]:
    """Yield (key, record, None, None) per record and (None, None, skip, places) where the list had moved.

    ``ask(skip, take)`` sends one request and returns its records as (key,
    record).  Only the keys of the last pages are remembered; if all of those
    are deleted at once, earlier records are read and yielded again.
    """
    known: dict[str, None] = {}
    skip = reached = 0
    while True:
        answer = ask(skip, take)
        last = max((place for place, (key, _) in enumerate(answer) if key in known), default=-1)
        if last < 0 < skip:
            skip = max(0, skip - take + 1)
            continue
        moved = reached - 1 - skip - last
        if known and moved:
            yield None, None, skip, moved
        new = answer[last + 1:]
        for key, record in new:
            yield key, record, None, None
            known[key] = None
        while len(known) > REMEMBERED_PAGES * take:
            del known[next(iter(known))]
        # a short page may come from a server that caps its pages: only one without news is the end
        if not new and len(answer) < take:
            return
        reached = skip + len(answer)
        skip = max(0, reached - OVERLAP)


def read_lists(lists: DataFrame, connect: Callable[[tuple], Callable], take: int = 100) -> tuple[DataFrame, DataFrame]:
    """Read the list of every row of ``lists`` (with a ``run_id``): the records, each once, and where lists had moved.

    ``connect(row)`` gives the function that sends requests for a row's list.
    A list is read in order, as each request depends on the answer before it;
    lists are read side by side.
    """
    def read(batches):
        rows = []
        for batch in batches:
            for row in batch.itertuples(index=False):
                for found in read_list(connect(row), take):
                    rows.append((row.run_id, *found))
                    if len(rows) == BATCH_ROWS:
                        yield frame(rows)
                        rows = []
        yield frame(rows)

    def frame(rows):
        return pd.DataFrame(rows, columns=["run_id", "key", "record", "skip", "moved"]).astype({"skip": "Int64", "moved": "Int64"})

    tasks = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = tables.materialize(lists.repartition(tasks, "run_id").mapInPandas(read, READ_SCHEMA), "read-lists")
    records = found.where("key IS NOT NULL").groupBy("run_id", "key").agg(F.first("record").alias("record"))
    return records, found.where("key IS NULL").select("run_id", "skip", "moved")
