"""Page requests sent no faster than each API host lets them through.

A host's limit is unknown and changes.  ``Pace`` finds it from the answers
alone: it falls to what was let through as soon as a request is refused, and
tries a little more every few seconds without refusals.  Its state is a few
numbers per host, so pages need not pass through it: it plans which places of
the host's queue are asked for in each second, and a join brings the pages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.operators.records import page_offsets

CALM_SECONDS = 8
PLAN_SCHEMA = "base_url string, second long, first long, sent long, answered long"
PLAN_ROWS = 10_000


class Pace:
    """How many requests a host gets in the next second."""

    def __init__(self):
        self.rate, self.more, self.calm = 0, 1, 0

    def requests(self) -> int:
        return self.rate + self.more

    def learn(self, sent: int, answered: int) -> None:
        """Take in that ``answered`` of the ``sent`` requests of a second were not refused."""
        if answered < sent:
            self.rate, self.more, self.calm = max(answered, 1), 0, 0
        elif self.more:
            # each success while trying for more doubles the next try
            self.rate, self.more = sent, 2 * self.more
        else:
            self.calm += 1
            if self.calm == CALM_SECONDS:
                self.more, self.calm = 1, 0


def planned(base_url: str, waiting: int, let_through: Callable[[str, int, int], int]) -> Iterator[tuple]:
    """The seconds it takes to get ``waiting`` requests answered, in the columns of the plan; refused ones go first in the next."""
    pace, done, second = Pace(), 0, 0
    while done < waiting:
        sent = min(pace.requests(), waiting - done)
        answered = let_through(base_url, second, sent)
        yield base_url, second, done, sent, answered
        pace.learn(sent, answered)
        done, second = done + answered, second + 1


def paced_requests(pages: DataFrame, let_through: Callable[[str, int, int], int]) -> DataFrame:
    """Every request for ``pages`` (run_id, page_no, base_url; each page once), with its second and status.

    ``let_through(base_url, second, sent)`` sends requests and tells how many were not refused.
    """
    def plan(batches):
        for hosts in batches:
            for host in hosts.itertuples(index=False):
                rows = []
                for row in planned(host.base_url, host.waiting, let_through):
                    rows.append(row)
                    if len(rows) == PLAN_ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    columns = [field.split(" ")[0] for field in PLAN_SCHEMA.split(", ")]
    runs = pages.groupBy("base_url", "run_id").agg(F.count(F.lit(1)).alias("n"))
    seconds = runs.groupBy("base_url").agg(F.sum("n").alias("waiting")).mapInPandas(plan, PLAN_SCHEMA)
    earlier = Window.partitionBy("base_url").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    before = runs.select("run_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    queue = (page_offsets(pages.withColumn("one", F.lit(1)), "one").join(before, "run_id")
             .select("base_url", (F.col("before") + F.col("offset")).alias("place"), "run_id", "page_no"))
    asked = seconds.select("base_url", "second", (F.col("first") + F.col("answered")).alias("refused_from"),
                           F.explode(F.sequence("first", F.col("first") + F.col("sent") - 1)).alias("place"))
    tries = Window.partitionBy("run_id", "page_no").orderBy("second")
    return asked.join(queue, ["base_url", "place"]).select(
        "run_id", "page_no", F.row_number().over(tries).alias("attempt"), "base_url", "second",
        F.when(F.col("place") < F.col("refused_from"), 200).otherwise(429).alias("status"))
