"""Reader for the landing tables of a paged export.

A landing folder holds one Parquet dataset per table:

* ``entity_specs``   catalog of list endpoints
* ``export_runs``    requested exports, one row per run
* ``api_pages``      every landed page response or transport failure
* ``fetch_requests`` ad-hoc JSON calls to send in bulk
* ``export_lines``   lines of earlier JSON Lines export files

Only the columns a job selects are read: Parquet pruning and filter pushdown
reach the scan because every job is a plain DataFrame plan over these reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pagewise import session

TABLES = ("entity_specs", "export_runs", "api_pages", "fetch_requests", "export_lines")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """Lazy handles on the landing tables under one folder."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Landing":
        return cls(session.prepare(spark), root)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @property
    def specs(self) -> DataFrame:
        return read_table(self.spark, self.root, "entity_specs")

    @property
    def runs(self) -> DataFrame:
        return read_table(self.spark, self.root, "export_runs")

    @property
    def pages(self) -> DataFrame:
        return read_table(self.spark, self.root, "api_pages")

    @property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.root, "fetch_requests")

    @property
    def lines(self) -> DataFrame:
        return read_table(self.spark, self.root, "export_lines")
