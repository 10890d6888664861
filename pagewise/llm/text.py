"""What the corpus operators share: reading tables, id-based splits, text as bytes for Python tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def id_remainder(column: str, parts: int) -> Column:
    """crc32 of an id's decimal text, modulo ``parts``; null ids have none."""
    return F.crc32(F.col(column).cast("string")) % parts


def as_bytes(column: str | Column) -> Column:
    """A text column as UTF-8 bytes, empty where null, for functions that work on bytes."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(b""))


def bounded_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand texts to Python in batches bounded by bytes, so that long texts don't pile up in a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def brief_shuffles(spark: SparkSession) -> None:
    """Let Spark drop a job's shuffle files when the job ends, not when the session gets to it."""
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
