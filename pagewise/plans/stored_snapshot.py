"""A snapshot kept as a table on disk, into which new runs are merged.

The table has each run's own current version of every record, in buckets by a
hash of the record's entity and id.  A merge reads only the buckets that the new
records fall into and rewrites only those in which something changes; all other
buckets keep their files.  As versions are kept by run, merging a run again
changes nothing, and a run that went on since replaces what it brought before.

A merge that stops halfway may leave some buckets merged and others not; merging
the same runs again completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.plans.snapshot import merge
from pagewise.sinks import tables

BUCKETS = 64
BY_RUN = ["entity", "id", "run_id"]


def _bucketed(versions: DataFrame, buckets: int) -> DataFrame:
    # few records repeat within a run: dealt out first, their text is sorted once, in parts of even size
    return merge(versions.repartition(*BY_RUN), keys=tuple(BY_RUN)).withColumn("bucket", F.pmod(F.xxhash64("entity", "id"), F.lit(buckets)).cast("int"))


def _write(rows: DataFrame, path: str) -> None:
    """Replace the buckets that ``rows`` has; large ones are split over tasks."""
    (rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def create(versions: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Store a snapshot of ``versions`` in a new folder; later merges must name the same number of buckets."""
    _bucketed(versions, buckets).hint("rebalance", "bucket").write.mode("error").partitionBy("bucket").parquet(path)


def current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every stored record."""
    return merge(spark.read.parquet(path).drop("bucket"))


def merge_runs(versions: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge the versions of new runs into the snapshot stored at ``path``.

    Returns one row per record of these runs with its version after the merge
    and the action: ``inserted``, ``updated`` if a new version took the place of
    the stored one, else ``kept``.
    """
    spark = versions.sparkSession
    new = tables.materialize(_bucketed(versions, buckets), "new-versions")

    def buckets_of(rows: DataFrame) -> list[int]:
        return [row["bucket"] for row in rows.select("bucket").distinct().collect()]

    stored = spark.read.schema(new.schema).parquet(path).where(F.col("bucket").isin(buckets_of(new))).select(*new.columns)
    order = F.struct("last_update", "started_at", "run_id", "record_no")
    version = F.struct("record", "last_update", "run_id", "record_no")
    # the stored text is looked up by hash, never sorted, and only what the new records meet is kept for the steps below
    held = tables.materialize(stored.join(new.select("entity", "id").distinct().hint("shuffle_hash"), ["entity", "id"], "left_semi"),
                              "held-versions")
    merged = (held.withColumn("held", F.lit(True)).unionByName(new.withColumn("held", F.lit(False))).groupBy("entity", "id")
              .agg(F.max_by(version, order).alias("now"), F.max_by(version, F.when(F.col("held"), order)).alias("before")))
    replaced = (F.col("now.run_id") != F.col("before.run_id")) | (F.col("now.record_no") != F.col("before.record_no"))
    action = F.when(F.col("before").isNull(), "inserted").when(replaced, "updated").otherwise("kept")
    # written before the buckets that it reads are replaced
    changes = tables.materialize(merged.select("entity", "id", action.alias("action"), "now.*"), "snapshot-changes")

    content = F.struct("record", "record_no", "n_versions")
    differs = new.join(held.select(*BY_RUN, content.alias("was")), BY_RUN, "left").where(~F.col("was").eqNullSafe(content))
    if touched := buckets_of(differs):
        rest = (stored.where(F.col("bucket").isin(touched)).join(new.select(*BY_RUN).hint("shuffle_hash"), BY_RUN, "left_anti")
                .select(*new.columns))
        _write(tables.materialize(rest.unionByName(new.where(F.col("bucket").isin(touched))), "merged-buckets"), path)
    return changes
