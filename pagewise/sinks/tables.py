"""Materialised intermediate tables.

A job that reads one intermediate result many times (page metadata feeds the
cut-off, failures, numbering and counts) writes it once as Parquet and reads
it back.  That cuts lineage, so a lost executor recomputes from the table and
not from the raw landings, and lets every reader prune to the columns it needs.
The tables go to the shared folder named by ``spark.checkpoint.dir``.

``landed`` goes one step further: jobs of one session that need the same
intermediate of the same, unchanged input files read the table the first of
them wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagewise import session

# (session, name, input fingerprint) -> (path, schema or name in the catalog, column order)
_LANDED: dict[tuple, tuple] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    return f"{session.checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str, partition_by: list[str] | None) -> None:
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _write_bucketed(df: DataFrame, path: str, partition_by: list[str] | None, bucket_by: list[str]) -> str:
    """Write ``df`` in as many buckets as a shuffle has partitions; returns the table's name in the session's catalog."""
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = (df.write.mode("error").format("parquet")
              .option("path", path).option("compression", "zstd").bucketBy(buckets, *bucket_by))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    _write(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def fingerprint(spark: SparkSession, paths: list[str]) -> tuple:
    """Identity of input files: path, length and modification time of every file under them."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            parts.append((path, -1, -1))
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            parts.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(parts))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def landed_in_buckets(build: Callable[[], DataFrame], name: str, spark: SparkSession, inputs: list[str],
                      bucket_by: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Like ``landed``, with rows in buckets by a key: joins on it leave this table's rows where they are."""
    key = (id(spark), name, fingerprint(spark, inputs))
    hit = _LANDED.get(key)
    if hit is None or not _exists(spark, f"{hit[0]}/_SUCCESS") or not spark.catalog.tableExists(hit[1]):
        df = build()
        path = scratch_path(spark, name)
        hit = _LANDED[key] = (path, _write_bucketed(df, path, partition_by, bucket_by), df.columns)
    return spark.table(hit[1]).select(*hit[2])


def landed(build: Callable[[], DataFrame], name: str, spark: SparkSession, inputs: list[str],
           partition_by: list[str] | None = None) -> DataFrame:
    """The intermediate ``build()`` of ``inputs``, written once per session and input state."""
    key = (id(spark), name, fingerprint(spark, inputs))
    hit = _LANDED.get(key)
    if hit is not None and _exists(spark, f"{hit[0]}/_SUCCESS"):
        path, schema, cols = hit
        return spark.read.schema(schema).parquet(path).select(*cols)
    df = build()
    path = scratch_path(spark, name)
    _write(df, path, partition_by)
    _LANDED[key] = (path, df.schema, df.columns)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_by_entity(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table with a folder per entity, in place of the table at ``path``, and read it back.

    ``entity`` also stays in the files: folder names can't tell an empty name from a missing one.
    """
    (df.withColumn("entity_folder", df["entity"]).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("entity_folder").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
