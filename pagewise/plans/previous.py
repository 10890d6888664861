"""Earlier JSON Lines exports: validated loading, quarantine and reconciliation.

Lines are cleaned (a leading byte-order mark and trailing carriage returns
removed), blank lines skipped, and each line is accepted when it is a JSON
object with a top-level integer ``id``.  Everything is a per-line expression,
so the work splits by input file blocks; only reconciliation shuffles, keyed
by (entity, id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.plans.snapshot import Snapshot, differ
from pagewise.sinks import tables
from pagewise.sources.landing import Landing


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``clean``, ``entity``, ``id`` and ``reason`` (null for accepted lines); drop blank lines."""
    clean = F.regexp_replace(F.regexp_replace("line", "^\ufeff", ""), "\r+$", "")
    name = F.element_at(F.split("file", "/"), -1)
    entity = F.when(F.instr(name, "-") > 0, F.regexp_extract(name, r"^(.*)-[^-]*$", 1)).otherwise(name)
    df = (lines.withColumn("clean", clean)
          .where(J.strip_json_space("clean") != "")
          .withColumn("entity", entity)
          .withColumn("_json", J.is_json("clean")))
    df = df.withColumn("_object", F.col("_json") & (J.first_char("clean") == "{"))
    df = df.withColumn("id", F.when(F.col("_object"), J.integer_field("clean", "id")))
    reason = (F.when(~F.col("_json"), "not_json").when(~F.col("_object"), "not_object")
              .when(F.col("id").isNull(), "no_integer_id"))
    return df.withColumn("reason", reason).drop("_json", "_object")


def load_previous_exports(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines of earlier export files: object records with an integer id."""
    df = classify_lines(Landing.at(spark, root).lines)
    return df.where(F.col("reason").isNull()).select("file", "line_no", "entity", "id", F.col("clean").alias("record"))


def quarantine_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of earlier export files that cannot be loaded, with the reason."""
    df = classify_lines(Landing.at(spark, root).lines)
    return df.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "line")


def load_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load earlier export files into two tables under ``out`` (else a fresh folder), and read both back.

    ``loaded`` has the accepted lines by entity and ``quarantine`` the rejected
    ones.  Loading again replaces both.
    """
    out = out or tables.scratch_path(spark, "loaded-exports")
    loaded = tables.write_by_entity(load_previous_exports(spark, root), f"{out}/loaded")
    rejected = quarantine_export_lines(spark, root)
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    none = F.lit(None).cast("string")
    return loaded.select("file", "line_no", "entity", "id", none.alias("reason"), F.col("record").alias("text")).unionByName(
        spark.read.schema(rejected.schema).parquet(f"{out}/quarantine")
        .select("file", "line_no", none.alias("entity"), F.lit(None).cast("bigint").alias("id"), "reason", F.col("line").alias("text")))


def reconcile_previous_exports(spark: SparkSession, root: str) -> DataFrame:
    """Old exported (entity, id) rows missing from the current snapshot or changed since."""
    old = load_previous_exports(spark, root)
    old = (old.groupBy("entity", "id")
           .agg(F.max_by(F.struct("file", "line_no", "record"), F.struct("file", "line_no")).alias("o"))
           .select("entity", "id", "o.file", "o.line_no", F.col("o.record").alias("old_text")))
    new = Snapshot.at(spark, root).current.select("entity", "id", F.col("record").alias("new_text"))
    both = old.join(new, ["entity", "id"], "left")
    state = (F.when(F.col("new_text").isNull(), "missing")
             .when(differ(F.col("old_text"), F.col("new_text")), "changed"))
    return both.select("entity", "id", state.alias("state"), "file", "line_no").where(F.col("state").isNotNull())
