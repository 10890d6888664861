"""Approximate and sampled views of exported data.

Sketch aggregates (HyperLogLog++ for distinct ids, Greenwald-Khanna for
quantiles) merge partial states, so they cost one pass and a tiny shuffle
however many rows an entity has.  Sampling is keyed by record identity, so the
same seed keeps the same rows under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.plans.export import Export
from pagewise.plans.snapshot import typed_activities

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
TOP_CONTACTS = 10
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct record ids per entity, with the exact record count."""
    ex = Export.at(spark, root)
    recs = ex.exported_objects.select("entity", J.integer_field("record", "id").alias("id")).where(F.col("id").isNotNull())
    return recs.groupBy("entity").agg(
        F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("est_ids"),
        F.count(F.lit(1)).cast("bigint").alias("records"))


def approx_body_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of body size per entity."""
    final = Export.at(spark, root).meta.where(F.col("body_bytes").isNotNull())
    q = F.percentile_approx("body_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return final.groupBy("entity").agg(F.count(F.lit(1)).cast("bigint").alias("pages"), q.alias("q")).select(
        "entity", "pages", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"))


def approx_top_contacts(spark: SparkSession, root: str, k: int = TOP_CONTACTS) -> DataFrame:
    """The contacts most often referred to by current activities.

    Counts are exact partial aggregates (one row per contact after the map
    side); only the per-contact counts are ranked.
    """
    acts = typed_activities(spark, root).where(F.col("contact_id").isNotNull())
    counts = acts.groupBy("contact_id").agg(F.count(F.lit(1)).cast("double").alias("est_count"))
    order = Window.orderBy(F.col("est_count").desc(), F.col("contact_id"))
    top = counts.orderBy(F.col("est_count").desc(), F.col("contact_id")).limit(k)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "contact_id", "est_count")


def sample_records(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                   seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of each entity's exported records."""
    ex = Export.at(spark, root)
    draw = F.xxhash64(F.lit(seed), "run_id", "record_no").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63))
    return ex.exported.where(draw < F.lit(fraction)).select("entity", "run_id", "record_no", "record")
