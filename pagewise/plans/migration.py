"""Moving the current records into another system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import typed as T
from pagewise.operators.layers import layers
from pagewise.plans.snapshot import Snapshot

# the top-level keys by which records name others, and the entity they name
REFERENCES = {"contactId": "contacts", "jobId": "jobs", "contractId": "contracts"}


def load_order(records: DataFrame) -> DataFrame:
    """The wave in which each of ``records`` (entity, id, record) can be loaded, after all that it refers to.

    Records without references go in wave 0.  A record that can never be loaded
    has no wave but a reason: ``missing`` if one of its own references names
    no record, ``blocked`` if it depends on such a record or on itself.
    """
    node = F.struct("entity", "id").alias("node")
    value = T.variant("record")
    named = [F.when(T.present(value, f"$.{key}"), F.struct(F.lit(entity).alias("entity"), T.integer(value, f"$.{key}").alias("id")))
             for key, entity in REFERENCES.items()]
    references = (records.select(node, F.explode(F.array_compact(F.array(*named))).alias("target"))
                  .withColumn("target", F.when(F.col("target.id").isNotNull(), F.col("target"))))
    return layers(records.select(node), references).select(
        "node.entity", "node.id", F.col("layer").alias("wave"),
        F.when(F.col("missing"), "missing").when(F.col("layer").isNull(), "blocked").alias("reason"))


def migration_load_order(spark: SparkSession, root: str) -> DataFrame:
    """Order in which the current records can be loaded into a system that checks references."""
    return load_order(Snapshot.at(spark, root).current)
