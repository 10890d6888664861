"""Duplicate contact clusters: connected components over shared email or phone.

Each match key links its contacts to the smallest contact id among them, a
partial aggregate, so a key shared by many contacts gives one link per contact
and never all pairs.  The components of those links are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.operators.components import connected_components
from pagewise.plans.snapshot import typed_contacts


def match_keys(contacts: DataFrame) -> DataFrame:
    """(id, key) edges: normalised email and digits-only phone, empty values dropped."""
    email = F.lower(J.strip_json_space("email"))
    phone = F.regexp_replace("phone", r"[^0-9]", "")
    keys = contacts.select("id", F.concat(F.lit("e:"), email).alias("key"), email.alias("_v")).unionByName(
        contacts.select("id", F.concat(F.lit("p:"), phone).alias("key"), phone.alias("_v")))
    return keys.where(F.col("_v").isNotNull() & (F.col("_v") != "")).select("id", "key").distinct()


def components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest member id of each node's connected component, via its keys."""
    # a key links all its contacts to the smallest of them: a star, never all pairs
    anchors = edges.groupBy("key").agg(F.min("id").alias("anchor"))
    links = edges.join(anchors, "key").select("id", "anchor")
    found = connected_components(links).withColumnRenamed("node", "id")
    return ids.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("label"))


def cluster(contacts: DataFrame) -> DataFrame:
    labels = components(contacts.select("id").distinct(), match_keys(contacts))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")


def contact_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Current contacts grouped transitively by shared email or phone."""
    return cluster(typed_contacts(spark, root))
