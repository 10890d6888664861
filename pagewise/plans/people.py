"""Records by person: everything held on a contact, and contacts that are one person merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise import session
from pagewise.operators import typed as T
from pagewise.plans.clusters import contact_duplicate_clusters
from pagewise.plans.snapshot import Snapshot

# the top-level keys through which a record belongs to whom another record belongs
THROUGH = {"jobId": "jobs", "contractId": "contracts"}


def _nearest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("entity", "id", "contact_id").agg(F.min("distance").alias("distance"))


def _through(steps: DataFrame, owners: DataFrame, length: int) -> DataFrame:
    """Owners of what the steps, all of one length, lead to."""
    owned = owners.select(F.col("entity").alias("to_entity"), F.col("id").alias("to_id"), "contact_id", "distance")
    return steps.join(owned, ["to_entity", "to_id"]).select("entity", "id", "contact_id", (F.col("distance") + length).alias("distance"))


def belongings(records: DataFrame) -> DataFrame:
    """(contact_id, entity, id, distance): the contacts that each of ``records`` (entity, id, record) belongs to.

    A contact's own record has distance 0 and one that names it distance 1; each
    job or contract in between adds 1.  Chains are followed in steps whose length
    doubles, so the rounds grow with the logarithm of the longest.  A round that
    finds nothing new is the last, also where references run in circles.
    """
    session.checkpoint_dir(records.sparkSession)
    value = T.variant("record")
    named = F.array(*[F.struct(F.lit(entity).alias("to_entity"), T.integer(value, f"$.{key}").alias("to_id")) for key, entity in THROUGH.items()])
    facts = records.select("entity", "id", T.integer(value, "$.contactId").alias("contact_id"), named.alias("named")).checkpoint()
    direct = _nearest(
        facts.where("contact_id IS NOT NULL").select("entity", "id", "contact_id", F.lit(1).alias("distance"))
        .unionByName(facts.where("entity = 'contacts'").select("entity", "id", F.col("id").alias("contact_id"), F.lit(0).alias("distance"))))
    links = facts.select("entity", "id", F.inline("named")).where("to_id IS NOT NULL")
    # only jobs and contracts pass on whom they belong to
    passing = F.col("entity").isin(*THROUGH.values())
    owners, steps, length = direct.where(passing).checkpoint(), links.where(passing).distinct().checkpoint(), 1
    while True:
        more = _nearest(owners.unionByName(_through(steps, owners, length))).checkpoint()
        if more.count() == owners.count():
            break
        onward = steps.select(F.col("entity").alias("to_entity"), F.col("id").alias("to_id"), F.col("to_entity").alias("next"), F.col("to_id").alias("next_id"))
        steps = (steps.join(onward, ["to_entity", "to_id"])
                 .select("entity", "id", F.col("next").alias("to_entity"), F.col("next_id").alias("to_id")).distinct().checkpoint())
        owners, length = more, 2 * length
    return _nearest(direct.unionByName(_through(links, owners, 1))).select("contact_id", "entity", "id", "distance")


def subject_access_export(spark: SparkSession, root: str) -> DataFrame:
    """Every current record held on each person, directly or through jobs and contracts."""
    current = Snapshot.at(spark, root).current.select("entity", "id", "record")
    return belongings(current).join(current, ["entity", "id"]).select("contact_id", "entity", "id", "distance", "record")


def merge_contacts(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """``records`` (entity, id, last_update, record) with the contacts of each cluster (id, cluster_id) merged into one.

    The merged contact has every top-level key of its records, with the first
    value that isn't null, latest record first.  References to merged contacts
    point at the one that stays.  Merging the result again changes nothing.
    """
    members = F.try_variant_get(T.variant("record"), "$", "map<string,variant>")
    contacts = records.where("entity = 'contacts'").join(clusters.select("id", "cluster_id"), "id")
    fields = contacts.select("cluster_id", "id", "last_update", F.explode(members).alias("key", "value"))
    text = F.to_json("value")
    # the smallest of these is the value to keep: partial sums per key, however many contacts are one
    rank = F.struct((text == "null").alias("empty"), F.col("last_update").isNull().alias("undated"),
                    (-F.unix_micros("last_update")).alias("age"), F.col("id").alias("id"), text.alias("text"))
    merged = (fields.groupBy("cluster_id", "key").agg(F.min(rank).alias("first")).groupBy("cluster_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("key", F.parse_json("first.text").alias("value")))).alias("members")))
    ids = contacts.groupBy("cluster_id").agg(F.array_sort(F.collect_list("id")).alias("merged_ids"))
    people = merged.join(ids, "cluster_id").select(F.lit("contacts").alias("entity"), F.col("cluster_id").alias("id"), "merged_ids", "members")
    others = records.where("entity != 'contacts'").select("entity", "id", F.lit(None).cast("array<bigint>").alias("merged_ids"), members.alias("members"))
    # only contacts that go need a new target
    moved = clusters.where("id != cluster_id").select(F.col("id").alias("contact_id"), "cluster_id")
    rows = (people.unionByName(others).withColumn("contact_id", T.integer(F.try_element_at("members", F.lit("contactId")), "$"))
            .join(moved, "contact_id", "left").withColumn("contact_id", F.coalesce("cluster_id", "contact_id")))

    def number(column: str):
        return F.parse_json(F.col(column).cast("string"))

    renamed = F.transform_values("members", lambda key, value: F.when(key == "id", number("id"))
                                 .when((key == "contactId") & F.col("cluster_id").isNotNull(), number("contact_id")).otherwise(value))
    return rows.select("entity", "id", "merged_ids", "contact_id", F.to_json(renamed).alias("record"))


def merge_duplicate_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Current records with likely duplicates among the contacts merged and all references following them."""
    return merge_contacts(Snapshot.at(spark, root).current, contact_duplicate_clusters(spark, root))
