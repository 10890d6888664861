"""Current-version snapshot of exported records, typed tables and reports on them.

The snapshot keeps one version per (entity, id): the greatest ``lastUpdate``
(null oldest), then the latest run start, the greater run id and the greater
record number.  It is a partial aggregate keyed by (entity, id), so a hot id or
a huge entity splits across tasks before the final merge.  Merging a new batch
into an existing snapshot is the same reduction over their union, which makes
re-running a batch a no-op.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.functions.timestamps import parse_utc_timestamp, utc_date_text
from pagewise.operators import columns, typed as T
from pagewise.plans.export import Export
from pagewise.sinks import tables

SNAPSHOT_COLUMNS = ["entity", "id", "record", "last_update", "run_id", "record_no", "n_versions"]
CONTACT_REFERRERS = ("jobs", "activities", "contracts", "invoices")


def versions(exported: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split exported records, which know their run's ``started_at``, into snapshot versions and a quarantine.

    Versions are object records with a top-level integer ``id``; the
    quarantine holds the other records with the reason.
    """
    df = exported.withColumn("id", J.integer_field("record", "id"))
    good = df.where(F.col("is_object") & F.col("id").isNotNull()).select(
        "entity", "id", "record", "run_id", "record_no", "started_at",
        parse_utc_timestamp(J.string_field("record", "lastUpdate")).alias("last_update"),
        F.lit(1).cast("bigint").alias("n_versions"))
    bad = df.where(~(F.col("is_object") & F.col("id").isNotNull())).select(
        "entity", "run_id", "record_no", "record",
        F.when(~F.col("is_object"), "not_object").otherwise("no_integer_id").alias("reason"))
    return good, bad


def merge(versions_df: DataFrame, snapshot: DataFrame | None = None, keys: tuple[str, ...] = ("entity", "id")) -> DataFrame:
    """Reduce versions (and an existing snapshot) to the current version per (entity, id), or per other keys."""
    df = versions_df
    if snapshot is not None:
        df = df.unionByName(snapshot.select(*df.columns))
    order = F.struct("last_update", "started_at", "run_id", "record_no")
    cur = df.groupBy(*keys).agg(
        F.max_by(F.struct("record", "last_update", "run_id", "record_no", "started_at"), order).alias("c"),
        F.sum("n_versions").cast("bigint").alias("n_versions"))
    return cur.select("entity", "id", "c.record", "c.last_update", "c.run_id", "c.record_no", "n_versions",
                      "c.started_at")


class Snapshot:
    def __init__(self, export: Export):
        self.export = export

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Snapshot":
        return cls(Export.at(spark, root))

    @cached_property
    def versions(self) -> DataFrame:
        return versions(self.export.exported)[0]

    @cached_property
    def current(self) -> DataFrame:
        """Current versions, landed once per session and input state (partitioned by entity)."""
        landing = self.export.landing
        inputs = [landing.path(t) for t in ("api_pages", "export_runs", "entity_specs")]
        return tables.landed(lambda: merge(self.versions), "snapshot", landing.spark, inputs, ["entity"])

    def of(self, entity: str) -> DataFrame:
        return self.current.where(F.col("entity") == entity).withColumn("_v", T.variant("record"))


def upsert_entity_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One current version per entity and record id."""
    return Snapshot.at(spark, root).current.select(*SNAPSHOT_COLUMNS)


def snapshot_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Exported records that cannot enter the snapshot: not an object, or no integer id."""
    return versions(Export.at(spark, root).exported)[1].select("entity", "run_id", "record_no", "reason", "record")


def save_snapshot(batch_versions: DataFrame, snapshot_path: str | None, out_path: str) -> DataFrame:
    """Merge a batch of whole runs into the snapshot stored at ``snapshot_path`` and write it to ``out_path``.

    A stored snapshot keeps each run's own current versions.  Those of the
    batch replace what is stored of the same runs: merging a batch again
    changes nothing, and a run that went on since brings its new records.
    """
    spark = batch_versions.sparkSession
    by_run = merge(batch_versions, keys=("entity", "id", "run_id"))
    if snapshot_path:
        stored = spark.read.parquet(f"{snapshot_path}/runs")
        by_run = by_run.unionByName(stored.join(batch_versions.select("run_id").distinct(), "run_id", "left_anti"))
    by_run.write.mode("error").parquet(f"{out_path}/runs")
    merged = merge(spark.read.schema(by_run.schema).parquet(f"{out_path}/runs"))
    merged.write.mode("error").partitionBy("entity").parquet(f"{out_path}/records")
    return spark.read.schema(merged.schema).parquet(f"{out_path}/records")


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each exported record, with the time it was valid.

    A record that equals the one before it as a JSON value continues its
    version; content that returns later is a new one.
    """
    each = Window.partitionBy("entity", "id")
    in_time = each.orderBy("last_update", "started_at", "run_id", "record_no")
    rows = (Snapshot.at(spark, root).versions.withColumn("_digest", F.sha2(canonical("record"), 256))
            .select("*", F.lag("_digest").over(in_time).alias("_before"), F.row_number().over(in_time).alias("_row"),
                    F.count(F.lit(1)).over(each).alias("_rows")))
    starts = rows.where(F.col("_before").isNull() | (F.col("_before") != F.col("_digest")))
    by_row = each.orderBy("_row")
    following = F.lead("_row").over(by_row)
    return starts.select(
        "entity", "id", F.row_number().over(by_row).alias("version"), F.col("last_update").alias("valid_from"),
        F.lead("last_update").over(by_row).alias("valid_to"), following.isNull().alias("is_current"),
        "run_id", "record_no",
        (F.coalesce(following, F.col("_rows") + 1) - F.col("_row")).cast("bigint").alias("n_records"), "record")


# ---- typed tables -------------------------------------------------------------

def _typed(snap: Snapshot, entity: str, fields: dict) -> DataFrame:
    df = snap.of(entity)
    v = F.col("_v")
    return df.select(F.col("id"), *[build(v).alias(name) for name, build in fields.items()])


CONTACT_FIELDS = {
    "first_name": lambda v: T.text(v, "$.firstName"),
    "last_name": lambda v: T.text(v, "$.lastName"),
    "company_name": lambda v: T.text(v, "$.companyName"),
    "email": lambda v: T.text(v, "$.email"),
    "phone": lambda v: T.text(v, "$.phone"),
    "tags": lambda v: T.string_array(v, "$.tags"),
    "city": lambda v: T.text(v, "$.address.city"),
    "zip": lambda v: T.text(v, "$.address.zip"),
    "last_update": lambda v: T.timestamp(v, "$.lastUpdate"),
}
JOB_FIELDS = {
    "name": lambda v: T.text(v, "$.name"),
    "contact_id": lambda v: T.integer(v, "$.contactId"),
    "status": lambda v: T.text(v, "$.status"),
    "value": lambda v: T.amount(v, "$.value"),
    "city": lambda v: T.text(v, "$.address.city"),
    "created_at": lambda v: T.timestamp(v, "$.createdAt"),
    "last_update": lambda v: T.timestamp(v, "$.lastUpdate"),
}
ACTIVITY_FIELDS = {
    "type": lambda v: T.text(v, "$.type"),
    "subject": lambda v: T.text(v, "$.subject"),
    "contact_id": lambda v: T.integer(v, "$.contactId"),
    "job_id": lambda v: T.integer(v, "$.jobId"),
    "done": lambda v: T.boolean(v, "$.done"),
    "notes": lambda v: T.text(v, "$.notes"),
    "last_update": lambda v: T.timestamp(v, "$.lastUpdate"),
}
TASK_FIELDS = {
    "title": lambda v: T.text(v, "$.title"),
    "assignee_id": lambda v: T.integer(v, "$.assigneeId"),
    "job_id": lambda v: T.integer(v, "$.jobId"),
    "priority": lambda v: T.text(v, "$.priority"),
    "due_date": lambda v: T.date(v, "$.dueDate"),
    "completed": lambda v: T.boolean(v, "$.completed"),
    "last_update": lambda v: T.timestamp(v, "$.lastUpdate"),
}
CONTRACT_FIELDS = {
    "job_id": lambda v: T.integer(v, "$.jobId"),
    "contact_id": lambda v: T.integer(v, "$.contactId"),
    "status": lambda v: T.text(v, "$.status"),
    "amount": lambda v: T.amount(v, "$.amount"),
    "signed_at": lambda v: T.timestamp(v, "$.signedAt"),
    "last_update": lambda v: T.timestamp(v, "$.lastUpdate"),
}
INVOICE_FIELDS = {
    "number": lambda v: T.text(v, "$.number"),
    "contact_id": lambda v: T.integer(v, "$.contactId"),
    "contract_id": lambda v: T.integer(v, "$.contractId"),
    "amount": lambda v: T.amount(v, "$.amount"),
    "paid": lambda v: T.boolean(v, "$.paid"),
    "issued_at": lambda v: T.date(v, "$.issuedAt"),
    "last_update": lambda v: T.timestamp(v, "$.lastUpdate"),
}
# source paths of each typed column, for the quarantine of unreadable values
FIELD_PATHS = {
    "first_name": "$.firstName", "last_name": "$.lastName", "company_name": "$.companyName",
    "email": "$.email", "phone": "$.phone", "tags": "$.tags", "city": "$.address.city",
    "zip": "$.address.zip", "last_update": "$.lastUpdate",
}


def typed_contacts_with_quarantine(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Typed contacts, and the contacts holding a value that could not be read as its type."""
    df = Snapshot.at(spark, root).of("contacts")
    v = F.col("_v")
    cols = [build(v).alias(name) for name, build in CONTACT_FIELDS.items()]
    wide = df.select("id", "record", *cols, *[T.present(v, FIELD_PATHS[n]).alias("_p_" + n) for n in CONTACT_FIELDS])
    unreadable = F.array_compact(F.array(*[
        F.when(F.col("_p_" + n) & F.col(n).isNull(), F.lit(n)) for n in CONTACT_FIELDS]))
    quarantine = (wide.withColumn("unreadable", unreadable).where(F.size("unreadable") > 0)
                  .select("id", "record", "unreadable"))
    return wide.select("id", *CONTACT_FIELDS), quarantine


def typed_contacts_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current contacts holding a value that could not be read as its column's type."""
    return typed_contacts_with_quarantine(spark, root)[1]


def typed_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Current contacts as a typed table."""
    return typed_contacts_with_quarantine(spark, root)[0]


def typed_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Current jobs as a typed table."""
    return _typed(Snapshot.at(spark, root), "jobs", JOB_FIELDS)


def typed_activities(spark: SparkSession, root: str) -> DataFrame:
    """Current activities as a typed table, long notes included."""
    return _typed(Snapshot.at(spark, root), "activities", ACTIVITY_FIELDS)


def typed_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Current tasks as a typed table."""
    return _typed(Snapshot.at(spark, root), "tasks", TASK_FIELDS)


def typed_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Current contracts as a typed table."""
    return _typed(Snapshot.at(spark, root), "contracts", CONTRACT_FIELDS)


def typed_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Current invoices as a typed table."""
    return _typed(Snapshot.at(spark, root), "invoices", INVOICE_FIELDS)


def typed_estimate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line items of the current estimates, one row per element of ``lines``."""
    df = Snapshot.at(spark, root).of("estimates")
    v = F.col("_v")
    lines = F.call_function("try_variant_get", v, F.lit("$.lines"), F.lit("array<variant>"))
    df = df.select("id", F.posexplode(F.when(T.kind(v, "$.lines").startswith("ARRAY"), lines)).alias("line_no", "line"),
                   T.integer(v, "$.jobId").alias("job_id"), T.text(v, "$.currency").alias("currency"),
                   T.amount(v, "$.total").alias("total"), T.timestamp(v, "$.lastUpdate").alias("last_update"))
    ln = F.col("line")
    return df.select("id", F.col("line_no").cast("int").alias("line_no"),
                     T.text(ln, "$.sku").alias("sku"), T.integer(ln, "$.qty").alias("qty"),
                     T.amount(ln, "$.price").alias("price"), "job_id", "currency", "total", "last_update")


# ---- reports on the snapshot ----------------------------------------------------

def _contact_refs(snap: Snapshot) -> DataFrame:
    cur = snap.current.where(F.col("entity").isin(*CONTACT_REFERRERS))
    return cur.select("entity", "id", T.integer(T.variant("record"), "$.contactId").alias("contact_id")) \
              .where(F.col("contact_id").isNotNull())


def _contact_ids(snap: Snapshot) -> DataFrame:
    return snap.current.where(F.col("entity") == "contacts").select(F.col("id").alias("contact_id"))


def contact_reference_counts(spark: SparkSession, root: str) -> DataFrame:
    """References to each contact from current jobs, activities, contracts and invoices."""
    snap = Snapshot.at(spark, root)
    counts = _contact_refs(snap).groupBy("contact_id", "entity").agg(F.count(F.lit(1)).cast("bigint").alias("refs"))
    known = _contact_ids(snap).withColumn("known", F.lit(True))
    return (counts.join(known, "contact_id", "left")
            .select("contact_id", "entity", "refs", F.coalesce("known", F.lit(False)).alias("known")))


def orphan_contact_references(spark: SparkSession, root: str) -> DataFrame:
    """Current records pointing at a contact that is not among the current contacts."""
    snap = Snapshot.at(spark, root)
    return _contact_refs(snap).join(_contact_ids(snap), "contact_id", "left_anti").select("entity", "id", "contact_id")


def contact_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per contact: activities, activities done, latest update."""
    acts = typed_activities(spark, root).where(F.col("contact_id").isNotNull())
    return acts.groupBy("contact_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_activities"),
        F.count(F.when(F.col("done"), 1)).cast("bigint").alias("n_done"),
        F.max("last_update").alias("last_update"))


def invoice_totals_per_contact(spark: SparkSession, root: str) -> DataFrame:
    """Per contact: invoices, total invoiced and total unpaid."""
    inv = typed_invoices(spark, root).where(F.col("contact_id").isNotNull())
    agg = inv.groupBy("contact_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_invoices"),
        F.sum("amount").alias("_total"),
        F.sum(F.when(~F.coalesce(F.col("paid"), F.lit(False)), F.col("amount"))).alias("_unpaid"))
    return agg.select(
        "contact_id", "n_invoices", F.col("_total").cast("decimal(28,2)").alias("total_amount"),
        F.when(F.col("_total").isNotNull(), F.coalesce("_unpaid", F.lit(0))).cast("decimal(28,2)").alias("unpaid_amount"))


def contract_billing(spark: SparkSession, root: str) -> DataFrame:
    """Per contract: invoiced, paid, and what is still to be invoiced; invoices may name contracts that are not known."""
    contracts = typed_contracts(spark, root).select(F.col("id").alias("contract_id"), "amount", F.lit(True).alias("known"))
    invoices = typed_invoices(spark, root).where("contract_id IS NOT NULL").groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), F.sum(F.when(F.col("paid"), F.col("amount"))).alias("done"))
    invoiced = F.coalesce("total", F.lit(0)).cast("decimal(28,2)")
    return contracts.join(invoices, "contract_id", "full_outer").select(
        "contract_id", F.coalesce("known", F.lit(False)).alias("known"), F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_invoices"), invoiced.alias("invoiced"),
        F.coalesce("done", F.lit(0)).cast("decimal(28,2)").alias("paid"),
        (F.col("amount") - invoiced).cast("decimal(28,2)").alias("to_invoice"))


def job_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current jobs and their value per status, ignoring case and surrounding space."""
    jobs = typed_jobs(spark, root)
    status = F.lower(J.strip_json_space("status"))
    return jobs.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_jobs"),
        F.sum("value").cast("decimal(28,2)").alias("total_value"))


def incremental_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: the lastUpdate filter for the next incremental export."""
    cur = Snapshot.at(spark, root).current
    agg = cur.groupBy("entity").agg(F.max("last_update").alias("max_last_update"),
                                     F.count(F.lit(1)).cast("bigint").alias("records"))
    params = F.when(F.col("max_last_update").isNotNull(),
                    F.concat(F.lit('{"lastUpdate":"'), utc_date_text(F.col("max_last_update")), F.lit('"}')))
    return agg.select("entity", "max_last_update", params.alias("next_params"), "records")


def key_presence_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and top-level key: presence, nulls and JSON types of values."""
    cur = Snapshot.at(spark, root).current
    totals = cur.groupBy("entity").agg(F.count(F.lit(1)).alias("_n"))
    ents = cur.select("entity", F.explode(columns.last_entries_typed("record")).alias("e"))
    k = F.call_function("schema_of_variant", F.col("e.value"))
    ents = ents.select("entity", F.col("e.key").alias("key"), J.variant_kind(k).alias("kind"))
    prof = ents.groupBy("entity", "key").agg(
        F.count(F.lit(1)).cast("bigint").alias("present"),
        F.count(F.when(F.col("kind") == "null", 1)).cast("bigint").alias("nulls"),
        F.sort_array(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))).alias("types"))
    return prof.join(totals, "entity").select(
        "entity", "key", "present", "nulls", "types", (F.col("present") / F.col("_n")).cast("double").alias("share"))


TIMESTAMP_FORMS = [
    ("date", r"^\d{4}-\d{2}-\d{2}$"),
    ("datetime", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
    ("datetime_z", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$"),
    ("datetime_offset", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+00:00$"),
]


def timestamp_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: which spellings of lastUpdate the API returns."""
    ex = Export.at(spark, root)
    v = T.variant("record")
    df = ex.exported_objects.select("entity", T.kind(v, "$.lastUpdate").alias("k"), T.text(v, "$.lastUpdate").alias("s"))
    form = F.when(F.col("k").isNull(), "absent").when(F.col("k") == "VOID", "null")
    for name, pattern in TIMESTAMP_FORMS:
        form = form.when(F.col("s").rlike(pattern), name)
    form = form.otherwise("other")
    return df.groupBy("entity", form.alias("form")).agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def _number_value(text):
    """One spelling per number: no exponent where it fits a decimal, no trailing zeros of a fraction."""
    plain = F.coalesce(F.when(text.rlike("E[0-9]"), text.try_cast("decimal(38,10)").cast("string"))
                       .when(text.rlike("E-1?[0-9]$"), text.try_cast("decimal(38,37)").cast("string")), text)
    short = F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(short == "-0", "0").otherwise(short)


def canonical(record) -> "F.Column":
    """JSON text that equal values share: keys sorted, last value of a repeated key, numbers by value."""
    # control characters never stand in JSON text as they are, so they can mark escapes while it is cut at quotes
    marked = F.replace(F.replace(F.to_json(T.variant(record)), F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))

    def outside_strings(piece):
        parts = F.regexp_extract_all(piece, F.lit("(-?[0-9][0-9.E+-]*|[^0-9-]+)"))
        return F.array_join(F.transform(parts, lambda t: F.when(t.rlike("^-?[0-9]"), _number_value(t)).otherwise(t)), "")

    return F.array_join(F.transform(F.split(marked, '"'), lambda piece, i: F.when(i % 2 == 0, outside_strings(piece))
                                    .otherwise(piece)), '"')


def differ(a, b):
    """True when two JSON texts are different JSON values; canonicalises only texts that differ."""
    return (a != b) & (canonical(a) != canonical(b))


def _id_records(ex: Export) -> DataFrame:
    return (ex.exported_objects.withColumn("id", J.integer_field("record", "id"))
            .where(F.col("id").isNotNull()))


def repeated_records_in_run(spark: SparkSession, root: str) -> DataFrame:
    """Record ids a run exported more than once."""
    recs = _id_records(Export.at(spark, root))
    groups = (recs.groupBy("run_id", "id").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
        F.min("record_no").alias("first_record_no"),
        F.max("record_no").alias("last_record_no"),
        (F.min("record") == F.max("record")).alias("_same_text"))
        .where(F.col("occurrences") > 1))
    # only groups whose texts differ need the order-free comparison
    unsure = groups.where(~F.col("_same_text")).select("run_id", "id")
    canon = (recs.join(unsure, ["run_id", "id"], "left_semi")
             .groupBy("run_id", "id").agg((F.min(canonical("record")) == F.max(canonical("record"))).alias("_same")))
    return (groups.join(canon, ["run_id", "id"], "left")
            .select("run_id", "id", "occurrences", "first_record_no", "last_record_no",
                    (F.col("_same_text") | F.coalesce(F.col("_same"), F.lit(False))).alias("identical")))


def records_changed_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Ids added, removed or changed between consecutive full exports of an entity."""
    ex = Export.at(spark, root)
    full = (ex.good_runs.where(F.col("params").isNull() & F.col("max_records").isNull())
            .join(ex.cuts.where("reached_end").select("run_id"), "run_id")
            .select("run_id", "entity", "started_at"))
    order = Window.partitionBy("entity").orderBy("started_at", "run_id")
    pairs = (full.withColumn("prev_run_id", F.lag("run_id").over(order))
             .where(F.col("prev_run_id").isNotNull()).select("run_id", "prev_run_id", "entity"))
    # digests of the text tell most records apart from changed ones, and move no text
    recs = (_id_records(ex).select("run_id", "id", "record_no", F.unhex(F.sha2("record", 256)).alias("text"))
            .join(full.select("run_id"), "run_id")
            .groupBy("run_id", "id").agg(F.max_by(F.struct("record_no", "text"), "record_no").alias("last")))
    cur = recs.join(pairs, "run_id")
    prev = (recs.withColumnRenamed("run_id", "prev_run_id").withColumnRenamed("last", "prev_last")
            .join(pairs, "prev_run_id"))
    differing = tables.materialize(
        cur.join(prev, ["run_id", "prev_run_id", "entity", "id"], "full_outer").where(~F.col("last.text").eqNullSafe(F.col("prev_last.text")))
        .select("run_id", "prev_run_id", "entity", "id", F.col("last.record_no").alias("record_no"),
                F.col("prev_last.record_no").alias("prev_record_no")), "differing-records")
    # texts that differ can be the same value: only those are brought to the form that equal values share
    unsure = differing.where("record_no IS NOT NULL AND prev_record_no IS NOT NULL")
    sides = unsure.select("run_id", "record_no").union(unsure.select("prev_run_id", "prev_record_no")).distinct()
    values = tables.materialize(ex.exported.join(sides, ["run_id", "record_no"])
                                .select("run_id", "record_no", F.unhex(F.sha2(canonical("record"), 256)).alias("value")), "record-values")
    before = values.toDF("prev_run_id", "prev_record_no", "prev_value")
    changed = (unsure.join(values, ["run_id", "record_no"]).join(before, ["prev_run_id", "prev_record_no"])
               .where("value != prev_value").withColumn("change", F.lit("changed")))
    one_sided = differing.where("record_no IS NULL OR prev_record_no IS NULL").withColumn(
        "change", F.when(F.col("prev_record_no").isNull(), "added").otherwise("removed"))
    columns_out = ["run_id", "prev_run_id", "entity", "id", "change"]
    return one_sided.select(*columns_out).unionByName(changed.select(*columns_out))


TYPED_TABLES = {
    "contacts": typed_contacts, "jobs": typed_jobs, "activities": typed_activities, "tasks": typed_tasks,
    "contracts": typed_contracts, "invoices": typed_invoices, "estimate_lines": typed_estimate_lines,
}


def register_entity_views(spark: SparkSession, root: str) -> list[str]:
    """Register SQL views: each catalog entity's current records under its name, typed tables as ``typed_<name>``.

    The entity names come from the catalog (a few dozen rows), so this is the
    only value brought to the driver; the views themselves are lazy plans.
    """
    snap = Snapshot.at(spark, root)
    names = [r["entity"] for r in snap.export.landing.specs.select("entity").distinct().collect()]
    for name in names:
        (snap.current.where(F.col("entity") == name)
         .select("id", "record", "last_update", "run_id", "record_no", "n_versions")
         .createOrReplaceTempView(name))
    for name, job in TYPED_TABLES.items():
        job(spark, root).createOrReplaceTempView(f"typed_{name}")
    return sorted(names) + sorted(f"typed_{n}" for n in TYPED_TABLES)
