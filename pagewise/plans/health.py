"""Fetch health, warnings and audits over landed pages and export runs.

These jobs answer operational questions: which runs need a retry or a resume,
which pages were fetched in vain, which servers cap or overfill pages, how the
API behaved per day or hour.  They read light page metadata; record arrays are
only touched by the record-level warnings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.functions.timestamps import utc_date
from pagewise.functions import urls
from pagewise.operators import columns, records, runs
from pagewise.plans.export import Export
from pagewise.sources.landing import Landing


def _landings(landing: Landing) -> DataFrame:
    """Distinct landings (copies of one page_id count once), light columns only."""
    return (landing.pages
            .select("page_id", "run_id", "entity", "page_no", "attempt", "status", "fetched_at",
                    J.utf8_bytes("body").cast("bigint").alias("body_bytes"))
            .dropDuplicates(["page_id"]))


def _is_error():
    s = F.col("status")
    return s.isNull() | s.between(400, 599)


def resolve_entity_specs(spark: SparkSession, root: str) -> DataFrame:
    """The entity catalog resolved into read specs, with unusable specs flagged."""
    return runs.resolve_specs(Landing.at(spark, root).specs)


def page_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Page numbers missing below each run's highest landed page.

    Gap boundaries come from anti-joins on the page key; only the boundaries
    (two per gap) are ranked per run, never the pages themselves.
    """
    pn = Landing.at(spark, root).pages.select("run_id", "page_no").distinct()
    nxt = pn.select("run_id", (F.col("page_no") - 1).alias("page_no"))
    prv = pn.select("run_id", (F.col("page_no") + 1).alias("page_no"))
    top = pn.groupBy("run_id").agg(F.max("page_no").alias("top"), F.min("page_no").alias("low"))
    # a gap starts after a landed page whose successor is missing (and below the top)
    starts = (pn.join(nxt, ["run_id", "page_no"], "left_anti")
              .join(top, "run_id").where(F.col("page_no") < F.col("top"))
              .select("run_id", (F.col("page_no") + 1).alias("g")))
    starts = starts.unionByName(top.where(F.col("low") > 0).select("run_id", F.lit(0).cast("bigint").alias("g")))
    # a gap ends before a landed page whose predecessor is missing
    ends = (pn.where(F.col("page_no") > 0).join(prv, ["run_id", "page_no"], "left_anti")
            .select("run_id", (F.col("page_no") - 1).alias("g")))
    order = Window.partitionBy("run_id").orderBy("g")
    starts = starts.withColumn("k", F.row_number().over(order))
    ends = ends.withColumn("k", F.row_number().over(order)).withColumnRenamed("g", "e")
    gaps = starts.join(ends, ["run_id", "k"])
    return gaps.select("run_id", F.explode(F.sequence("g", "e")).alias("page_no"))


def run_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run: landings, pages, failures, rate limiting, fetch span, body bytes of final attempts."""
    lands = _landings(Landing.at(spark, root))
    final_order = F.struct("attempt", "fetched_at", "page_id")
    per_page = lands.groupBy("run_id", "page_no").agg(
        F.count(F.lit(1)).alias("landings"),
        F.sum(_is_error().cast("int")).alias("failed"),
        F.count_if(F.col("status") == 429).alias("limited"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.max_by("body_bytes", final_order).alias("final_bytes"))
    return per_page.groupBy("run_id").agg(
        F.sum("landings").cast("bigint").alias("landings"),
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.sum("failed").cast("bigint").alias("failed_landings"),
        F.sum("limited").cast("bigint").alias("rate_limited"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
        F.coalesce(F.sum("final_bytes"), F.lit(0)).cast("bigint").alias("body_bytes"))


def run_fetch_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Landings and rate-limited landings per run and UTC minute, late arrivals in the minute of their fetch."""
    # a landing written twice is equal in these columns too
    lands = Landing.at(spark, root).pages.select("page_id", "run_id", "fetched_at", "status").distinct()
    minute = F.timestamp_seconds(F.floor(F.unix_micros("fetched_at") / 60_000_000) * 60)
    return lands.groupBy("run_id", minute.alias("minute")).agg(
        F.count(F.lit(1)).cast("bigint").alias("landings"),
        F.count_if(F.col("status") == 429).cast("bigint").alias("rate_limited"))


def daily_fetch_stats(spark: SparkSession, root: str) -> DataFrame:
    """API health per UTC day and entity."""
    lands = _landings(Landing.at(spark, root))
    s = F.col("status")
    return (lands.groupBy(utc_date(F.col("fetched_at")).alias("day"), "entity").agg(
        F.count(F.lit(1)).cast("bigint").alias("landings"),
        F.count(F.when(s.between(400, 499), 1)).cast("bigint").alias("client_errors"),
        F.count(F.when(s.between(500, 599), 1)).cast("bigint").alias("server_errors"),
        F.count(F.when(s.isNull(), 1)).cast("bigint").alias("no_response"),
        F.count(F.when(s == 429, 1)).cast("bigint").alias("rate_limited"),
        F.coalesce(F.sum("body_bytes"), F.lit(0)).cast("bigint").alias("body_bytes")))


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Retried page requests: first and final status, recovery and wait."""
    ex = Export.at(spark, root)
    lands = _landings(ex.landing)
    first = (lands.groupBy("run_id", "page_no")
             .agg(F.min_by(F.struct("status", "fetched_at"), F.struct("attempt", "fetched_at", "page_id")).alias("f")))
    final = ex.meta.where(F.col("attempts") > 1).select(
        "run_id", "page_no", "attempts", F.col("status").alias("final_status"),
        (F.col("status").between(200, 399) & F.col("parsed")).alias("recovered"),
        F.col("fetched_at").alias("final_at"))
    wait = (F.unix_micros("final_at") - F.unix_micros(F.col("f.fetched_at"))) / F.lit(1_000_000.0)
    return final.join(first, ["run_id", "page_no"]).select(
        "run_id", "page_no", "attempts", F.col("f.status").alias("first_status"), "final_status",
        "recovered", wait.cast("double").alias("wait_seconds"))


def overfetch_requests(spark: SparkSession, root: str) -> DataFrame:
    """Page requests a parallel fetch made beyond those a sequential pager needs."""
    ex = Export.at(spark, root)
    valid = ex.verdicts.where("valid").select("run_id")
    m = ex.meta.join(valid, "run_id").join(ex.cuts.select("run_id", "cut_page_no"), "run_id", "left")
    cut = F.coalesce(F.col("cut_page_no"), F.lit(-1))
    return m.groupBy("run_id").agg(
        F.count(F.when(F.col("page_no") <= cut, 1)).cast("bigint").alias("needed"),
        F.count(F.lit(1)).cast("bigint").alias("landed"),
        F.count(F.when(F.col("page_no") > cut, 1)).cast("bigint").alias("beyond"),
        F.sum("attempts").cast("bigint").alias("landings"))


def oversized_pages(spark: SparkSession, root: str) -> DataFrame:
    """Kept pages holding more records than requested."""
    kept = Export.at(spark, root).kept
    return (kept.where(F.col("n_records") > F.col("requested"))
            .select("run_id", "page_no", "requested", "n_records",
                    (F.col("n_records") - F.col("requested")).cast("bigint").alias("extra")))


def unrecognised_body_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Successful JSON responses in no known envelope, which end a run silently."""
    kept = Export.at(spark, root).kept
    return (kept.where(F.col("status").between(200, 399) & F.col("parsed") & (F.col("shape") == 0))
            .select("run_id", "page_no", F.col("body_type").alias("json_type"),
                    F.substring("body_head", 1, 200).alias("body_start")))


def capped_page_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Runs cut at a short page although later landed pages still held records."""
    ex = Export.at(spark, root)
    good = ex.good_runs.select("run_id")
    ends = (ex.kept.where(F.col("is_stop") & F.col("status").between(200, 399))
            .join(good, "run_id").select("run_id", F.col("page_no").alias("cut_page_no")))
    later = (ex.meta.where(F.col("status").between(200, 399) & (F.col("n_records") >= 1))
             .select("run_id", "page_no", "n_records")
             .join(ends, "run_id").where(F.col("page_no") > F.col("cut_page_no")))
    return later.groupBy("run_id", "cut_page_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("later_pages"),
        F.sum("n_records").cast("bigint").alias("later_records"))


def non_object_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that are not JSON objects, which the sinks refuse."""
    ex = Export.at(spark, root)
    odd_pages = ex.numbered.where(F.col("first_non_object").isNotNull())
    recs = records.explode_records(ex.final, odd_pages).where(~F.col("is_object"))
    in_export = F.col("max_records").isNull() | (F.col("record_no") < F.col("max_records"))
    return recs.select("run_id", "record_no", F.col("json_kind").alias("json_type"),
                       F.col("record").alias("value"), in_export.alias("in_export"))


def duplicate_key_records(spark: SparkSession, root: str) -> DataFrame:
    """Object records repeating a top-level key, with the value every export keeps."""
    recs = Export.at(spark, root).records.where("is_object")
    keys = J.object_keys("record")
    dup = recs.where(F.size(keys) != F.size(F.array_distinct(keys))).select("run_id", "record_no", "record")
    text = F.map_entries(F.from_json("record", "map<string,string>"))
    typed = F.map_entries(F.from_json("record", "map<string,variant>"))
    z = dup.select("run_id", "record_no",
                   F.posexplode(F.arrays_zip(text.alias("t"), typed.alias("v"))).alias("pos", "e"))
    kind = F.call_function("schema_of_variant", F.col("e.v.value"))
    value = F.when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.col("e.t.value")).otherwise(
        F.to_json(F.col("e.v.value")))
    z = z.select("run_id", "record_no", F.col("e.t.key").alias("key"), "pos", value.alias("value"))
    return (z.groupBy("run_id", "record_no", "key")
            .agg(F.count(F.lit(1)).cast("int").alias("occurrences"), F.max_by("value", "pos").alias("last_value"))
            .where(F.col("occurrences") > 1))


def _scan(spark: SparkSession, root: str, paging: str) -> DataFrame:
    exported = Export.at(spark, root).exported
    return exported.where(F.col("pagination") == paging).select("run_id", "entity", "record_no", "record")


def scan_query_paged(spark: SparkSession, root: str) -> DataFrame:
    """Exported records of query-string paged entities, in server order per run."""
    return _scan(spark, root, "query")


def scan_body_paged(spark: SparkSession, root: str) -> DataFrame:
    """Exported records of JSON-body paged entities, in server order per run."""
    return _scan(spark, root, "body")


def entity_export_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: requested runs, exported runs and exported records."""
    s = Export.at(spark, root).summary
    exported = F.col("outcome") == "exported"
    return s.groupBy("entity").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count(F.when(exported, 1)).cast("bigint").alias("exported"),
        F.coalesce(F.sum(F.when(exported, F.col("n_records"))), F.lit(0)).cast("bigint").alias("records"))


def output_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Output paths written by several exported runs, and the run whose file survives."""
    s = Export.at(spark, root).summary.where(F.col("outcome") == "exported")
    return (s.groupBy("output")
            .agg(F.count(F.lit(1)).cast("bigint").alias("writers"),
                 F.max_by("run_id", F.struct("started_at", "run_id")).alias("survivor"))
            .where(F.col("writers") > 1))


def resume_interrupted_runs(spark: SparkSession, root: str) -> DataFrame:
    """Unfinished valid runs and the next page request that continues each."""
    ex = Export.at(spark, root)
    totals = ex.run_totals.select("run_id", "n_available")
    g = (ex.good_runs.select("run_id", "take", "max_records")
         .join(ex.cuts.select("run_id", "cut_page_no", "reached_end"), "run_id", "left")
         .join(totals, "run_id", "left"))
    available = F.coalesce(F.col("n_available"), F.lit(0))
    limit = F.col("max_records")
    unfinished = ~F.coalesce(F.col("reached_end"), F.lit(False)) & (limit.isNull() | (available < limit))
    next_page = (F.coalesce(F.col("cut_page_no"), F.lit(-1)) + 1).cast("bigint")
    next_skip = (next_page * F.col("take")).cast("bigint")
    next_take = F.when(limit.isNull(), F.col("take")).otherwise(F.least(F.col("take").cast("bigint"), limit - next_skip))
    so_far = F.when(limit.isNull(), available).otherwise(F.least(available, limit))
    return g.where(unfinished).select(
        "run_id", next_page.alias("next_page_no"), next_skip.alias("next_skip"),
        next_take.cast("int").alias("next_take"), so_far.cast("bigint").alias("records_so_far"))


def entity_header_union(spark: SparkSession, root: str) -> DataFrame:
    """One CSV header per entity across its runs, keys in first-seen order.

    Built from the per-run headers: inside a run, header order is first-seen
    order, so a key's first occurrence for the entity is its smallest
    (run start, run id, column) over the runs holding it.
    """
    ex = Export.at(spark, root)
    per_run = ex.header.join(ex.good_runs.select("run_id", "entity", "started_at"), "run_id")
    per_key = per_run.groupBy("entity", "key").agg(
        F.min(F.struct("started_at", "run_id", "col")).alias("_first"),
        F.count(F.lit(1)).cast("bigint").alias("runs"))
    order = Window.partitionBy("entity").orderBy("_first")
    return per_key.select("entity", "key", (F.row_number().over(order) - 1).cast("int").alias("col"), "runs")


def render_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """The exact HTTP request behind each landed page of a valid run, checked against its URL."""
    ex = Export.at(spark, root)
    valid = ex.verdicts.where("valid").select("run_id", "base_url", "params", "pagination", "default_body")
    specs = runs.catalog(ex.landing.specs.select("entity", "path"))
    df = ex.meta.select("run_id", "page_no", "entity", "skip", "requested", "url").join(valid, "run_id").join(specs, "entity")
    base = F.regexp_replace("base_url", "/+$", "")
    query = urls.paging_query("skip", "requested", J.strip_json_space("params"))
    is_get = F.col("pagination") == "query"
    url = F.when(is_get, F.concat(base, F.col("path"), F.lit("?"), query)).otherwise(F.concat(base, F.col("path")))
    body = F.when(~is_get, urls.paging_body("default_body", "skip", "requested", J.strip_json_space("params")))
    return df.select("run_id", "page_no", F.when(is_get, "GET").otherwise("POST").alias("method"),
                     url.alias("url"), body.alias("body"), (url == F.col("url")).alias("url_matches"))
