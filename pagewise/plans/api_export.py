"""Exports from the API to files in one call: check credentials, fetch, land, check, write and count.

``export_entity`` sends the requests itself.  The jobs at the end do the same
over recorded replies (table ``api_replies``: run, kind ``probe`` or ``page``,
offset, attempt, status, body), to replay or rehearse an export without the API.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.operators import pages, runs
from pagewise.plans import export, fetch, health, snapshot, stored_snapshot
from pagewise.sinks import tables
from pagewise.sources import http
from pagewise.sources.landing import read_table
from pagewise.sources.paged_rest import PAGE_SCHEMA

PROBE_PATH = "/api/me/infos"
MAX_TRIES = 5
RETRIED = "(status IS NULL OR status = 429 OR status BETWEEN 500 AND 599)"


def credential_verdicts(answers: DataFrame) -> DataFrame:
    """Whether each run's probe (run_id, status, body) shows credentials that work."""
    ok = F.coalesce(F.col("status").between(200, 399) & J.is_json("body"), F.lit(False))
    return answers.select("run_id", "status", ok.alias("ok"), F.substring("body", 1, 500).alias("answer"))


def check_credentials(pending: DataFrame, connection: http.Connection) -> DataFrame:
    """Send one light request for each run, before any page is requested."""
    url = F.concat(F.regexp_replace("base_url", "/+$", ""), F.lit(PROBE_PATH))
    none = F.lit(None).cast("string")
    requests = pending.select(F.col("run_id").alias("request_id"), F.lit("GET").alias("verb"), url.alias("path"),
                              none.alias("params"), none.alias("json"),
                              F.create_map().cast("map<string,string>").alias("headers"))
    sender = http.send_partition(http.Connection(**{**connection.__dict__, "base_url": ""}))
    return credential_verdicts(requests.mapInPandas(sender, http.SEND_SCHEMA).withColumnRenamed("request_id", "run_id"))


def _land(pending: DataFrame, specs: DataFrame, checks: DataFrame, land_pages: Callable[[str], None]) -> tuple[str, DataFrame]:
    """Land the pages of runs that may be fetched: their folder, and the valid runs whose credentials don't work."""
    spark = pending.sparkSession
    checks = tables.materialize(checks, "credential-checks")
    denied = (runs.validate_runs(pending, specs).where("valid")
              .join(checks.where("ok"), "run_id", "left_anti"))
    folder = tables.scratch_path(spark, "api-export")
    pending.join(denied.select("run_id"), "run_id", "left_anti").write.parquet(f"{folder}/export_runs.parquet")
    specs.write.parquet(f"{folder}/entity_specs.parquet")
    land_pages(folder)
    return folder, denied


def _export(folder: str, denied: DataFrame, out_root: str) -> DataFrame:
    """Write the files of landed runs and summarise all runs."""
    done = export.export_files(denied.sparkSession, folder, out_root)
    refused = export.with_output(denied).select(
        "run_id", "entity", "format", "output", F.lit("rejected").alias("outcome"),
        F.lit("bad_credentials").alias("reason"), F.lit(None).cast("bigint").alias("n_records"))
    return done.select(*refused.columns).unionByName(refused)


def export_entity(spark: SparkSession, root: str, connection: http.Connection, out_root: str) -> DataFrame:
    """Fetch every run of ``export_runs`` from the API and write its files under ``out_root``.

    Returns each run's outcome, with the record count of its written files.
    Runs with wrong options or credentials request no page and write nothing.
    """
    pending = read_table(spark, root, "export_runs")
    return _export(*_land(pending, read_table(spark, root, "entity_specs"), check_credentials(pending, connection),
                          lambda folder: fetch.fetch_until_end(spark, folder, connection, f"{folder}/api_pages.parquet")), out_root)


# ---- recorded replies ----------------------------------------------------------

def last_answers(replies: DataFrame, kind: str) -> DataFrame:
    """The answer that counts per run and offset: the first one not to be retried, or that of the last try."""
    order = F.struct("attempt", -F.col("reply_id"))
    answer = F.struct("status", "body")
    return (replies.where((F.col("kind") == kind) & (F.col("attempt") <= MAX_TRIES))
            .groupBy("run_id", "skip")
            .agg(F.min("attempt").alias("first_try"),
                 F.min_by(answer, F.when(~F.expr(RETRIED), order)).alias("_final"),
                 F.max_by(answer, order).alias("_last"))
            .withColumn("_a", F.coalesce("_final", "_last"))
            .select("run_id", "skip", "first_try", "_a.status", "_a.body"))


def check_api_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Whether the credentials of each pending export work, by its recorded probe."""
    probes = last_answers(read_table(spark, root, "api_replies"), "probe").where("skip = 0")
    return credential_verdicts(read_table(spark, root, "pending_runs").select("run_id").join(probes, "run_id", "left"))


def page_tries(replies: DataFrame) -> DataFrame:
    """The answer to every request for a page (run_id, skip, attempt, status, body), up to the one that is not to be retried.

    A request made more often than recorded gets the answer before it again;
    one made before the first recorded attempt gets an empty list.
    """
    page, retried = Window.partitionBy("run_id", "skip"), F.expr(RETRIED)
    late = F.col("began") > 1
    last = F.when(retried & ~late, F.lead("attempt", 1, MAX_TRIES + 1).over(page.orderBy("attempt")) - 1).otherwise(F.col("attempt"))
    return (replies.where((F.col("kind") == "page") & F.col("attempt").between(1, MAX_TRIES))
            .select("run_id", "skip", "attempt", "status", "body", F.min("attempt").over(page).alias("began"),
                    F.min(F.when(~retried, F.col("attempt"))).over(page).alias("ended"))
            .withColumn("last", last)
            .where(F.when(late, F.col("attempt") == F.col("began")).otherwise(F.col("attempt") <= F.coalesce("ended", F.lit(MAX_TRIES))))
            .select("run_id", "skip", F.explode(F.when(late, F.array(F.lit(1))).otherwise(F.sequence("attempt", "last"))).alias("attempt"),
                    F.when(late, 200).otherwise(F.col("status")).alias("status"), F.when(late, "[]").otherwise(F.col("body")).alias("body")))


def recorded_pages(pending: DataFrame, replies: DataFrame) -> DataFrame:
    """Landing rows of every request that fetching ``pending`` valid runs would make; a page without a reply is an empty list.

    Runs start at ``next_skip`` where they have that column.
    """
    start = F.col("next_skip") if "next_skip" in pending.columns else F.lit(0).cast("bigint")
    wanted = pending.where("take > 0").select("run_id", "entity", "take", "max_records", start.alias("start"))
    known = tables.materialize(page_tries(replies).join(wanted, "run_id").where("skip >= start AND skip % take = 0"), "recorded-pages")
    after = (known.select("run_id", "entity", "take", "max_records", (F.col("skip") + F.col("take")).alias("skip"))
             .unionByName(wanted.withColumnRenamed("start", "skip"))
             .join(known.select("run_id", "skip"), ["run_id", "skip"], "left_anti").distinct())
    asked = known.drop("start").unionByName(after.withColumn("attempt", F.lit(1)).withColumn("status", F.lit(200)).withColumn("body", F.lit("[]")))
    room = F.coalesce(F.col("max_records") - F.col("skip"), F.col("take"))
    return asked.where(room > 0).select(
        F.shiftrightunsigned(F.xxhash64("run_id", "skip", "attempt"), 1).alias("page_id"), "run_id", "entity",
        (F.col("skip") / F.col("take")).cast("bigint").alias("page_no"), "skip",
        F.least("take", room).cast("int").alias("requested"), "attempt", "status",
        F.lit(None).cast("string").alias("url"), "body", F.current_timestamp().alias("fetched_at"))


def _land_recorded(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Land what fetching the pending runs would bring, by the recorded replies."""
    specs, replies = read_table(spark, root, "entity_specs"), read_table(spark, root, "api_replies")

    def land(folder: str) -> None:
        allowed = runs.validate_runs(spark.read.parquet(f"{folder}/export_runs.parquet"), specs).where("valid")
        recorded_pages(allowed, replies).to(_schema(spark)).write.parquet(f"{folder}/api_pages.parquet")

    return _land(read_table(spark, root, "pending_runs"), specs, check_api_credentials(spark, root), land)


def export_from_api(spark: SparkSession, root: str) -> DataFrame:
    """Export every pending run from recorded replies into a fresh folder; outcome and written records per run."""
    return _export(*_land_recorded(spark, root), tables.scratch_path(spark, "api-exports"))


def sync_snapshot_from_api(spark: SparkSession, root: str) -> DataFrame:
    """Merge the records of the pending runs into a stored snapshot of the landed runs; what became of each record."""
    store = tables.scratch_path(spark, "stored-snapshot")
    stored_snapshot.create(snapshot.Snapshot.at(spark, root).versions, store)
    fetched = export.Export.at(spark, _land_recorded(spark, root)[0]).exported.where("writable")
    return stored_snapshot.merge_runs(snapshot.versions(fetched)[0], store)


def resumed_pages(stopped: DataFrame, replies: DataFrame, landed: DataFrame) -> DataFrame:
    """Landing rows of every request that continues ``stopped`` runs (run_id, entity, take, max_records, next_page_no, next_skip).

    A run ends at its first page that is short or failed for good.  Attempts go
    on from those ``landed`` before, so a new answer replaces an old one.
    """
    asked = tables.materialize(recorded_pages(stopped, replies.withColumn("kind", F.lit("page"))), "resumed-answers")
    # counted from where a run goes on, its end is where that of a new run would be
    counted = (pages.final_attempts(asked).join(stopped.select("run_id", "next_page_no"), "run_id")
               .withColumn("page_no", F.col("page_no") - F.col("next_page_no")))
    facts = tables.materialize(pages.light(pages.parsed_landings(counted)), "resumed-facts")
    last = (pages.run_cuts(facts).join(stopped.select("run_id", "next_page_no"), "run_id")
            .select("run_id", (F.col("next_page_no") + F.col("cut_page_no")).alias("last_page_no")))
    tried = landed.groupBy("run_id", "page_no").agg(F.max("attempt").alias("tried"))
    rows = asked.join(last, "run_id").where("page_no <= last_page_no").join(tried, ["run_id", "page_no"], "left")
    rows = rows.withColumn("attempt", (F.col("attempt") + F.coalesce("tried", F.lit(0))).cast("int"))
    return rows.withColumn("page_id", F.shiftrightunsigned(F.xxhash64("run_id", "skip", "attempt"), 1)).select(*asked.columns)


def resume_from_replies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Continue every unfinished run by its recorded replies and add the answers to the pages at ``out`` (else a fresh folder)."""
    ex = export.Export.at(spark, root)
    stopped = tables.materialize(
        health.resume_interrupted_runs(spark, root).select("run_id", "next_page_no", "next_skip")
        .join(ex.good_runs.select("run_id", "entity", "take", "max_records"), "run_id"), "stopped-runs")
    rows = tables.materialize(resumed_pages(stopped, read_table(spark, root, "resume_replies"), ex.landing.pages), "resumed-pages")
    if out:
        rows.to(_schema(spark)).write.mode("append").parquet(out)
    return rows.select("run_id", "page_no", "attempt", "skip", "requested", "status", "body")


def _schema(spark: SparkSession):
    return spark.createDataFrame([], PAGE_SCHEMA).schema
