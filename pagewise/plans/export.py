"""Export jobs over landed pages: from page responses to counted, written records.

``Export`` builds the shared plan pieces once per job (lazily, as plain
DataFrames); each public function below is one job returning a DataFrame.

Eligibility used throughout:

* a *valid* run passes ``validate_runs``;
* a *failed* run has a kept page that is an HTTP error, unanswered or not JSON;
* *records* are the elements of kept pages of valid, unfailed runs, numbered
  densely across the run in page order;
* *exported records* are the first ``max_records`` of them (all without limit).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import columns, pages, records, runs
from pagewise.sinks import tables
from pagewise.sources.landing import Landing


def with_output(run_rows: DataFrame) -> DataFrame:
    """Runs with their format and output path, defaults filled in."""
    fmt = F.coalesce(runs.normalized_format(), F.lit("jsonl"))
    return (run_rows.withColumn("format", fmt)
            .withColumn("output", F.coalesce(F.col("output"), F.concat("entity", F.lit("."), "format"))))


class Export:
    def __init__(self, landing: Landing):
        self.landing = landing

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Export":
        return cls(Landing.at(spark, root))

    # ---- pages -------------------------------------------------------------
    @cached_property
    def final(self) -> DataFrame:
        """Final attempts with parsed records, landed once as a table partitioned by entity, in buckets by page.

        Only final attempts are parsed.  Their bodies are dealt out by page
        first, so that the parse runs in every shuffle partition.  They stay in
        these parts: what is joined by page later comes to them.
        """
        def build():
            buckets = int(self.landing.spark.conf.get("spark.sql.shuffle.partitions"))
            parsed = pages.parsed_landings(pages.final_attempts(self.landing.pages).repartition(buckets, *pages.PAGE_KEY))
            first_odd = F.array_position(F.transform("kinds", lambda k: k != "object"), True) - 1
            return parsed.withColumn(
                "first_non_object", F.when(F.col("kinds").isNotNull() & (first_odd >= 0), first_odd).cast("int"))
        return tables.landed_in_buckets(build, "final-pages", self.landing.spark, [self.landing.path("api_pages")],
                                        pages.PAGE_KEY, ["entity"])

    @cached_property
    def meta(self) -> DataFrame:
        return pages.light(self.final)

    @cached_property
    def cuts(self) -> DataFrame:
        return pages.run_cuts(self.meta)

    @cached_property
    def kept(self) -> DataFrame:
        return pages.kept_meta(self.meta, self.cuts)

    # ---- runs --------------------------------------------------------------
    @cached_property
    def verdicts(self) -> DataFrame:
        return runs.validate_runs(self.landing.runs, self.landing.specs)

    @cached_property
    def failures(self) -> DataFrame:
        return pages.run_failures(self.kept)

    @cached_property
    def good_runs(self) -> DataFrame:
        """Valid runs without a failed kept page."""
        return (self.verdicts.where("valid")
                .join(self.failures, "run_id", "left_anti")
                .select("run_id", "entity", "take", "max_records", "params", "format", "output",
                        "started_at", "pagination"))

    # ---- records -----------------------------------------------------------
    @cached_property
    def numbered(self) -> DataFrame:
        """Kept pages of good runs with the record offset of each page (light rows, landed once)."""
        def build():
            kept = self.kept.select("run_id", "page_no", "entity", "n_records", "first_non_object")
            return records.page_offsets(kept.join(self.good_runs.select("run_id", "max_records"), "run_id"))
        inputs = [self.landing.path(t) for t in ("api_pages", "export_runs", "entity_specs")]
        return tables.landed(build, "page-plan", self.landing.spark, inputs)

    @cached_property
    def page_exports(self) -> DataFrame:
        """Per numbered page: how many of its records fall inside the run's limit."""
        n = F.col("n_records")
        room = F.greatest(F.lit(0), F.least(n, F.col("max_records") - F.col("offset")))
        exported = F.when(F.col("max_records").isNull(), n).otherwise(room)
        odd = F.col("first_non_object")
        odd_exported = odd.isNotNull() & (F.col("max_records").isNull()
                                          | (F.col("offset") + odd < F.col("max_records")))
        return self.numbered.withColumn("n_exported", exported.cast("bigint")).withColumn("odd_exported", odd_exported)

    @cached_property
    def run_totals(self) -> DataFrame:
        """Per good run: records on kept pages, exported records, non-object flag."""
        agg = self.page_exports.groupBy("run_id").agg(
            F.sum("n_records").alias("n_available"),
            F.sum("n_exported").alias("n_exported"),
            F.max(F.col("odd_exported").cast("int")).alias("_odd"))
        return (self.good_runs.select("run_id", "max_records").join(agg, "run_id", "left")
                .select("run_id", "max_records",
                        F.coalesce("n_available", F.lit(0)).cast("bigint").alias("n_available"),
                        F.coalesce("n_exported", F.lit(0)).cast("bigint").alias("n_records"),
                        (F.coalesce("_odd", F.lit(0)) == 1).alias("has_non_object")))

    @cached_property
    def records(self) -> DataFrame:
        """All records of good runs (no limit applied)."""
        return records.explode_records(self.final, self.numbered)

    @cached_property
    def exported_pages(self) -> DataFrame:
        """Pages with exported records and the facts of their run that sinks and snapshots need (light rows, landed once).

        Pages wholly past a limit are left out.  ``writable`` runs hold objects only.
        """
        def build():
            facts = (with_output(self.good_runs).join(self.run_totals.select("run_id", "has_non_object"), "run_id")
                     .select("run_id", "started_at", "pagination", "format", "output",
                             (~F.col("has_non_object")).alias("writable")))
            return (self.numbered.where(F.col("max_records").isNull() | (F.col("offset") < F.col("max_records")))
                    .drop("n_records", "first_non_object").join(facts, "run_id"))
        inputs = [self.landing.path(t) for t in ("api_pages", "export_runs", "entity_specs")]
        return tables.landed(build, "exported-pages", self.landing.spark, inputs)

    def exported_from(self, numbered: DataFrame) -> DataFrame:
        """The exported records of some ``exported_pages``, read from the parsed pages.

        Run facts come with the light page rows, so record text never moves by run.
        """
        return (records.within_limit(records.explode_records(self.final, numbered))
                .drop("page_no", "pos", "max_records", "json_kind"))

    @cached_property
    def exported(self) -> DataFrame:
        """The exported records with the facts of their run, landed once."""
        inputs = [self.landing.path(t) for t in ("api_pages", "export_runs", "entity_specs")]
        return tables.landed(lambda: self.exported_from(self.exported_pages), "exported-records",
                             self.landing.spark, inputs)

    @cached_property
    def exported_objects(self) -> DataFrame:
        return self.exported.where("is_object")

    @cached_property
    def header(self) -> DataFrame:
        """Each run's header (one row per run and key), landed once."""
        inputs = [self.landing.path(t) for t in ("api_pages", "export_runs", "entity_specs")]
        return tables.landed(lambda: columns.discover_keys(self.exported_from(self.exported_pages).where("is_object")),
                             "headers", self.landing.spark, inputs)

    @cached_property
    def summary(self) -> DataFrame:
        v = self.verdicts
        df = (with_output(v)
               .join(self.failures, "run_id", "left")
               .join(self.run_totals.select("run_id", "n_available", F.col("n_records").alias("_n"),
                                            "has_non_object"), "run_id", "left")
               .join(self.cuts.select("run_id", "reached_end"), "run_id", "left"))
        outcome = (F.when(~F.col("valid"), "rejected")
                   .when(F.col("failure").isNotNull() | F.col("has_non_object"), "failed")
                   .otherwise("exported"))
        reason = (F.when(~F.col("valid"), F.col("reason"))
                  .when(F.col("failure").isNotNull(), F.col("failure"))
                  .when(F.col("has_non_object"), F.lit("non_object_record")))
        exported = outcome == "exported"
        limit_reached = F.col("max_records").isNotNull() & (F.col("n_available") >= F.col("max_records"))
        complete = F.coalesce(F.col("reached_end"), F.lit(False)) | limit_reached
        return df.select(
            "run_id", "entity", "format", "output",
            outcome.alias("outcome"), reason.alias("reason"),
            F.when(exported, F.col("_n")).cast("bigint").alias("n_records"),
            F.when(exported, complete).alias("complete"),
            "started_at", "max_records", "params")

    def written(self, fmt: str) -> DataFrame:
        """Records that go to files of one format."""
        return self.exported.where(F.col("writable") & (F.col("format") == fmt))


# ---- jobs -------------------------------------------------------------------

def validate_run_options(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and first rejection reason of every requested export run."""
    return Export.at(spark, root).verdicts.select("run_id", "valid", "reason")


def final_page_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The final attempt of every run page, with its landing columns unchanged."""
    landing = Landing.at(spark, root)
    final = pages.final_attempts(landing.pages)
    return final.select("run_id", "page_no", "page_id", "entity", "skip", "requested", "attempt", "status",
                        "url", "body", "fetched_at", "attempts")


def land_final_attempts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the final attempts as a Parquet table by entity at ``out`` (else a fresh folder), and read it back."""
    final = final_page_attempts(spark, root).drop("attempts")
    return tables.write_by_entity(final, out or tables.scratch_path(spark, "final-attempts"))


def unwrap_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Envelope shape and record count of every final attempt."""
    return Export.at(spark, root).meta.select("run_id", "page_no", "parsed", "shape", "n_records")


def end_of_data_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Pages a sequential pager would have requested, up to the first stop page."""
    return Export.at(spark, root).kept.select("run_id", "page_no", "is_stop", "reached_end")


def failed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Kept pages that failed, with a message of at most 500 characters."""
    return pages.failed_pages(Export.at(spark, root).kept)


def explode_pages(spark: SparkSession, root: str) -> DataFrame:
    """One ordered row per record of valid, unfailed runs, numbered across the run."""
    return Export.at(spark, root).records.select("run_id", "record_no", "page_no", "pos", "record")


def first_records(spark: SparkSession, root: str) -> DataFrame:
    """The exported records: each run's first max_records records."""
    return Export.at(spark, root).exported.select("run_id", "record_no", "record")


def discover_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each run's CSV header: distinct top-level keys in first-seen order."""
    return Export.at(spark, root).header.select("run_id", "key", "col", "first_record_no")


def widen_records(spark: SparkSession, root: str) -> DataFrame:
    """Each exported object record laid out under its run's header."""
    ex = Export.at(spark, root)
    return columns.widen(ex.exported_objects.select("run_id", "record_no", "record"), ex.header)


def export_record_count(spark: SparkSession, root: str) -> DataFrame:
    """Records each valid, unfailed run writes, header excluded."""
    return Export.at(spark, root).run_totals.select("run_id", "n_records")


def export_runs_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """JSON Lines exports: one line per exported record of each eligible run."""
    return Export.at(spark, root).written("jsonl").select("run_id", "output", "record_no", F.col("record").alias("line"))


def export_runs_csv(spark: SparkSession, root: str) -> DataFrame:
    """CSV exports: one cell per exported record and header key, as read back."""
    ex = Export.at(spark, root)
    return columns.widen(ex.written("csv"), ex.header, ["output"]).select(
        "run_id", "output", "record_no", "col", "key", F.when(F.col("cell") != "", F.col("cell")).alias("cell"))


def export_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every requested run: rejected, failed or exported."""
    return Export.at(spark, root).summary.select(
        "run_id", "entity", "format", "output", "outcome", "reason", "n_records", "complete")


def export_files(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run every requested export end to end and write its files under ``out_root``, else a fresh folder.

    Invalid runs are rejected before anything is read for them, failed runs
    and runs holding a non-object record write nothing, and each written run's
    folder is replaced whole.  Returns the run summary; record counts are taken
    from the written files, but for runs whose output a later run replaced.
    """
    from pagewise.sinks import files

    out_root = out_root or tables.scratch_path(spark, "exports")
    ex = Export.at(spark, root)
    summary = tables.materialize(ex.summary, "export-summary")
    exported = summary.where(F.col("outcome") == "exported")
    # runs overwrite each other's output in start order: only the last writer's file remains
    survivors = (exported.groupBy("output")
                 .agg(F.max_by(F.struct("run_id", "n_records", "format"), F.struct("started_at", "run_id")).alias("s"))
                 .select("output", "s.run_id", "s.n_records", "s.format"))
    empty = {r["output"]: r["format"] for r in survivors.where(F.col("n_records") == 0).collect()}
    # who writes, and under which header, is settled on light page rows: each record's text moves once, to its file
    writing = ex.exported_pages.where("writable").join(survivors.select("run_id"), "run_id")
    jsonl = ex.exported_from(writing.where("format = 'jsonl'")).withColumnRenamed("record", "line")
    files.write_jsonl(jsonl, out_root, [o for o, f in empty.items() if f == "jsonl"])
    headed = writing.where("format = 'csv'").join(columns.header_arrays(ex.header), "run_id")
    wide = columns.widen_arrays(ex.exported_from(headed), ["output"])
    rows = wide.select("output", "record_no", files.csv_line(F.col("cells")).alias("line"),
                       files.csv_line(F.col("keys")).alias("header"))
    files.write_csv(rows, out_root, [o for o, f in empty.items() if f == "csv"])
    written = survivors.join(files.written_records(spark, out_root, survivors), "output").select("run_id", "written")
    summary = tables.materialize(summary.join(written, "run_id", "left")
                                 .withColumn("n_records", F.coalesce("written", "n_records")), "written-summary")
    return summary.select("run_id", "entity", "format", "output", "outcome", "reason", "n_records", "complete")


def _unescape(text):
    """Undo one layer of %XX escaping; a literal '+' stays a '+'."""
    return F.call_function("url_decode", F.replace(text, F.lit("+"), F.lit("%2B")))


def file_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    """Per written part file under an export root: its output, lines and UTF-8 bytes (line ends included).

    File names arrive URI-encoded on top of the partition folder's escaping,
    so the output path is unescaped twice.
    """
    text = spark.read.option("lineSep", "\n").text(out_root).withColumn("file", F.input_file_name())
    name = F.regexp_extract("file", r"/output=([^/]+)/[^/]+$", 1)
    return (text.groupBy("file").agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                                     F.sum(F.octet_length("value") + 1).cast("bigint").alias("bytes"))
            .select(_unescape(_unescape(name)).alias("output"),
                    F.regexp_extract("file", r"([^/]+)$", 1).alias("part"), "lines", "bytes"))


def export_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Export every eligible run into a fresh folder and list the written part files.

    For JSON Lines outputs the lines of an output add up to its run's record
    count; CSV outputs add one header line per part file.
    """
    out = tables.scratch_path(spark, "exports")
    export_files(spark, root, out)
    return file_manifest(spark, out)
