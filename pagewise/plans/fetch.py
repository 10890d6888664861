"""Fetch jobs against the live API: full reads, retries of failed pages, bulk requests.

These jobs send HTTP requests from executors.  They need network access to the
API and credentials in the executors' environment; tests drive them through an
injected transport.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import runs
from pagewise.plans.export import Export
from pagewise.plans.health import render_page_requests
from pagewise.plans.requests import validate_requests
from pagewise.sinks import tables
from pagewise.sources import http, paged_rest
from pagewise.sources.landing import Landing

RETRYABLE = "status IS NULL OR status = 429 OR status BETWEEN 500 AND 599"


def fetch_until_end(spark: SparkSession, root: str, connection: http.Connection, landing_out: str,
                    run_ids: list[int] | None = None, start_pages: DataFrame | None = None) -> DataFrame:
    """Fetch every valid run's pages in parallel stripes until each stripe ends; land them.

    Runs are validated first, so an invalid run sends no request.  Each
    (run, stripe) is one row; one ``mapInPandas`` job fetches every stripe
    page by page and the pages are appended to the landing table,
    partitioned by entity.  The driver never loops over runs.
    """
    landing = Landing.at(spark, root)
    valid = runs.validate_runs(landing.runs, landing.specs).where("valid")
    if run_ids is not None:
        valid = valid.where(F.col("run_id").isin(run_ids))
    specs = runs.catalog(landing.specs.select("entity", "path"))
    conn = {"api_key_env": connection.api_key_env or "", "token_env": connection.token_env or "",
            "transport": connection.transport, "transport_args": connection.transport_args,
            "retries": str(connection.retries), "backoff": str(connection.backoff)}
    stripes = (valid.join(specs, "entity")
               .select("run_id", "entity", "base_url", "path", F.col("pagination").alias("paging"),
                       F.coalesce("default_body", F.lit("{}")).alias("default_body"),
                       F.coalesce(F.regexp_replace("params", r"^\s+|\s+$", ""), F.lit("")).alias("params"),
                       "take", "max_records", F.coalesce("parallelism", F.lit(4)).alias("parallelism"))
               .withColumn("stripe", F.explode(F.sequence(F.lit(0), F.col("parallelism") - 1))))
    if start_pages is not None:
        stripes = stripes.join(start_pages.select("run_id", F.col("next_page_no").alias("start")), "run_id")
    else:
        stripes = stripes.withColumn("start", F.lit(0).cast("bigint"))
    # one stripe is one sequential fetch loop; spread stripes over tasks
    stripes = stripes.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "run_id", "stripe")
    landed = stripes.mapInPandas(_fetch_stripes(conn), paged_rest.PAGE_SCHEMA)
    landed.write.mode("append").partitionBy("entity").parquet(landing_out)
    return spark.read.schema(landed.schema).parquet(landing_out)


def _fetch_stripes(conn: dict):
    import pandas as pd

    cols = [f.split(" ")[0] for f in paged_rest.PAGE_SCHEMA.split(", ")]

    def run(batches):
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                opts = {"base_url": r.base_url, "path": r.path, "paging": r.paging, "default_body": r.default_body,
                        "params": r.params, "take": str(r.take), "run_id": str(r.run_id), "entity": r.entity,
                        "max_records": "" if pd.isna(r.max_records) else str(int(r.max_records)), **conn}
                for row in paged_rest.fetch_stripe(opts, int(r.stripe), int(r.parallelism), int(r.start)):
                    yield pd.DataFrame([row], columns=cols)

    return run


def resume_runs(spark: SparkSession, root: str, connection: http.Connection, landing_out: str) -> DataFrame:
    """Continue every unfinished run from its next page; kept pages are never requested again.

    New landings are appended to ``landing_out`` with fresh page ids.
    """
    from pagewise.plans.health import resume_interrupted_runs

    return fetch_until_end(spark, root, connection, landing_out, start_pages=resume_interrupted_runs(spark, root))


def _send_pages(requests_df: DataFrame, connection: http.Connection) -> DataFrame:
    one_try = http.Connection(**{**connection.__dict__, "retries": 0})
    send = http.send_partition(one_try)
    return requests_df.mapInPandas(send, http.SEND_SCHEMA)


def retry_failed_pages(spark: SparkSession, root: str, connection: http.Connection, landing_out: str,
                       rounds: int = 3, backoff: float = 2.0) -> DataFrame:
    """Re-request pages whose final attempt was rate limited, failed or unanswered.

    Each round re-sends the current failures once (rendered exactly as the
    original request), lands every new attempt with the next attempt number,
    waits with exponential back-off, and stops early when nothing is left.
    Returns the newly landed attempts.
    """
    ex = Export.at(spark, root)
    columns = ["run_id", "page_no", "attempt", "entity", "skip", "requested"]
    todo = ex.meta.where(RETRYABLE).select(*columns)
    reqs = render_page_requests(spark, root)
    base = http.Connection(**{**connection.__dict__, "base_url": ""})
    landed = None
    for round_no in range(rounds):
        # written first: a recomputed batch would draw new ids and send its requests again
        batch = tables.materialize(
            todo.join(reqs, ["run_id", "page_no"])
            .select(F.expr("shiftrightunsigned(xxhash64(uuid()), 1)").alias("request_id"), *columns,
                    F.col("method").alias("verb"), F.col("url").alias("path"),
                    F.lit(None).cast("string").alias("params"), F.col("body").alias("json"),
                    F.create_map().cast("map<string,string>").alias("headers")), "retries")
        if batch.isEmpty():
            break
        if round_no:
            time.sleep(backoff * (2 ** (round_no - 1)))
        sent = _send_pages(batch.select("request_id", "verb", "path", "params", "json", "headers"), base)
        rows = tables.materialize(
            batch.join(sent.withColumnRenamed("url", "sent_url"), "request_id")
            .select(F.col("request_id").alias("page_id"), "run_id", "entity", "page_no", "skip", "requested",
                    (F.col("attempt") + 1).cast("int").alias("attempt"), "status",
                    F.col("path").alias("url"), "body", F.current_timestamp().alias("fetched_at")), "retried-pages")
        rows.write.mode("append").partitionBy("entity").parquet(landing_out)
        landed = rows if landed is None else landed.unionByName(rows)
        todo = rows.where(RETRYABLE).select(*columns)
    return spark.createDataFrame([], paged_rest.PAGE_SCHEMA) if landed is None else landed


def bulk_json_requests(spark: SparkSession, root: str, connection: http.Connection) -> DataFrame:
    """Send every valid ad-hoc request once and land status, URL and body per request."""
    reqs = validate_requests(Landing.at(spark, root).requests).where("valid")
    sent = reqs.select("request_id", "verb", "path", "params", "json", "headers").mapInPandas(
        http.send_partition(connection), http.SEND_SCHEMA)
    return tables.materialize(sent, "bulk-responses")


def connection_from(options: str) -> http.Connection:
    return http.Connection(**json.loads(options))
