"""Ad-hoc JSON requests in bulk: validation, rendering and sending.

Requests are rows.  Validation and URL rendering are column expressions;
sending happens on executors, one HTTP session per partition (see
``pagewise.sources.http``), so throughput scales with partitions and the
driver never holds responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.functions import urls
from pagewise.operators import pages
from pagewise.operators import typed as T
from pagewise.sinks import tables
from pagewise.sources.landing import Landing, read_table

REDACTED_HEADERS = ("authorization", "x-api-key")
DEFAULT_HEADERS = {"Accept": "application/json"}
# API root used by the registered job when none is given
DEFAULT_BASE_URL = "https://crm-api.example.net"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``verb``, ``reason`` (first failing check) and ``valid``."""
    verb = F.upper(J.strip_json_space("method"))
    params = F.col("params")
    values = F.map_values(F.from_json(params, "map<string,variant>"))
    object_value = F.exists(values, lambda v: F.call_function("schema_of_variant", v).startswith("OBJECT"))
    reason = (F.when(~verb.isin("GET", "POST"), "bad_method")
              .when(params.isNotNull() & (~J.is_json_object(params) | object_value), "bad_params")
              .when((verb == "GET") & F.col("json").isNotNull(), "body_on_get")
              .when(F.col("json").isNotNull() & ~J.is_json("json"), "bad_body"))
    return (requests.withColumn("verb", verb).withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull()))


def validate_bulk_requests(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every ad-hoc request before sending."""
    return validate_requests(Landing.at(spark, root).requests).select("request_id", "verb", "valid", "reason")


def request_url(base_url: str, path: str = "path", params: str = "params"):
    base = F.lit(base_url.rstrip("/"))
    query = urls.form_encode(F.col(params))
    return F.when(query == "", F.concat(base, F.col(path))).otherwise(F.concat(base, F.col(path), F.lit("?"), query))


def with_default_headers(headers: str = "headers"):
    """The request's headers plus defaults; the request's own names win, compared ignoring case."""
    own = F.col(headers)
    names = F.transform(F.map_keys(own), lambda k: F.lower(k))
    defaults = F.create_map(*[x for k, v in DEFAULT_HEADERS.items() for x in (F.lit(k), F.lit(v))])
    missing = F.map_filter(defaults, lambda k, v: ~F.array_contains(names, F.lower(k)))
    return F.map_concat(missing, own)


def redact(headers):
    return F.transform_values(headers, lambda k, v: F.when(F.lower(k).isin(*REDACTED_HEADERS), F.lit("***")).otherwise(v))


def bulk_request_urls(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """URL and redacted headers each valid request would be sent with."""
    df = validate_requests(Landing.at(spark, root).requests).where("valid")
    return df.select("request_id", "verb", request_url(base_url).alias("url"),
                     redact(with_default_headers()).alias("headers"))


def land_records(answers: DataFrame, out: str) -> DataFrame:
    """Write the records of ``answers`` (request_id, status, body) to ``<out>/records`` and the failures to ``<out>/failures``.

    Records are the elements of the array that a body holds, or else the object
    that it is.  A request failed if it has no answer, an HTTP error, or a body
    that isn't JSON; its status and the start of its body are kept.  Returns the
    records.
    """
    failed = F.col("status").isNull() | F.col("status").between(400, 599) | ~F.coalesce(J.is_json("body"), F.lit(False))
    failures = answers.where(failed).select("request_id", "status", F.substring("body", 1, pages.MESSAGE_CHARS).alias("message"))
    failures.write.mode("error").parquet(f"{out}/failures")
    alone = (F.col("shape") == 0) & (J.first_char("body") == "{")
    found = pages.unwrap(answers.where(~failed)).select(
        "request_id", F.posexplode(F.when(alone, F.array("body")).otherwise(F.col("records"))).alias("pos", "record"))
    records = found.select("request_id", "pos", T.integer(T.variant("record"), "$.id").alias("id"), "record")
    records.write.mode("error").parquet(f"{out}/records")
    return answers.sparkSession.read.schema(records.schema).parquet(f"{out}/records")


def fetch_request_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that the valid ad-hoc requests bring, by the recorded replies (table ``request_replies``)."""
    sent = validate_requests(Landing.at(spark, root).requests).where("valid").select("request_id").distinct()
    replies = read_table(spark, root, "request_replies").dropDuplicates(["request_id"])
    return land_records(sent.join(replies, "request_id", "left"), tables.scratch_path(spark, "request-records"))
