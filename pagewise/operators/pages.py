"""Page-level operators: envelope unwrapping, final attempts, cut-off, failures.

Plan shape
----------
Each final attempt is parsed once, and the raw body is replaced by its parsed
record array plus the few body facts later steps need (a head of 500
characters, byte length, JSON type).  Only pages that landed more than once go
through an aggregate to choose their final attempt.  Heavy page rows only ever
join light metadata on the page key (run_id, page_no), which spreads evenly.
Run-level facts (first stop page, first gap, failures) are aggregated from
light page metadata with partial aggregation, which stays balanced however many
pages one run holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.sinks import tables

PAGE_KEY = ["run_id", "page_no"]
MESSAGE_CHARS = 500

# Where the record array sits, per envelope shape.
SHAPE_PATHS = {1: "$", 2: "$.data", 3: "$.value", 4: "$.value.data"}


def unwrap(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``parsed``, ``shape``, ``records`` (element JSON text), ``kinds`` and ``n_records``.

    Envelope rules, first match wins: the body itself is an array (1); its
    ``data`` is an array (2); its ``value`` is an array (3); its
    ``value.data`` is an array (4); otherwise there are no records (0).
    Candidates of another type are skipped and an empty array still wins.
    ``kinds`` holds element JSON types, or null when every element is an
    object (the usual case, for which no second parse is made).
    """
    b = F.col(body)
    df = df.withColumn("_c", J.first_char(b)).withColumn("parsed", J.is_json(b))
    ok = F.col("parsed")
    obj = ok & (F.col("_c") == "{")
    df = df.withColumn("_r1", F.when(ok & (F.col("_c") == "["), F.from_json(b, "array<string>", J.STRICT)))
    df = df.withColumn("_r2", F.when(obj, F.from_json(b, "`data` array<string>", J.STRICT)["data"]))
    df = df.withColumn("_r3", F.when(obj & F.col("_r2").isNull(),
                                     F.from_json(b, "`value` array<string>", J.STRICT)["value"]))
    df = df.withColumn("_r4", F.when(
        obj & F.col("_r2").isNull() & F.col("_r3").isNull(),
        F.from_json(b, "`value` struct<`data`: array<string>>", J.STRICT)["value"]["data"]))
    shape = (F.when(F.col("_r1").isNotNull(), 1).when(F.col("_r2").isNotNull(), 2)
             .when(F.col("_r3").isNotNull(), 3).when(F.col("_r4").isNotNull(), 4).otherwise(0))
    df = df.withColumn("shape", shape).withColumn("_raw", F.coalesce("_r1", "_r2", "_r3", "_r4"))
    df = _exact_elements(df, b)
    df = df.withColumn("n_records", F.coalesce(F.size("records").cast("bigint"), F.lit(0).cast("bigint")))
    return df.drop("_c", "_r1", "_r2", "_r3", "_r4", "_raw")


def _exact_elements(df: DataFrame, b) -> DataFrame:
    """Give every element exact JSON text.

    The string reader returns string elements without quotes and null elements
    as null.  Arrays holding an element that does not start with '{', or a
    string that does, are read again through the variant parser to learn element types; string elements
    then take the variant's JSON rendering, which has the quotes.
    """
    # a string element may itself start with a brace, plain or escaped
    suspicious = (F.exists("_raw", lambda e: e.isNull() | ~e.startswith("{"))
                  | b.rlike(r'[\[,][ \t\r\n]*"(\{|\\u007[bB])'))
    variant = F.call_function("try_parse_json", b)
    elems = None
    for shape, path in SHAPE_PATHS.items():
        get = F.call_function("try_variant_get", variant, F.lit(path), F.lit("array<variant>"))
        elems = F.when(F.col("shape") == shape, get) if elems is None else elems.when(F.col("shape") == shape, get)
    df = df.withColumn("_elems", F.when(suspicious, elems))
    df = df.withColumn("kinds", F.transform(
        "_elems", lambda v: J.variant_kind(F.call_function("schema_of_variant", v))))
    zipped = F.arrays_zip(F.col("_raw").alias("e"), F.col("kinds").alias("k"), F.col("_elems").alias("v"))
    exact = F.transform(
        zipped,
        lambda z: F.when(z["k"] == "string", F.to_json(z["v"]))
        .when(z["k"] == "null", F.lit("null"))
        .otherwise(z["e"]),
    )
    df = df.withColumn("records", F.when(F.col("kinds").isNotNull(), exact).otherwise(F.col("_raw")))
    return df.drop("_elems")


def parsed_landings(pages: DataFrame, keep_body: bool = False) -> DataFrame:
    """Pages with their envelope parsed and body facts kept.

    ``body_head`` keeps the first 500 characters (enough for failure messages
    and previews), ``body_bytes`` the UTF-8 length and ``body_type`` the JSON
    type of valid bodies.  The body itself is dropped unless asked for.
    """
    df = unwrap(pages)
    df = (df.withColumn("body_head", F.substring("body", 1, MESSAGE_CHARS))
            .withColumn("body_bytes", J.utf8_bytes("body").cast("bigint"))
            .withColumn("body_type", F.when(F.col("parsed"), J.json_type("body"))))
    return df if keep_body else df.drop("body")


def final_attempts(landings: DataFrame) -> DataFrame:
    """One row per (run_id, page_no): the final attempt, plus ``attempts``.

    The final attempt has the greatest attempt, then the latest fetched_at,
    then the greatest page_id.  Copies of one landing (equal page_id) count
    once.  Most pages land once, and their bodies stay where they are read: only
    the keys of pages landed again are gathered first.  These few pages are
    reduced by a partial aggregate: each task reduces its own landings of a
    page to one candidate and one set of landing ids before the shuffle, so a
    page landed very many times never gathers its copies in one task.
    """
    again = tables.materialize(landings.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                               .select(*[F.col(c).alias("_" + c) for c in PAGE_KEY]), "pages-landed-again")
    same_page = [F.col(c).eqNullSafe(F.col("_" + c)) for c in PAGE_KEY]
    once = landings.join(again, same_page, "left_anti")
    cols = [c for c in landings.columns if c not in PAGE_KEY]
    best = F.max_by(F.struct(*cols), F.struct("attempt", "fetched_at", "page_id"))
    agg = landings.join(again, same_page, "left_semi").groupBy(*PAGE_KEY).agg(
        best.alias("_f"), F.size(F.collect_set("page_id")).cast("bigint").alias("attempts"))
    return (once.select(*PAGE_KEY, *cols, F.col("page_id").isNotNull().cast("bigint").alias("attempts"))
            .unionByName(agg.select(*PAGE_KEY, *[F.col("_f")[c].alias(c) for c in cols], "attempts")))


def is_failure(status="status", parsed="parsed"):
    s = F.col(status)
    return s.isNull() | s.between(400, 599) | ~F.col(parsed)


def failure_kind(status="status", parsed="parsed"):
    s = F.col(status)
    return (F.when(s.isNull(), "no_response")
            .when(s.between(400, 599), "http_error")
            .when(~F.col(parsed), "malformed"))


def is_stop():
    """A page ends a sequential export: failed, unparsed, or shorter than requested."""
    return is_failure() | (F.col("n_records") < F.col("requested"))


def run_cuts(final_meta: DataFrame) -> DataFrame:
    """Per run: where a one-at-a-time pager stops.

    ``first_stop`` is the smallest stop page; ``first_missing`` the smallest
    page number not landed.  Kept pages are 0 .. ``cut_page_no``; a run
    without page 0 has cut -1.  ``reached_end`` is true when the kept pages end
    with a stop page.  The gap is found with an anti-join on the page key, so
    no step needs all pages of one run in one task.
    """
    meta = final_meta.select("run_id", "page_no", is_stop().alias("is_stop"))
    successors = meta.select("run_id", (F.col("page_no") - 1).alias("page_no"))
    last_before_gap = (meta.select("run_id", "page_no")
                       .join(successors, PAGE_KEY, "left_anti")
                       .groupBy("run_id").agg(F.min(F.col("page_no") + 1).alias("_gap")))
    per_run = meta.groupBy("run_id").agg(
        F.min("page_no").alias("_lowest"),
        F.min(F.when(F.col("is_stop"), F.col("page_no"))).alias("first_stop"))
    cuts = per_run.join(last_before_gap, "run_id")
    first_missing = F.when(F.col("_lowest") > 0, F.lit(0).cast("bigint")).otherwise(F.col("_gap"))
    cuts = cuts.withColumn("first_missing", first_missing)
    reached = F.col("first_stop").isNotNull() & (F.col("first_stop") < F.col("first_missing"))
    cut = F.when(reached, F.col("first_stop")).otherwise(F.col("first_missing") - 1)
    return cuts.select("run_id", "first_stop", "first_missing",
                       cut.alias("cut_page_no"), reached.alias("reached_end"))


def kept_meta(final_meta: DataFrame, cuts: DataFrame | None = None) -> DataFrame:
    """Light metadata of kept pages, with ``is_stop`` and ``reached_end``."""
    cuts = run_cuts(final_meta) if cuts is None else cuts
    return (final_meta.join(cuts.select("run_id", "cut_page_no", "reached_end"), "run_id")
            .where(F.col("page_no") <= F.col("cut_page_no"))
            .withColumn("is_stop", is_stop())
            .drop("cut_page_no"))


def light(final: DataFrame) -> DataFrame:
    """Page metadata without record arrays or the full body."""
    return final.drop("records", "kinds", "body")


def failed_pages(kept: DataFrame) -> DataFrame:
    return (kept.where(is_failure())
            .select("run_id", "page_no", "status", failure_kind().alias("kind"),
                    F.substring_index("url", "?", 1).alias("url_path"),
                    F.col("body_head").alias("message")))


def run_failures(kept: DataFrame) -> DataFrame:
    """Per failed run: the kind of its lowest failed page."""
    return (kept.where(is_failure())
            .groupBy("run_id")
            .agg(F.min_by(failure_kind(), F.col("page_no")).alias("failure")))
