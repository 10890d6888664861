"""Run-level operators: the entity catalog and the options of requested exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions import json as J

DEFAULT_PAGE_SIZE = 100
PAGING_MODES = ("query", "body")
FORMATS = ("jsonl", "csv")


def catalog(specs: DataFrame) -> DataFrame:
    """The entity catalog, marked for a broadcast join.

    The catalog lists API endpoints; it is configuration, not data, and holds a
    few dozen rows whatever the export volume.
    """
    return F.broadcast(specs)


def resolve_specs(specs: DataFrame) -> DataFrame:
    """Usable read specs: paging mode, HTTP verb, page size and default body."""
    pagination = F.col("pagination")
    paging = F.when(pagination.isin(*PAGING_MODES), pagination)
    verb = F.when(paging == "query", "GET").when(paging == "body", "POST")
    take = F.col("take")
    page_size = F.when(take.isNull(), F.lit(DEFAULT_PAGE_SIZE)).when(take > 0, take)
    wrapped = F.from_json(F.concat(F.lit("["), F.col("default_body"), F.lit("]")), "array<string>", J.STRICT)
    compact = F.when(J.is_json("default_body"), wrapped[0]).otherwise(F.col("default_body"))
    body = F.when(F.col("default_body").isNull(), F.lit("{}")).otherwise(compact)
    body_is_object = F.col("default_body").isNull() | J.is_json_object("default_body")
    return specs.select(
        "entity",
        paging.alias("paging"),
        verb.alias("verb"),
        "path",
        page_size.cast("int").alias("page_size"),
        body.alias("default_body"),
        (paging.isNotNull() & page_size.isNotNull() & body_is_object).alias("usable"),
    )


def normalized_format(fmt: str = "format"):
    return F.lower(J.strip_json_space(fmt))


def validate_runs(runs: DataFrame, specs: DataFrame) -> DataFrame:
    """Verdict per requested run, checked before any request is made.

    Checks, first failure wins: unknown entity, paging mode, page size, record
    limit, params text, paging keys in params, objects in query params, format.
    Keeps the run's own columns and the entity's ``pagination`` and
    ``default_body`` for later steps.
    """
    spec = catalog(specs.select("entity", "pagination", "default_body", F.lit(True).alias("_known")))
    df = runs.join(spec, "entity", "left")
    params = J.strip_json_space("params")
    has_params = F.col("params").isNotNull()
    keys = J.object_keys(params)
    values = F.map_values(F.from_json(params, "map<string,variant>"))
    object_value = F.exists(values, lambda v: F.call_function("schema_of_variant", v).startswith("OBJECT"))
    fmt = normalized_format()
    reason = (
        F.when(F.col("_known").isNull(), "unknown_entity")
        .when(~F.coalesce(F.col("pagination").isin(*PAGING_MODES), F.lit(False)), "bad_pagination")
        .when(F.col("take") <= 0, "bad_take")
        .when(F.col("max_records").isNotNull() & (F.col("max_records") <= 0), "bad_limit")
        .when(has_params & ~J.is_json_object(params), "bad_params")
        .when(has_params & (F.array_contains(keys, "skip") | F.array_contains(keys, "take")),
              "paging_key_in_params")
        .when(has_params & (F.col("pagination") == "query") & object_value, "object_in_query")
        .when(fmt.isNotNull() & ~fmt.isin(*FORMATS), "bad_format")
    )
    return (df.withColumn("reason", reason)
              .withColumn("valid", F.col("reason").isNull())
              .drop("_known"))
