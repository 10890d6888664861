"""Rate-limit risk of page requests, learned from past landings, to pace future fetches.

Each landing is a trial (rate limited or not) of a request profile: entity,
fetch parallelism of its run, depth of the page (0, 1-9, 10-99, ...) and
whether it was a retry.  The risk of a profile is its observed rate shrunk
toward its entity's rate (and that toward the overall rate) with a prior of
``PRIOR`` landings, so rare profiles borrow strength from common ones.  All
counts are partial aggregates; the table is one row per profile.

``rate_limit_holdout`` trains on landings before a time split and scores the
later ones (Brier score), next to a constant-rate baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.sources.landing import Landing

PRIOR = 20.0
PROFILE = ["entity", "parallelism", "depth", "retry"]


def trials(landing: Landing) -> DataFrame:
    pages = landing.pages.select("page_id", "run_id", "page_no", "attempt", "status", "fetched_at").dropDuplicates(["page_id"])
    runs = landing.runs.select("run_id", "entity", "parallelism")
    return (pages.join(runs, "run_id")
            .select("entity", "parallelism",
                    F.floor(F.log10(F.col("page_no") + 1)).cast("int").alias("depth"),
                    (F.col("attempt") > 1).alias("retry"), "fetched_at",
                    (F.coalesce(F.col("status"), F.lit(0)) == 429).cast("int").alias("limited")))


def fit(t: DataFrame) -> DataFrame:
    """Shrunk rate-limit probability per request profile."""
    p0 = t.agg((F.sum("limited") / F.count(F.lit(1))).alias("p0")).collect()[0]["p0"] or 0.0
    per_entity = t.groupBy("entity").agg(F.sum("limited").alias("ke"), F.count(F.lit(1)).alias("ne"))
    cells = t.groupBy(*PROFILE).agg(F.count(F.lit(1)).cast("bigint").alias("landings"),
                                    F.sum("limited").cast("bigint").alias("rate_limited"))
    prior = F.lit(PRIOR)
    ent = per_entity.select("entity", ((F.col("ke") + prior * F.lit(p0)) / (F.col("ne") + prior)).alias("p_entity"))
    return (cells.join(ent, "entity")
            .select(*PROFILE, "landings", "rate_limited",
                    ((F.col("rate_limited") + prior * F.col("p_entity")) / (F.col("landings") + prior))
                    .cast("double").alias("p_rate_limited")))


def predict_rate_limited_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per request profile: landings, rate-limited landings and the shrunk probability."""
    return fit(trials(Landing.at(spark, root)))


def rate_limit_holdout(spark: SparkSession, root: str, train_share: float = 0.8) -> DataFrame:
    """Brier score of the model and of a constant rate on landings after the time split."""
    t = trials(Landing.at(spark, root))
    split = t.agg(F.percentile_approx(F.unix_micros("fetched_at"), train_share, 10_000).alias("cut")).collect()[0]["cut"]
    train = t.where(F.unix_micros("fetched_at") <= split)
    test = t.where(F.unix_micros("fetched_at") > split)
    model = fit(train)
    p0 = train.agg((F.sum("limited") / F.count(F.lit(1))).alias("p0")).collect()[0]["p0"] or 0.0
    scored = (test.join(model.select(*PROFILE, "p_rate_limited"), PROFILE, "left")
              .withColumn("p0", F.lit(p0))
              .withColumn("p", F.coalesce("p_rate_limited", "p0")))
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("test_landings"),
                      F.avg((F.col("p") - F.col("limited")) ** 2).alias("brier_model"),
                      F.avg((F.col("p0") - F.col("limited")) ** 2).alias("brier_constant"))
