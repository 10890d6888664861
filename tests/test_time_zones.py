"""Results do not depend on the session time zone."""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from pagewise.plans import health, snapshot


def _facts(spark, root):
    jobs = snapshot.typed_jobs(spark, root).select(F.sum(F.unix_micros("last_update")).alias("s")).collect()[0]["s"]
    marks = sorted((r["entity"], r["next_params"]) for r in snapshot.incremental_watermarks(spark, root).collect())
    days = sorted((str(r["day"]), r["entity"], r["landings"]) for r in health.daily_fetch_stats(spark, root).collect())
    due = snapshot.typed_tasks(spark, root).select(F.sum(F.datediff("due_date", F.lit("2026-01-01")))).collect()[0][0]
    return jobs, marks, days, due


def test_session_time_zone_does_not_change_results(spark):
    root = os.path.join(data_dir(), "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _facts(spark, root)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert _facts(spark, root) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
