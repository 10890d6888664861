"""Small landing folders built by tests."""

import datetime as dt

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def land(spark, root: str, runs: list[tuple], pages: list[tuple], entity: str = "contacts") -> None:
    """Write runs (run_id, take, max_records) and pages (run_id, page_no, attempt, status, body) of one entity."""
    takes = {run: take for run, take, _ in runs}
    spark.createDataFrame([(entity, "GET", "/api/list", "query", None, None)],
                          "entity string, method string, path string, pagination string, default_body string, take int") \
        .write.parquet(f"{root}/entity_specs.parquet")
    spark.createDataFrame([(run, entity, "https://api.example.test", take, limit, None, None, None, 1, T0 + dt.timedelta(days=run))
                           for run, take, limit in runs],
                          "run_id long, entity string, base_url string, take int, max_records long, params string, format string, "
                          "output string, parallelism int, started_at timestamp").write.parquet(f"{root}/export_runs.parquet")
    spark.createDataFrame([(n, run, entity, page, page * takes[run], takes[run], attempt, status, "u", body, T0)
                           for n, (run, page, attempt, status, body) in enumerate(pages)],
                          "page_id long, run_id long, entity string, page_no long, skip long, requested int, attempt int, status int, "
                          "url string, body string, fetched_at timestamp").write.parquet(f"{root}/api_pages.parquet")
