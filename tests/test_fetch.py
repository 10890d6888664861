"""Fetching through the paged source and bulk requests, with a made-up API as transport."""

import datetime as dt
import json
import os
import tempfile

from pagewise.plans import api_export, export, fetch
from pagewise.sources import http

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _folder(spark, runs):
    root = tempfile.mkdtemp(prefix="pagewise-fetch-")
    spark.createDataFrame(runs, "run_id long, entity string, base_url string, take int, max_records long, "
                          "params string, format string, output string, parallelism int, started_at timestamp") \
        .write.parquet(os.path.join(root, "export_runs.parquet"))
    spark.createDataFrame([("contacts", "GET", "/api/contacts", "query", None, None),
                           ("contracts", "POST", "/api/contracts/list", "body", '{"filter": {}, "sort": ""}', None)],
                          "entity string, method string, path string, pagination string, default_body string, take int") \
        .write.parquet(os.path.join(root, "entity_specs.parquet"))
    return root


def test_fetch_until_end_matches_server(spark):
    root = _folder(spark, [
        (1, "contacts", "https://api.example.test/", 10, None, None, None, None, 3, T0),
        (2, "contracts", "https://api.example.test", 7, 30, None, None, None, 4, T0),
        (3, "contacts", "https://api.example.test", 0, None, None, None, None, 2, T0),
    ])
    conn = http.Connection("", api_key_env="PAGEWISE_TEST_KEY", transport="fake_api:FakeApi",
                           transport_args=json.dumps({"rows": {"/api/contacts": 95, "/api/contracts/list": 50}}))
    fetch.fetch_until_end(spark, root, conn, os.path.join(root, "api_pages.parquet"))
    counts = {r["run_id"]: r["n_records"] for r in export.export_record_count(spark, root).collect()}
    assert counts == {1: 95, 2: 30}
    recs = export.first_records(spark, root).where("run_id = 1").orderBy("record_no").collect()
    assert [json.loads(r["record"])["id"] for r in recs] == list(range(95))


def test_bulk_requests_use_credentials(spark):
    root = tempfile.mkdtemp(prefix="pagewise-bulk-")
    spark.createDataFrame([(1, "get", "/api/contacts", '{"skip": 0, "take": 2}', None, {"X-Tag": "a"}),
                           (2, "DELETE", "/api/contacts", None, None, {})],
                          "request_id long, method string, path string, params string, json string, "
                          "headers map<string,string>").write.parquet(os.path.join(root, "fetch_requests.parquet"))
    log = os.path.join(root, "requests.log")
    conn = http.Connection("https://api.example.test", token_env="PAGEWISE_TEST_TOKEN", transport="fake_api:FakeApi",
                           transport_args=json.dumps({"rows": {"/api/contacts": 5}, "log": log}))
    sent = fetch.bulk_json_requests(spark, root, conn)
    assert sent.count() == 1
    got = {r["request_id"]: r for r in sent.collect()}
    assert open(log).read().splitlines() == ["/api/contacts"]
    assert list(got) == [1]
    assert got[1]["status"] == 200 and len(json.loads(got[1]["body"])["data"]) == 2


def test_paged_rest_source_stripes(spark):
    from pagewise.sources import paged_rest

    paged_rest.register(spark)
    df = (spark.read.format("paged_rest")
          .option("base_url", "https://api.example.test").option("path", "/api/contracts/list")
          .option("paging", "body").option("default_body", '{"filter": {}, "sort": ""}')
          .option("take", "4").option("parallelism", "3").option("run_id", "9").option("entity", "contracts")
          .option("api_key_env", "PAGEWISE_TEST_KEY").option("transport", "fake_api:FakeApi")
          .option("transport_args", json.dumps({"rows": {"/api/contracts/list": 10}, "envelope": "value"}))
          .load())
    pages = {r["page_no"]: r for r in df.collect()}
    # pages 0-2 are full, page 2 is short (2 records) and ends stripe 2; stripes 0 and 1 stop at empty pages 3 and 4
    assert sorted(pages) == [0, 1, 2, 3, 4]
    assert [len(json.loads(pages[p]["body"])["value"]) for p in sorted(pages)] == [4, 4, 2, 0, 0]
    assert all(pages[p]["url"] == "https://api.example.test/api/contracts/list" for p in pages)


def test_resume_continues_from_next_page(spark):
    import shutil

    root = _folder(spark, [(1, "contacts", "https://api.example.test", 10, None, None, None, None, 2, T0)])
    args = json.dumps({"rows": {"/api/contacts": 45}})
    conn = http.Connection("", api_key_env="PAGEWISE_TEST_KEY", transport="fake_api:FakeApi", transport_args=args)
    pages_dir = os.path.join(root, "api_pages.parquet")
    fetch.fetch_until_end(spark, root, conn, pages_dir)
    # keep pages 0-1 only, as if the run had been interrupted (made-up interruption)
    kept = spark.read.parquet(pages_dir).where("page_no <= 1")
    cut = os.path.join(root, "cut")
    kept.write.parquet(cut)
    shutil.rmtree(pages_dir)
    spark.read.parquet(cut).write.partitionBy("entity").parquet(pages_dir)
    assert export.export_record_count(spark, root).collect()[0]["n_records"] == 20
    before = spark.read.parquet(pages_dir).count()
    fetch.resume_runs(spark, root, conn, pages_dir)
    landed = spark.read.parquet(pages_dir)
    assert landed.where("page_no <= 1").count() == before
    assert {r["n_records"] for r in export.export_record_count(spark, root).collect()} == {45}


def test_retry_failed_pages_lands_new_attempts(spark):
    root = _folder(spark, [(5, "contacts", "https://api.example.test", 10, None, None, None, None, 1, T0)])
    conn = http.Connection("", api_key_env="PAGEWISE_TEST_KEY", transport="fake_api:FakeApi",
                           transport_args=json.dumps({"rows": {"/api/contacts": 25}}))
    pages_dir = os.path.join(root, "api_pages.parquet")
    fetch.fetch_until_end(spark, root, conn, pages_dir)
    landed = spark.read.parquet(pages_dir)
    # made-up failure: pages 0 and 1 answered 429 instead of their records
    from pyspark.sql import functions as F
    broken = landed.withColumn("status", F.when(F.col("page_no") <= 1, 429).otherwise(F.col("status"))) \
                   .withColumn("body", F.when(F.col("page_no") <= 1, '{"message":"slow down"}').otherwise(F.col("body")))
    copy = os.path.join(root, "broken")
    broken.write.parquet(copy)
    import shutil
    shutil.rmtree(pages_dir)
    spark.read.parquet(copy).write.partitionBy("entity").parquet(pages_dir)
    assert {r["outcome"] for r in export.export_run_summary(spark, root).collect()} == {"failed"}
    fetch.retry_failed_pages(spark, root, conn, pages_dir, rounds=2, backoff=0.0)
    after = spark.read.parquet(pages_dir).where("page_no <= 1")
    assert sorted((r["page_no"], r["attempt"]) for r in after.collect()) == [(0, 1), (0, 2), (1, 1), (1, 2)]
    summary = export.export_run_summary(spark, root).collect()[0]
    assert (summary["outcome"], summary["n_records"]) == ("exported", 25)


def test_export_entity_in_one_call(spark):
    """Busy pages are asked again; files hold what the summary counts; runs without credentials ask for nothing."""
    root = _folder(spark, [
        (1, "contacts", "https://api.example.test/", 10, None, None, "jsonl", "c.jsonl", 3, T0),
        (2, "contracts", "https://api.example.test", 7, 30, None, "csv", "c.csv", 2, T0),
        (3, "contacts", "https://api.example.test", 0, None, None, None, None, 2, T0),
    ])
    args = json.dumps({"rows": {"/api/contacts": 25, "/api/contracts/list": 50}, "busy": 1})
    conn = http.Connection("", api_key_env="PAGEWISE_TEST_KEY", transport="fake_api:FakeApi", transport_args=args,
                           backoff=0.0)
    out = os.path.join(root, "files")
    got = {r["run_id"]: (r["outcome"], r["n_records"]) for r in api_export.export_entity(spark, root, conn, out).collect()}
    assert got == {1: ("exported", 25), 2: ("exported", 30), 3: ("rejected", None)}
    lines = spark.read.text(os.path.join(out, "output=c.jsonl")).collect()
    assert sorted(json.loads(r["value"])["id"] for r in lines) == list(range(25))


def test_export_from_recorded_replies(spark, tmp_path):
    root = str(tmp_path)
    runs = [(n, "contacts", "https://api.example.test", 2, None, None, f, None, 1, T0)
            for n, f in ((1, "csv"), (2, "jsonl"), (3, "jsonl"))]
    source = _folder(spark, runs)
    spark.read.parquet(f"{source}/export_runs.parquet").write.parquet(f"{root}/pending_runs.parquet")
    spark.read.parquet(f"{source}/entity_specs.parquet").write.parquet(f"{root}/entity_specs.parquet")
    replies = [(1, 1, "probe", 0, 1, 503, None), (2, 1, "probe", 0, 2, 200, "{}"), (3, 2, "probe", 0, 1, 401, "no"),
               (4, 1, "page", 0, 1, 429, None), (5, 1, "page", 0, 3, 200, '[{"a":"x\\ny"},{"a":null}]'),
               (6, 3, "probe", 0, 1, 200, "{}"), (7, 3, "page", 0, 1, 500, "broken")]
    spark.createDataFrame(replies, "reply_id long, run_id long, kind string, skip long, attempt int, status int, "
                          "body string").write.parquet(f"{root}/api_replies.parquet")
    got = {r["run_id"]: (r["outcome"], r["reason"], r["n_records"]) for r in api_export.export_from_api(spark, root).collect()}
    assert got[1] == ("exported", None, 2)
    assert got[2] == ("rejected", "bad_credentials", None)
    assert got[3][0] == "failed" and got[3][2] is None


def test_every_answer_is_landed_and_invalid_runs_ask_for_nothing(spark):
    """Requests repeat while they fail in passing, five times at most; the API gives its last answer again."""
    replies = [(1, 0, 1, 429, "a"), (1, 0, 3, 200, "[1,2]"), (1, 0, 4, 500, "never asked"), (1, 2, 1, None, None),
               (1, 4, 2, 503, "asked too late"), (1, 6, 1, 404, "gone"), (2, 0, 1, 200, "[1]")]
    table = spark.createDataFrame([(i, r, "page", *rest) for i, (r, *rest) in enumerate(replies)],
                                  "reply_id long, run_id long, kind string, skip long, attempt int, status int, body string")
    valid = spark.createDataFrame([(1, "contacts", 2, None)], "run_id long, entity string, take int, max_records long")
    pages = api_export.recorded_pages(valid, table).collect()
    assert len({p["page_id"] for p in pages}) == len(pages)
    assert sorted((p["run_id"], p["skip"], p["attempt"], p["status"] or 0, p["body"] or "") for p in pages) == [
        (1, 0, 1, 429, "a"), (1, 0, 2, 429, "a"), (1, 0, 3, 200, "[1,2]"), *[(1, 2, n, 0, "") for n in range(1, 6)],
        (1, 4, 1, 200, "[]"), (1, 6, 1, 404, "gone"), (1, 8, 1, 200, "[]")]
