"""Paging edge cases on a small landing folder built by the test (made-up runs and pages)."""

import datetime as dt
import json
import os
import tempfile

import pytest

from pagewise.plans import export, health

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _page(run_id, page_no, take, n, status=200, attempt=1, page_id=None, envelope=0, body=None):
    recs = [{"id": run_id * 1000 + page_no * take + i, "k": "v"} for i in range(n)]
    if body is None:
        body = [json.dumps(recs), json.dumps({"data": recs}), json.dumps({"value": recs}),
                json.dumps({"value": {"data": recs}})][envelope % 4]
    return (page_id, run_id, "contacts", page_no, page_no * take, take, attempt, status,
            f"https://api.example.test/api/contacts?skip={page_no * take}&take={take}", body,
            T0 + dt.timedelta(seconds=page_no * 10 + attempt))


@pytest.fixture(scope="module")
def folder(spark):
    take = 3
    runs = {
        1: [(0, 3), (1, 3), (2, 1)],                  # short tail
        2: [(0, 3), (1, 3), (2, 0)],                  # exact multiple, final empty page
        3: [(0, 0)],                                  # empty
        4: [(0, 2), (1, 3)],                          # capped first page stops the run
        5: [(0, 3), (2, 3)],                          # gap after page 0
        6: [(0, 4), (1, 4), (2, 1)],                  # oversized pages
        7: [(1, 3)],                                  # no page 0
    }
    rows, pid = [], 0
    for run_id, pages_ in runs.items():
        for page_no, n in pages_:
            rows.append(_page(run_id, page_no, take, n, page_id=pid, envelope=pid))
            pid += 1
    # run 8: failure before the end; run 9: failure past the end; run 10: retried page recovers
    rows += [_page(8, 0, take, 3, page_id=100), _page(8, 1, take, 0, status=500, page_id=101, body="oops")]
    rows += [_page(9, 0, take, 3, page_id=110), _page(9, 1, take, 1, page_id=111),
             _page(9, 2, take, 0, status=500, page_id=112, body="oops")]
    rows += [_page(10, 0, take, 0, status=429, attempt=1, page_id=120, body='{"message":"slow down"}'),
             _page(10, 0, take, 2, attempt=2, page_id=121), _page(10, 0, take, 2, attempt=2, page_id=121)]
    cols = "page_id long, run_id long, entity string, page_no long, skip long, requested int, attempt int, " \
           "status int, url string, body string, fetched_at timestamp"
    root = tempfile.mkdtemp(prefix="pagewise-test-")
    spark.createDataFrame(rows, cols).coalesce(1).write.parquet(os.path.join(root, "api_pages.parquet"))
    run_rows = [(r, "contacts", "https://api.example.test/", take, None, None, None, None, 1, T0)
                for r in list(runs) + [8, 9, 10]]
    run_rows.append((11, "contacts", "https://api.example.test", take, 4, None, "csv", None, 1, T0))
    spark.createDataFrame(run_rows, "run_id long, entity string, base_url string, take int, max_records long, "
                          "params string, format string, output string, parallelism int, started_at timestamp") \
        .write.parquet(os.path.join(root, "export_runs.parquet"))
    spark.createDataFrame([("contacts", "GET", "/api/contacts", "query", None, None)],
                          "entity string, method string, path string, pagination string, default_body string, take int") \
        .write.parquet(os.path.join(root, "entity_specs.parquet"))
    return root


def _counts(spark, root):
    return {r["run_id"]: r["n_records"] for r in export.export_record_count(spark, root).collect()}


def test_record_counts(spark, folder):
    assert _counts(spark, folder) == {1: 7, 2: 6, 3: 0, 4: 2, 5: 3, 6: 9, 7: 0, 9: 4, 10: 2, 11: 0}


def test_failures_and_summary(spark, folder):
    s = {r["run_id"]: (r["outcome"], r["reason"], r["complete"]) for r in export.export_run_summary(spark, folder).collect()}
    assert s[8] == ("failed", "http_error", None)
    assert s[9] == ("exported", None, True)
    assert s[5] == ("exported", None, False)
    assert s[7] == ("exported", None, False)


def test_gaps_and_oversized(spark, folder):
    assert sorted((r["run_id"], r["page_no"]) for r in health.page_gaps(spark, folder).collect()) == [(5, 1), (7, 0)]
    over = {(r["run_id"], r["page_no"]): r["extra"] for r in health.oversized_pages(spark, folder).collect()}
    assert over == {(6, 0): 1, (6, 1): 1}


def test_record_numbers_are_dense_and_ordered(spark, folder):
    recs = export.explode_pages(spark, folder).where("run_id = 6").orderBy("record_no").collect()
    assert [r["record_no"] for r in recs] == list(range(9))
    assert [(r["page_no"], r["pos"]) for r in recs][:5] == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0)]


def test_retry_outcome(spark, folder):
    r = {x["run_id"]: x for x in health.retry_outcomes(spark, folder).collect()}[10]
    assert (r["attempts"], r["first_status"], r["final_status"], r["recovered"]) == (2, 429, 200, True)
