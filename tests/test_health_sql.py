"""Relational health jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from conftest import scale_folders
from pagewise.plans import export, health, health_sql

TABLES = ("entity_specs", "export_runs", "api_pages", "fetch_requests", "export_lines")
CASES = {
    "resolve_entity_specs": (health.resolve_entity_specs, health_sql.RESOLVED_ENTITY_SPECS),
    "final_page_attempts": (export.final_page_attempts, health_sql.FINAL_PAGE_ATTEMPTS),
    "page_gaps": (health.page_gaps, health_sql.PAGE_GAPS),
    "run_audit_report": (health.run_audit_report, health_sql.RUN_AUDIT_REPORT),
    "daily_fetch_stats": (health.daily_fetch_stats, health_sql.DAILY_FETCH_STATS),
    "retry_outcomes": (health.retry_outcomes, health_sql.RETRY_OUTCOMES),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


@pytest.mark.parametrize("root", scale_folders(), ids=lambda p: p.rstrip("/").split("/")[-1])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, root, name):
    job, sql = CASES[name]
    cols, want = _duck(root, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in job(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
