import os

import pandas as pd

from conftest import data_dir
from pagewise.plans.health import run_fetch_timeline


def test_counts_equal_a_plain_version(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    pages = pd.read_parquet(f"{folder}/api_pages.parquet", columns=["page_id", "run_id", "status", "fetched_at"]).drop_duplicates()
    want = {}
    for row in pages.itertuples():
        landings, limited = want.get(key := (row.run_id, row.fetched_at.floor("min").value // 10 ** 9), (0, 0))
        want[key] = (landings + 1, limited + (row.status == 429))
    got = run_fetch_timeline(spark, folder).selectExpr("run_id", "unix_seconds(minute)", "landings", "rate_limited").collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want
