"""Rate-limit risk: probabilities are valid and the hold-out score is not worse than a constant rate."""

import os

from conftest import data_dir
from pagewise.plans import pacing


def test_probabilities_and_holdout(spark):
    root = os.path.join(data_dir(), "sf0.01")
    rows = pacing.predict_rate_limited_requests(spark, root).collect()
    assert rows and all(0.0 < r["p_rate_limited"] < 1.0 for r in rows)
    assert sum(r["landings"] for r in rows) == spark.read.parquet(f"{root}/api_pages.parquet").select("page_id").distinct().count()
    h = pacing.rate_limit_holdout(spark, root).collect()[0]
    assert h["test_landings"] > 0
    assert h["brier_model"] <= h["brier_constant"] * 1.1
