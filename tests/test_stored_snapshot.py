import os
import random
from datetime import datetime, timedelta

from pagewise.plans import api_export, snapshot, stored_snapshot

COLUMNS = ("entity string, id bigint, record string, run_id bigint, record_no bigint, started_at timestamp, "
           "last_update timestamp, n_versions bigint")
T0 = datetime(2026, 1, 1)


def versions(spark, runs, count=40, seed=1):
    rng = random.Random(seed)
    rows = [("contacts", rng.randrange(60), f'{{"run":{run},"no":{no}}}', run, no, T0 + timedelta(days=run),
             rng.choice([None, T0 + timedelta(hours=rng.randrange(50))]), 1) for run in runs for no in range(count)]
    return spark.createDataFrame(rows, COLUMNS)


def rows_of(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def files(path):
    return {name: sorted(os.listdir(os.path.join(path, name))) for name in os.listdir(path) if name.startswith("bucket=")}


def test_merges_equal_one_snapshot_and_touch_changed_buckets_only(spark, tmp_path):
    path = str(tmp_path / "store")
    old, new = versions(spark, [1, 2]), versions(spark, [3, 0], 5, seed=2)
    stored_snapshot.create(old, path, buckets=16)
    before, current = files(path), {r["id"]: r for r in stored_snapshot.current(spark, path).collect()}
    changes = {r["id"]: r for r in stored_snapshot.merge_runs(new, path, buckets=16).collect()}
    whole = snapshot.merge(old.unionByName(new))
    assert rows_of(stored_snapshot.current(spark, path)) == rows_of(whole)
    after, merged = files(path), {r["id"]: r for r in whole.collect()}
    assert set(changes) == {r["id"] for r in new.collect()}
    for key, row in changes.items():
        assert (row["record"], row["run_id"], row["record_no"]) == tuple(merged[key][c] for c in ("record", "run_id", "record_no"))
        expected = "inserted" if key not in current else "kept" if current[key]["record"] == row["record"] else "updated"
        assert row["action"] == expected
    changed = {name for name in after if after[name] != before.get(name)}
    assert 0 < len(changed) <= len(changes) < 16

    again = stored_snapshot.merge_runs(new, path, buckets=16)
    assert {r["action"] for r in again.collect()} == {"kept"} and files(path) == after
    assert stored_snapshot.merge_runs(new.limit(0), path, buckets=16).count() == 0 and files(path) == after


def test_run_that_went_on(spark, tmp_path):
    path = str(tmp_path / "store")
    stored_snapshot.create(versions(spark, [1], 10), path)
    longer = versions(spark, [1], 30)
    stored_snapshot.merge_runs(longer, path)
    assert rows_of(stored_snapshot.current(spark, path)) == rows_of(snapshot.merge(longer))


def test_pending_runs_against_the_landed_snapshot(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    before = {(r["entity"], r["id"]): r for r in snapshot.upsert_entity_snapshot(spark, folder).collect()}
    got = api_export.sync_snapshot_from_api(spark, folder).collect()
    pending = {r["run_id"] for r in spark.read.parquet(f"{folder}/pending_runs.parquet").collect()}
    assert got and len({(r["entity"], r["id"]) for r in got}) == len(got)
    for row in got:
        old = before.get((row["entity"], row["id"]))
        assert row["action"] == ("inserted" if old is None else "updated" if row["run_id"] in pending else "kept")
        if row["action"] == "kept":
            assert (row["run_id"], row["record_no"]) == (old["run_id"], old["record_no"])


def test_records_are_dealt_out_before_they_are_sorted(spark):
    text = stored_snapshot._bucketed(versions(spark, [1]), 16)._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") == 1 and "Aggregate" not in text[text.index("Exchange"):]
