"""Changes between two full exports go by value, not by spelling."""

from landing_folder import land
from pagewise.plans import snapshot


def test_only_other_values_count_as_changed(spark, tmp_path):
    before = '[{"id":1,"a":1.50,"b":"x"},{"id":2,"a":1},{"id":3},{"id":4,"a":"1.0"},{"id":5,"a":1},{"id":5,"a":2}]'
    after = '[{"b":"x","a":15e-1,"id":1},{"id":2,"a":2},{"id":4,"a":"1.00"},{"id":5, "a":2},{"id":6},{"a":0}]'
    land(spark, str(tmp_path), runs=[(1, 9, None), (2, 9, None)], pages=[(1, 0, 1, 200, before), (2, 0, 1, 200, after)])
    rows = snapshot.records_changed_between_runs(spark, str(tmp_path)).collect()
    assert {(r["run_id"], r["prev_run_id"], r["id"], r["change"]) for r in rows} == {
        (2, 1, 2, "changed"), (2, 1, 3, "removed"), (2, 1, 4, "changed"), (2, 1, 6, "added")}
    assert len(rows) == 4
