"""Tables written by entity, and runs continued by recorded replies."""

import os

from pagewise.plans import api_export, export, health, previous
from pagewise.sinks import tables
from landing_folder import land


def test_entities_come_back_as_they_were(spark, tmp_path):
    names = ["", None, "007", "a/b =c", "Jobs", "jobs", " jobs "]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id long, entity string")
    assert {tuple(r) for r in tables.write_by_entity(df, f"{tmp_path}/t").collect()} == set(enumerate(names))
    # writing again replaces all rows, also those of entities that are gone
    assert tables.write_by_entity(df.where("id = 4"), f"{tmp_path}/t").collect() == [(4, "Jobs")]
    assert any(name.startswith("entity_folder=") for name in os.listdir(f"{tmp_path}/t"))


def test_loaded_and_rejected_lines(spark, tmp_path):
    lines = [("x/jobs-1.jsonl", 1, '﻿{"id":1}\r'), ("x/jobs-1.jsonl", 2, " "), ("x/jobs-1.jsonl", 3, "null\r"), ("-2", 1, '{"id":1}')]
    spark.createDataFrame(lines, "file string, line_no long, line string").write.parquet(f"{tmp_path}/export_lines.parquet")
    for _ in range(2):
        rows = previous.load_exports(spark, str(tmp_path), f"{tmp_path}/out").collect()
        assert {tuple(r) for r in rows} == {
            ("x/jobs-1.jsonl", 1, "jobs", 1, None, '{"id":1}'), ("x/jobs-1.jsonl", 3, None, None, "not_object", "null\r"),
            ("-2", 1, "", 1, None, '{"id":1}')}


def test_stopped_runs_are_continued_to_their_end(spark, tmp_path):
    root = str(tmp_path)
    land(spark, root, runs=[(1, 2, None), (2, 2, 5), (3, 2, None), (4, 2, None)],
         pages=[(1, 0, 1, 200, '[{"a":1},{"a":2}]'), (1, 1, 3, 429, "busy"), (2, 0, 1, 200, '[{},{}]'), (3, 0, 1, 200, '[{}]'),
                (4, 0, 1, 200, '[{},{}]'), (4, 2, 2, 200, '[{}]')])
    replies = [(2, 2, 1, 429, "busy"), (2, 2, 3, 200, '[{},{}]'), (2, 4, 1, 200, '{"data":[{}]}'),
               (4, 2, 1, 200, '[{},{}]'), (4, 4, 1, 200, "[]"), (4, 6, 1, 200, '[{},{}]')]
    spark.createDataFrame([(i, *r) for i, r in enumerate(replies)], "reply_id long, run_id long, skip long, attempt int, status int, body string") \
        .write.parquet(f"{root}/resume_replies.parquet")
    rows = api_export.resume_from_replies(spark, root, f"{root}/api_pages.parquet").collect()
    # page 2 of run 4 was there already, behind a gap: its new answer comes after the two attempts before
    assert sorted((r["run_id"], r["page_no"], r["attempt"], r["requested"], r["status"]) for r in rows) == [
        (2, 1, 1, 2, 429), (2, 1, 2, 2, 429), (2, 1, 3, 2, 200), (2, 2, 1, 1, 200), (4, 1, 1, 2, 200), (4, 2, 3, 2, 200)]
    assert health.resume_interrupted_runs(spark, root).count() == 0
    assert {r["run_id"]: r["n_records"] for r in export.export_record_count(spark, root).collect()} == {2: 5, 3: 1, 4: 4}
