"""Two-level record numbering equals a plain running sum, across many blocks and a hot run."""

import random

from pyspark.sql import functions as F

from pagewise.operators import records


def test_offsets_across_blocks(spark):
    rnd = random.Random(3)
    rows = []
    for run_id, pages in ((1, 57), (2, 3), (3, 1)):  # run 1 holds most pages
        for p in range(pages):
            rows.append((run_id, p, rnd.randint(0, 5)))
    df = spark.createDataFrame(rows, "run_id long, page_no long, n_records long")
    for block in (1, 2, 5, 1024):
        got = {(r["run_id"], r["page_no"]): r["offset"] for r in records.page_offsets(df, block_pages=block).collect()}
        want, acc = {}, {}
        for run_id, p, n in sorted(rows):
            want[(run_id, p)] = acc.get(run_id, 0)
            acc[run_id] = acc.get(run_id, 0) + n
        assert got == want, block


def test_within_limit(spark):
    df = spark.createDataFrame([(1, i, 3) for i in range(6)] + [(2, i, None) for i in range(4)],
                               "run_id long, record_no long, max_records long")
    got = sorted((r["run_id"], r["record_no"]) for r in records.within_limit(df).collect())
    assert got == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1), (2, 2), (2, 3)]
    assert records.within_limit(df.where(F.col("run_id") == 1)).count() == 3


def test_landed_tables_are_reused_and_rebuilt(spark, tmp_path):
    import shutil

    from pagewise.sinks import tables

    src = tmp_path / "in.parquet"
    spark.range(10).write.parquet(str(src))
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(str(src)).withColumn("twice", F.col("id") * 2)

    first = tables.landed(build, "probe", spark, [str(src)])
    again = tables.landed(build, "probe", spark, [str(src)])
    assert len(calls) == 1 and sorted(r["twice"] for r in again.collect()) == list(range(0, 20, 2))
    shutil.rmtree(first.inputFiles()[0].replace("file:", "").rsplit("/", 1)[0])
    rebuilt = tables.landed(build, "probe", spark, [str(src)])
    assert len(calls) == 2 and rebuilt.count() == 10


def test_records_are_not_sorted_to_number_them(spark):
    heavy = spark.createDataFrame([(1, 0, ['{"id":1}', '{"id":2}'], None), (1, 1, ['{"id":3}'], None)],
                                  "run_id bigint, page_no bigint, records array<string>, kinds array<string>")
    numbered = spark.createDataFrame([(1, 0, 0), (1, 1, 2)], "run_id bigint, page_no bigint, offset bigint")
    got = records.explode_records(heavy, numbered)
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["record_no"], r["record"]) for r in got.collect()) == [(0, '{"id":1}'), (1, '{"id":2}'), (2, '{"id":3}')]
