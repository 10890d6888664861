"""Lists that change while they are read lose no record that stays."""

import random

import pytest

from pagewise.plans import shifting


def _changing(records, rng, deleted, inserted, cap):
    """A made-up API list that changes before every request."""
    def ask(skip, take):
        for _ in range(rng.randint(0, deleted)):
            if records:
                records.pop(rng.randrange(len(records)) if rng.random() < 0.5 else 0)
        for _ in range(rng.randint(0, inserted)):
            records.insert(0, f"new{rng.random()}")
        return [(r, r) for r in records[skip:skip + min(take, cap)]]

    return ask


@pytest.mark.parametrize("deleted,inserted,cap", [(0, 0, 100), (1, 0, 100), (60, 0, 100), (5, 5, 100), (3, 0, 40), (0, 30, 100)])
def test_records_that_stay_are_read_once(deleted, inserted, cap):
    for seed in range(30):
        rng = random.Random(seed)
        first = [str(n) for n in range(rng.choice([0, 1, 99, 100, 101, 1500]))]
        records = list(first)
        read = [key for key, *_ in shifting.read_list(_changing(records, rng, deleted, inserted, cap)) if key is not None]
        assert len(read) == len(set(read))
        assert set(first) & set(records) <= set(read)


def test_moves_are_reported_per_list(spark):
    lists = spark.createDataFrame([(1, 250), (2, 0), (3, 120)], "run_id long, size long")

    def connect(row):
        records = [f"{row.run_id}-{n}" for n in range(row.size)]

        def ask(skip, take):
            answer = [(r, r) for r in records[skip:skip + take]]
            if row.run_id == 1 and skip == 0:
                del records[5:8]
            return answer

        return ask

    records, moves = shifting.read_lists(lists, connect)
    assert {r["run_id"]: r["count"] for r in records.groupBy("run_id").count().collect()} == {1: 250, 3: 120}
    assert [tuple(r) for r in moves.collect()] == [(1, 90, 3)]
