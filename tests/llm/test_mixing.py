import itertools
import random
import tracemalloc

import numpy as np
import pytest

from pagewise.llm import mixing


def test_budget_is_met_as_well_as_any_choice_can():
    rng = random.Random(1)
    for _ in range(60):
        sizes = rng.sample(range(0, 30), 4)
        counts = [rng.randrange(0, 4) for _ in sizes]
        budget = rng.randrange(0, 90)
        sums = {sum(s * n for s, n in zip(sizes, pick, strict=True))
                for pick in itertools.product(*[range(c + 1) for c in counts])}
        take = mixing.fit_budget(np.array(sizes), np.array(counts), budget)
        assert all(0 <= t <= c for t, c in zip(take, counts, strict=True))
        got = int(np.dot(take, sizes))
        assert got <= budget and got >= max(s for s in sums if s <= budget) - max(sizes)


def test_many_lengths_meet_the_budget_exactly():
    take = mixing.fit_budget(np.arange(1, 400), np.full(399, 50), 1_234_567)
    assert int(take @ np.arange(1, 400)) == 1_234_567


def test_very_long_documents_fit_in_little_memory():
    sizes = np.r_[np.arange(2, 4000, 2), 2_000_000]  # all even, so an odd budget is never met exactly
    tracemalloc.start()
    take = mixing.fit_budget(sizes, np.full(len(sizes), 3), 7_654_321)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert int(take @ sizes) == 7_654_320 and take.max() <= 3 and peak < 500e6


def test_targets_copies_and_odd_rows(spark):
    rng = random.Random(6)
    docs = [(i, rng.choice(["b", "a", "c", None, "a", "a"]), rng.choice([0, 1, 2, 3, 5, 8, 40]), "x") for i in range(900)]
    docs += [(None, "a", 4, "x"), (3, "b", 7, "y"), (3, "b", 7, "y")] + [(5000 + i, "a", 3, "copy") for i in range(500)]
    frame = spark.createDataFrame(docs, "doc_id bigint, source string, n int, target_text string")
    rows = mixing.mix(frame, "n").collect()
    assert sorted(map(str, ((r["doc_id"], r["source"], r["n"], r["target_text"]) for r in rows))) == sorted(map(str, docs))
    sizes, weight = {}, {"a": 3, "b": 1, "c": 2, None: 3}
    for _, source, n, _ in docs:
        sizes[source] = sizes.get(source, 0) + n
    want, free = {}, set(sizes)
    while True:  # share, stop at the cap, share again
        left = 1.5 * sum(sizes.values()) - sum(want.values())
        now = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if now[s] > 2 * sizes[s]}
        if not over:
            break
        want |= {s: 2.0 * sizes[s] for s in over}
        free -= over
    want |= now
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["n"] * r["copies"]
    assert all(abs(taken[s] - want[s]) <= 2 for s in sizes)
    again = mixing.mix(frame.repartition(3), "n").collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_empty_and_wordless_tables(spark):
    frame = spark.createDataFrame([(1, "a", 0)], "doc_id bigint, source string, n int")
    assert [r["target"] for r in mixing.mix(frame, "n").collect()] == [0.0]
    assert mixing.mix(frame.limit(0), "n").collect() == []
