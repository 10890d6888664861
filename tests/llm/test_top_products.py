import numpy as np
import pytest

from pagewise.llm.top_products import search, top_products


def brute(rows, k, step):
    best = {}
    for q, u in rows:
        if q % step:
            continue
        pairs = {}
        for v, w in rows:
            if v != q and len(w) == len(u):
                score = sum(a * b for a, b in zip(u, w, strict=True))
                pairs[v] = max(score, pairs.get(v, score))
        best[q] = sorted(((s, v) for v, s in pairs.items()), key=lambda x: (-x[0], x[1]))[:k]
    return {(q, n + 1, v, s) for q, found in best.items() for n, (s, v) in enumerate(found)}


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_pruned_search_is_exact(spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = np.floor(100 * rng.lognormal(0, 1, (5000, 1)) * (
        centres[rng.integers(0, 6, 5000)] + spread * rng.normal(size=(5000, 8)))).astype(np.int64)
    vectors[100:900] = vectors[7]  # many ties
    ids = rng.permutation(5000)
    ask = np.arange(0, 5000, 97)
    q, score, found = search(vectors[ask], ids[ask], vectors, ids, 5)
    product = vectors[ask] @ vectors.T
    for n in range(len(ask)):
        row = sorted((-int(s), int(i)) for s, i in zip(product[n], ids, strict=True) if i != ids[ask[n]])[:5]
        assert row == [(-int(s), int(i)) for s, i in zip(score[q == n], found[q == n], strict=True)]


def test_odd_rows_over_several_slices_and_blocks(spark):
    rng = np.random.default_rng(8)
    rows = [(int(i), [int(x) for x in rng.integers(-9, 9, 3)]) for i in range(120)]
    rows += [(200, [0, 0, 0]), (201, [1, 2]), (205, [5, 5]), (210, []), (215, []), (3, [8, 8, 8]), rows[10], rows[11]]
    frame = spark.createDataFrame([*rows, (300, None), (305, [1, None, 2]), (None, [1, 1, 1])],
                                  "vec_id bigint, vector array<bigint>")
    got = top_products(frame, "vec_id % 5 = 0", k=4, slice_rows=40, block_rows=10).collect()
    assert {tuple(r) for r in got} == brute(rows, 4, 5) and len(got) == len(brute(rows, 4, 5))


def test_products_beyond_floats_and_empty_table(spark):
    big = 2 ** 40
    rows = [(0, [big, 1]), (1, [big, 3]), (2, [big, 2]), (5, [-big, 2])]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    limit = 2 ** 63 - 1
    got = {tuple(r) for r in top_products(frame, "vec_id = 0", k=2).collect()}
    assert got == {(0, 1, 1, limit), (0, 2, 2, limit)}
    assert top_products(frame.limit(0), "vec_id = 0").collect() == []
