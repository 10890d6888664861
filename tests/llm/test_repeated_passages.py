import random
import re

import numpy as np
import pytest

from pagewise.llm import fm_index, repeated_passages


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    symbols = np.r_[rng.integers(1, 6, 399), 0]
    values = rng.integers(0, 99, 400)
    index = fm_index.FMIndex(symbols, values, 8)
    for _ in range(200):
        at = int(rng.integers(0, 391))
        pattern = symbols[at:at + int(rng.integers(1, 8))]
        low, high = np.array([0]), np.array([400])
        for s in pattern[::-1]:
            low, high = index.extend(np.array([s]), low, high)
        places = [i for i in range(401 - len(pattern)) if (symbols[i:i + len(pattern)] == pattern).all()]
        assert high[0] - low[0] == len(places) and index.smallest(low, high)[0] == values[places].min()


def plain(docs):
    windows = {}
    split = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in docs]
    for d, words in split:
        for i in range(len(words) - 49 if d is not None else 0):
            w = tuple(words[i:i + 50])
            windows[w] = min(d, windows.get(w, d))
    found = []
    for d, words in split:
        gone = {j for i in range(len(words) - 49) if d is not None and windows[tuple(words[i:i + 50])] < d for j in range(i, i + 50)}
        found.append((d, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(found, key=str)


@pytest.mark.parametrize("common", [repeated_passages.COMMON, 12, 0])
def test_equals_brute_force(spark, common):
    rng = random.Random(7)

    def fresh(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    shared = [fresh(n) for n in (49, 50, 51, 70, 130, 300)] + [["la"] * 120, ["a", "b"] * 60]
    docs = []
    for i in range(160):
        words = []
        for _ in range(rng.randrange(0, 5)):
            piece = rng.choice(shared)
            a, b = sorted((rng.choice([0, 0, rng.randrange(len(piece))]), rng.choice([len(piece), rng.randrange(len(piece))])))
            words += piece[a:b] + fresh(rng.choice([0, 1, 3, 60]))
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    docs += [(7, docs[9][1]), (8, docs[8][1]), (None, docs[20][1]), (500, None), (501, "é"), (-3, docs[30][1])]
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = [(r[0], r[1], r[2], bytes(r[3]).decode()) for r in repeated_passages.without_repeats(frame, common).collect()]
    assert sorted(got, key=str) == plain(docs)


def test_nothing_to_remove(spark):
    frame = spark.createDataFrame([(1, "one two")], "doc_id bigint, text string")
    assert [tuple(r)[:3] for r in repeated_passages.without_repeats(frame).collect()] == [(1, 2, 0)]
    assert repeated_passages.without_repeats(frame.limit(0)).collect() == []


def test_common_passage_fits_any_task(spark, monkeypatch):
    search = repeated_passages.covered

    def bounded(contents, owner, ask):
        assert len(contents) <= 1000
        return search(contents, owner, ask)

    monkeypatch.setattr(repeated_passages, "covered", bounded)
    passage = " ".join(f"w{i}" for i in range(60))
    frame = spark.createDataFrame([(i, f"a{i} {passage} b{i}") for i in range(1200)], "doc_id bigint, text string")
    removed = {r["doc_id"]: r["n_removed"] for r in repeated_passages.without_repeats(frame).collect()}
    assert removed == {i: 60 * (i > 0) for i in range(1200)}
