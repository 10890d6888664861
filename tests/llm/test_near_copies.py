import random
import re

import numpy as np
import pytest
import xxhash

from pagewise.llm import near_copies


def plain(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_version(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "One", "One two\x0bTHREE", "É x\x1fy  　 z É", "w " * 2000] + [
        " ".join(rng.choices("abcdeFGH", k=n)) for n in (3, 4, 5, 260, 900)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", near_copies.fingerprint())
    assert {r[0]: r[1] % 2 ** 64 for r in rows.collect()} == {i: plain(t) for i, t in enumerate(texts)}


def flipped(rng, value, bits):
    for bit in rng.sample(range(64), bits):
        value ^= 1 << bit
    return value


@pytest.mark.parametrize("shard_rows", [10 ** 6, 200])
def test_groups_equal_brute_force(spark, shard_rows):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(900)]
    for _ in range(1500):  # chains of near prints, repeats included
        prints.append(flipped(rng, rng.choice(prints[:300] + prints[900:]), rng.randrange(0, 6)))
    centre = rng.getrandbits(64)
    prints += [flipped(rng, centre, rng.randrange(0, 3)) for _ in range(1200)] + [0, 0, 1]
    rng.shuffle(prints)
    values = np.array(prints, np.uint64)
    label = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    while True:
        new = np.where(near, label, len(values)).min(1)
        if (new == label).all():
            break
        label = new
    rows = [(i, int(v)) for i, v in enumerate(values.view(np.int64))]
    frame = spark.createDataFrame([*rows, (None, rows[5][1])], "doc_id bigint, print bigint")
    got = {r["doc_id"]: r["component_id"] for r in near_copies.groups(frame, shard_rows=shard_rows).collect()}
    assert got.pop(None) == label[5]
    assert got == dict(enumerate(label.tolist()))


def test_empty_table(spark):
    assert near_copies.groups(spark.createDataFrame([], "doc_id bigint, print bigint")).collect() == []
