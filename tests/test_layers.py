import random

from pagewise.operators.layers import FEW, layers


def found(spark, nodes, references):
    got = layers(spark.createDataFrame([(n,) for n in nodes], "node bigint"),
                 spark.createDataFrame(references, "node bigint, target bigint")).collect()
    assert len(got) == len(nodes)
    return {row["node"]: (row["layer"], row["missing"]) for row in got}


def plain(nodes, references):
    """Layers found one after another, as long as there are nodes whose targets all have one."""
    targets = {n: {t for m, t in references if m == n} for n in nodes}
    layer, before = {}, -1
    while len(layer) > before:
        before = len(layer)
        layer |= {n: max((layer[t] + 1 for t in ts), default=0) for n, ts in targets.items() if n not in layer and ts <= layer.keys()}
    return {n: (layer.get(n), not targets[n] <= set(nodes)) for n in nodes}


def test_long_chain(spark):
    ids = list(range(10_000))
    random.Random(3).shuffle(ids)
    got = found(spark, ids, list(zip(ids[1:], ids, strict=False)))
    assert got == {n: (i, False) for i, n in enumerate(ids)}


def test_equals_a_plain_version_on_random_graphs(spark):
    rng = random.Random(8)
    for share in (0.0, 0.03):
        # mostly downwards, a few upwards (circles), to missing nodes or to null
        references = [(n, rng.randrange(n) if rng.random() >= share else rng.choice([rng.randrange(120), 500, None]))
                      for n in range(1, 120) for _ in range(rng.randrange(4))]
        assert found(spark, range(120), references + references[:5]) == plain(range(120), references)


def test_circles_of_any_length_and_nodes_with_many_references(spark):
    many = FEW + 5
    ring = [(i, (i + 1) % 7) for i in range(7)] + [(10, 10), (11, 3), (12, 11)]
    # two storeys where each node refers to all of the one below, and the same closed to a circle
    wide = [(100 * s + i, 100 * (s - 1) + j) for s in (2, 3, 4) for i in range(many) for j in range(many)]
    closed = [(n + 1000, t + 1000) for n, t in wide] + [(1100, 1400)]
    references = ring + wide + closed
    nodes = sorted({n for pair in references for n in pair})
    assert found(spark, nodes, references) == plain(nodes, references)


def test_no_references_and_no_nodes(spark):
    assert found(spark, [1, 2], []) == {1: (0, False), 2: (0, False)}
    assert found(spark, [], []) == {}
