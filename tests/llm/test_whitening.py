import os

import numpy as np
import pytest

from pagewise.llm import queries, whitening


def _scatter(rows):
    centred = rows - rows.mean(0)
    return centred.T @ centred


@pytest.mark.parametrize("size, count, repeats", [(1, 9, 1), (2, 1, 1), (6, 6, 3), (12, 5, 1), (20, 400, 2)])
def test_updates_and_merges_equal_a_whole_decomposition(size, count, repeats):
    rng = np.random.default_rng(size)
    rows = np.repeat(np.floor(rng.normal(size=(count, size)) * np.linspace(1, 50, size)).astype(np.int64), repeats, 0)
    whole = whitening.Spectrum.empty(size)
    for block in np.array_split(rows, min(5, len(rows))):
        part = whitening.Spectrum.empty(size)
        part.add_vectors(block[:1])
        if len(block) > 1:
            part.add_vectors(block[1:])
        whole.merge(part)
    expected = _scatter(rows)
    scale = max(1.0, np.abs(expected).max())
    assert whole.n == len(rows) and (whole.sums == rows.sum(0)).all()
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T / scale, expected / scale, atol=1e-12)
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(size), atol=1e-12)


def test_updates_along_and_across_repeated_eigenvalues():
    values, vectors, total = np.zeros(4), np.eye(4), np.zeros((4, 4))
    for row in np.array([[2.0, 0, 0, 0], [0, 2, 0, 0], [0, 0, 2, 0], [1, 1, 1, 0], [0, 0, 0, 0], [1e-9, 0, 0, 1], [3, 3, 3, 3]]):
        values, vectors = whitening.rank_one_update(values, vectors, row)
        total += np.outer(row, row)
        assert np.allclose(vectors * values @ vectors.T, total, atol=1e-13)
        assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitened_table_equals_a_direct_decomposition(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = queries.whitened_vectors(spark, folder).toPandas().sort_values(["vec_id", "component"], kind="stable")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding IS NOT NULL").orderBy("vec_id").toPandas()
    steps = np.floor(np.array(table["embedding"].tolist()).astype(float) * 256).astype(np.int64)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, vectors = np.linalg.eigh(_scatter(distinct) / n)
    assert len(got) == 4 * len(steps) and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    for component in range(1, 5):
        rows = got[got["component"] == component]
        white = (steps - sums / n) @ vectors[:, -component] / np.sqrt(values[-component])
        sign = np.sign(white @ rows["whitened"].to_numpy())
        assert np.allclose(np.sort(sign * rows["whitened"]), np.sort(white), atol=1e-9)
        assert sorted(rows["deviation"]) == sorted(((n * steps - sums) ** 2).sum(1))
        assert np.allclose(rows["explained"], values[-component] / values.sum())


def test_few_uneven_equal_and_no_vectors(spark):
    def white(rows):
        vectors, size = whitening.padded(spark.createDataFrame([(row,) for row in rows], "vector array<bigint>"))
        model, error = whitening.fit(vectors, size)
        return model, error, np.array([row[0] for row in vectors.select(whitening.whitened(model)).collect()])

    model, error, found = white([[3, 1], [3], [], [3, 1]])
    assert model.n == 3 and found.shape == (4, 2) and error < 1e-12 and np.allclose(found[0], found[3])
    model, error, found = white([[5, 5, 5]] * 3)
    assert model.n == 1 and error == 0 and (found == 0).all() and model.explained == [0, 0, 0]
    model, error, found = white([])
    assert model.n == 0 and error == 0 and len(found) == 0
