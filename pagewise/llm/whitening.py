"""Whitening of vectors: rotate and scale them so that their leading components vary alike and independently.

The eigendecomposition of the covariance is built up incrementally.  Each task
keeps the spectrum of the vectors it has seen and takes in new ones as rank-one
updates, centred on the way: the new eigenvalues solve a secular equation, and
those that an update doesn't touch are deflated, that is left out of it.  A
batch of many vectors is first turned into as few rows with the same scatter,
so the number of updates follows the batches and not the vectors.  Spectra of
different tasks combine in the same manner, eigenvector by eigenvector.

Rounding adds up over long chains of updates, so a last distributed pass
(Rayleigh-Ritz) measures the covariance exactly in the basis found and turns
the basis by what is left.

A task holds one batch and a few square matrices of the vectors' dimension.
Vectors shorter than the longest count as ending in zeros.  Components along
which nothing varies give 0, as every vector is at the mean there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.sinks.tables import materialize

FAN_IN = 16
_TINY = 8 * np.finfo(float).eps


def _merge_equal(values: np.ndarray, vectors: np.ndarray, parts: np.ndarray, least: float) -> None:
    """Turn the eigenvectors of each repeated eigenvalue so that the update touches only the last of them."""
    gap = _TINY * max(abs(values[-1]), least)
    for i in np.flatnonzero(np.diff(values) <= gap):
        size = np.hypot(parts[i], parts[i + 1])
        if size > 0:
            c, s = parts[i + 1] / size, parts[i] / size
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            parts[i], parts[i + 1] = 0.0, size


def _secular_roots(values: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """values[j] minus the i-th root of 1 + sum(squares / (values - x)) = 0, for all j and i.

    The i-th root lies between the i-th value and the next.  It is searched as
    the distance to the nearer of the two, which keeps close roots exact.
    With the nearer value's own term set apart, the equation reads distance =
    square / rest(distance), where rest only grows: each distance tried bounds
    the root from one side by itself and from the other by that quotient.
    """
    here = np.arange(len(values))
    width = np.diff(np.r_[values, values[-1] + squares.sum()])
    lower = 1 + (squares[:, None] / (values[:, None] - values - width / 2)).sum(0) > 0
    lower[-1] = True
    near, side = np.where(lower, here, here + 1), np.where(lower, 1.0, -1.0)
    apart, own = values[:, None] - values[near], squares[near]
    others = np.where(here[:, None] == near, 0.0, squares[:, None])
    low, high = np.zeros(len(values)), np.r_[width[:-1] / 2, width[-1]]
    for _ in range(200):
        distance = (low + high) / 2
        rest = side * (1 + (others / (apart - side * distance)).sum(0))
        bound = np.divide(own, rest, out=high.copy(), where=rest > 0)
        far = distance * rest > own
        low, high = np.where(far, np.maximum(low, bound), distance), np.where(far, distance, np.minimum(high, bound))
        if (high - low <= _TINY / 4 * high).all():
            break
    return apart - side * distance


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors after adding the product of ``row`` with itself."""
    parts = row @ vectors
    size = float(parts @ parts)
    if size == 0:
        return values, vectors
    vectors = vectors.copy()
    _merge_equal(values, vectors, parts, size)
    live = np.flatnonzero(np.abs(parts) > _TINY * np.sqrt(size))
    old, part = values[live], parts[live]
    apart = _secular_roots(old, part ** 2)
    # the update that has exactly these roots; its eigenvectors are orthogonal to rounding
    others = old[:, None] - old[None, :]
    np.fill_diagonal(others, 1.0)
    ratio = apart / np.where(others == 0, 1.0, others)
    part = np.copysign(np.sqrt(np.abs(np.prod(ratio, axis=1))), part)
    turn = part[:, None] / apart
    turn /= np.linalg.norm(turn, axis=0)
    values = values.copy()
    values[live] = old - np.diag(apart)
    vectors[:, live] = vectors[:, live] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Count and sums of vectors, and the eigendecomposition of their scatter around the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` vectors whose scatter around their own mean is that of ``rows``."""
        if self.n and n:
            shift = sums / n - self.sums / self.n
            rows = np.vstack([rows, shift * np.sqrt(self.n * n / (self.n + n))])
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_vectors(self, block: np.ndarray) -> None:
        sums = block.sum(0)
        centred = block - sums / len(block)
        self.add(len(block), sums, np.linalg.qr(centred, mode="r") if len(block) > block.shape[1] else centred)

    def merge(self, other: Spectrum) -> None:
        self.add(other.n, other.sums, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _combined(parts: DataFrame, merge: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> pa.Table:
    """Merge one row per task into one row, by FAN_IN tasks first, so that no task reads them all."""
    for tasks in (FAN_IN, 1):
        parts = parts.repartition(tasks).mapInArrow(merge, parts.schema)
    return parts.toArrow()


def spectrum(fit: DataFrame, size: int) -> Spectrum:
    """Spectrum of all rows of ``fit`` (vector array<bigint> of ``size`` elements)."""

    def row(found: Spectrum) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"n": pa.array([found.n], pa.int64()), "sums": [found.sums.tobytes()],
                                           "values": [found.values.tobytes()], "vectors": [found.vectors.tobytes()]})

    def read(part: dict) -> Spectrum:
        return Spectrum(part["n"], np.frombuffer(part["sums"], np.int64), np.frombuffer(part["values"]),
                        np.frombuffer(part["vectors"]).reshape(size, size))

    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for batch in batches:
            if batch.num_rows:
                found.add_vectors(_matrix(batch["vector"], size))
        if found.n:
            yield row(found)

    def of_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for batch in batches:
            for part in batch.to_pylist():
                found.merge(read(part))
        if found.n:
            yield row(found)

    parts = fit.select("vector").mapInArrow(of_vectors, "n bigint, sums binary, values binary, vectors binary")
    found = _combined(parts, of_spectra).to_pylist()
    return read(found[0]) if found else Spectrum.empty(size)


@dataclass(frozen=True)
class Whitening:
    """Mean and components of the fitted vectors; ``components`` has one unit column each, the widest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Share of the total variance that each component has."""
        return (self.variances / (self.total_variance or 1.0)).tolist()

    @property
    def scaled(self) -> np.ndarray:
        varies = self.variances > _TINY * self.total_variance
        return self.components * np.where(varies, 1 / np.sqrt(np.where(varies, self.variances, 1.0)), 0.0)


def refined(fit: DataFrame, found: Spectrum, components: int) -> Whitening:
    """Components from the exact covariance of ``fit`` in the basis that ``found`` has."""
    size = len(found.values)
    if not found.n:
        return Whitening(0, found.sums, np.zeros((size, components)), np.zeros(components), 0.0)
    basis, mean = np.linalg.qr(found.vectors[:, ::-1])[0], found.sums / found.n

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            turned = (_matrix(batch["vector"], size) - mean) @ basis
            total += turned.T @ turned
        yield pa.RecordBatch.from_pydict({"scatter": [total.tobytes()]})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size)
        for batch in batches:
            for part in batch["scatter"].to_pylist():
                total += np.frombuffer(part)
        yield pa.RecordBatch.from_pydict({"scatter": [total.tobytes()]})

    parts = _combined(fit.select("vector").mapInArrow(scatter, "scatter binary"), added)
    covariance = np.frombuffer(parts["scatter"][0].as_py()).reshape(size, size) / found.n
    variances, turn = np.linalg.eigh(covariance)
    wide = np.argsort(-variances, kind="stable")[:components]
    columns = basis @ turn[:, wide]
    columns *= np.sign(columns[np.abs(columns).argmax(0), np.arange(columns.shape[1])])
    return Whitening(found.n, found.sums, columns, np.maximum(variances[wide], 0.0), float(np.trace(covariance)))


def padded(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Vectors with zeros added up to the length of the longest, and that length."""
    least, most = vectors.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least != most:
        zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(most) - F.size("vector"))
        vectors = vectors.withColumn("vector", F.concat("vector", zeros))
    return vectors, most or 0


def fit(vectors: DataFrame, size: int, components: int = 4) -> tuple[Whitening, float]:
    """Learn from each distinct vector once; also how far the whitened covariance is from the identity."""
    distinct = materialize(vectors.select("vector").distinct(), "distinct-vectors")
    model = refined(distinct, spectrum(distinct, size), min(components, size))
    varying = [i for i, scale in enumerate(np.abs(model.scaled).max(0)) if scale > 0] if size else []
    if not varying:
        return model, 0.0
    white = distinct.select(whitened(model).alias("white"))
    pairs = [(i, j) for j in varying for i in varying if i <= j]
    found = white.agg(*[F.covar_pop(F.col("white")[i], F.col("white")[j]) for i, j in pairs]).first()
    return model, max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))


def whitened(model: Whitening, vector: str | Column = "vector") -> Column:
    """Column array<double> with the whitened components of a vector column."""
    size, width = model.components.shape

    @F.arrow_udf("array<double>")
    def projected(vectors: pa.Array) -> pa.Array:
        white = (_matrix(vectors, size) - model.sums / max(model.n, 1)) @ model.scaled
        return pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * width, white.ravel())

    return projected(vector)
