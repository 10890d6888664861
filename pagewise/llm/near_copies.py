"""Near-duplicate documents: SimHash fingerprints linked through vantage-point trees.

Fingerprints that differ in at most ``most`` bits are linked, and documents
joined by links form a group.  The 64 bits are read as three parts.  If two
fingerprints differ in few bits, some part differs in a third of them at most,
so each part has a tree of its own with that small search radius.

A tree node halves its fingerprints by their Hamming distance from a vantage
point.  By the triangle inequality two near fingerprints have nearly the same
distance, so only those in a thin ring at the boundary go to both halves.  The
top of each tree, fitted on a bounded sample, deals fingerprints into shards;
each shard grows its tree further and compares what shares a leaf exactly.  The
sample shapes the shards only: no near pair can be missed.

Equal fingerprints are one point.  A leaf links each point to the smallest one
it is joined with, so a large group of copies gives links in proportion to its
size, never all its pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.text import as_bytes
from pagewise.operators.components import connected_components
from pagewise.sinks.tables import materialize

SEED = 42
# the three parts of a fingerprint as bit masks
PARTS = tuple(np.uint64(((1 << width) - 1) << start) for start, width in ((0, 22), (22, 21), (43, 21)))
LEAF = 256
SHARD_ROWS = 65_536
SAMPLE = 8192


def simhash(text: bytes, size: int = 4) -> int:
    """Signed 64-bit fingerprint of the word shingles of a text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1][:max(1, len(words) - size + 1)].tolist()
    ends = ends[min(size, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 64):
        bits = np.unpackbits(hashes[at:at + 255 * 64].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for low in range(0, len(bits), 255):  # sums of 255 bits fit in a byte
            ones += bits[low:low + 255].sum(0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column = "text", size: int = 4) -> Column:
    """Column with the fingerprint, a bigint, of a text column; null counts as empty."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text, size) for text in texts.to_pylist()], pa.int64())

    return prints(as_bytes(text))


def _distance(points: np.ndarray, vantage, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & mask)


@dataclass(frozen=True)
class Shards:
    """The top of each part's tree: vantage points and boundaries (part, node) of complete binary trees."""

    vantage: np.ndarray
    boundary: np.ndarray
    depth: int
    radius: int

    def deal(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, shard) for every shard that can hold a neighbour of the row."""
        rows, shards = [], []
        for part, mask in enumerate(PARTS):
            row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                away = _distance(points[row], self.vantage[part, node], mask).astype(np.int64)
                edge = self.boundary[part, node]
                near, far = away <= edge + self.radius, away > edge
                row, node = np.r_[row[near], row[far]], np.r_[2 * node[near] + 1, 2 * node[far] + 2]
            rows.append(row)
            shards.append((node - (2 ** self.depth - 1)) * len(PARTS) + part)
        return np.concatenate(rows), np.concatenate(shards)


def fit_shards(sample: np.ndarray, total: int, most: int, shard_rows: int = SHARD_ROWS) -> Shards:
    """Trees deep enough that a shard gets about ``shard_rows`` of ``total`` fingerprints."""
    depth = int(np.ceil(max(0.0, np.log2(max(1, total) / shard_rows)) * 1.3))
    vantage = np.zeros((len(PARTS), 2 ** depth), np.uint64)
    boundary = np.full((len(PARTS), 2 ** depth), 64, np.int64)
    for part, mask in enumerate(PARTS):
        held = {0: sample}
        for node in range(2 ** depth - 1):
            here = held.pop(node)
            if len(here):
                vantage[part, node] = here[len(here) // 2]
                away = _distance(here, vantage[part, node], mask)
                boundary[part, node] = int(np.median(away))
                held[2 * node + 1], held[2 * node + 2] = here[away <= np.median(away)], here[away > np.median(away)]
            else:
                held[2 * node + 1] = held[2 * node + 2] = here
    return Shards(vantage, boundary, depth, most // len(PARTS))


def _joined(points: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id that has a neighbour among the points, with the smallest id it is joined to here."""
    order = np.argsort(ids)
    points, ids = points[order], ids[order]
    label = np.arange(len(points))
    while True:
        before = label.copy()
        for at in range(0, len(points), LEAF):
            near = np.bitwise_count(points[at:at + LEAF, None] ^ points) <= most
            label[at:at + LEAF] = np.where(near, label, len(points)).min(1)
        label = label[label]
        if (label == before).all():
            break
    moved = label != np.arange(len(points))
    return ids[moved], ids[label[moved]]


def link(points: np.ndarray, ids: np.ndarray, mask: np.uint64, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all points within ``most`` bits which differ in a third of that at most under ``mask``."""
    radius, left, right = most // len(PARTS), [], []
    rng = np.random.default_rng(len(points))
    waiting = [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) > LEAF:
            away = _distance(points[rows], points[rows[rng.integers(len(rows))]], mask).astype(np.int64)
            edge = np.median(away) - (np.median(away) == away.max())
            near, far = rows[away <= edge + radius], rows[away > edge]
            if max(len(near), len(far)) < 0.95 * len(rows):
                waiting += [near, far]
                continue
        a, b = _joined(points[rows], ids[rows], most)
        left.append(a)
        right.append(b)
    return (np.concatenate(left), np.concatenate(right)) if left else (ids[:0], ids[:0])


def links(points: DataFrame, most: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(a, b) ids that join all of ``points`` (id, print; both distinct) within ``most`` differing bits."""
    some = points.orderBy(F.xxhash64("print")).limit(SAMPLE).select("print").toPandas()["print"]
    shards = fit_shards(some.to_numpy(np.int64).view(np.uint64), points.count(), most, shard_rows)

    def deal(batches):
        for batch in batches:
            prints = batch["print"].to_numpy()
            row, shard = shards.deal(prints.view(np.uint64))
            yield pa.record_batch({"shard": shard, "id": batch["id"].to_numpy()[row], "print": prints[row]})

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        prints = table["print"].to_numpy().view(np.uint64)
        a, b = link(prints, table["id"].to_numpy(), PARTS[key[0].as_py() % len(PARTS)], most)
        return pa.table({"a": a, "b": b})

    return (points.select("id", "print").mapInArrow(deal, "shard bigint, id bigint, print bigint")
            .groupBy("shard").applyInArrow(join, "a bigint, b bigint"))


def groups(prints: DataFrame, most: int = 4, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``prints`` (doc_id, print).

    component_id is the smallest doc_id reachable through links.  A row without
    an id takes part through the rows that share its fingerprint; its component
    is null where there are none.
    """
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "fingerprints")
    found = connected_components(links(first.where("id IS NOT NULL"), most, shard_rows))
    grouped = (first.join(found, first["id"] == found["node"], "left")
               .select(F.col("print").alias("_print"), F.coalesce("component", "id").alias("component_id")))
    return prints.join(grouped, prints["print"] == F.col("_print")).select("doc_id", "print", "component_id")
