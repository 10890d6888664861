"""Quality rules: fixed limits, and an isolation forest on the statistics the rules use.

Random trees split the rule statistics of a bounded sample of good labelled
documents at random points.  A document unlike them ends up alone after few
splits, so a short mean path marks an anomaly.  The score above which a
document is dropped is set on all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.text import as_bytes
from pagewise.sinks.tables import materialize

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
BINS = 1000


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three consecutive words that occur twice or more."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
    pairs = ids[:-1] * len(known) + ids[1:]
    if len(known) ** 3 >= 2 ** 63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, at, times = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again = times[at] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:shift + len(again)] |= again
    return int(inside.sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """COUNTS of one text; lines and words as the rules see them."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def holding(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    return (len(words), len(b"".join(words).decode("utf-8", "replace")), holding(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), holding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), holding(b"!?"))


def statistics(text: str | Column = "text") -> Column:
    """Column with a struct of COUNTS for a text column; all are 0 for null."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        rows = np.array([count_text(text) for text in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(COUNTS))], list(COUNTS))

    return count(as_bytes(text))


def features(counts: np.ndarray) -> np.ndarray:
    """Shares and means that don't depend on a text's length, from rows of COUNTS."""
    n, chars, symbols, dup_lines, repeats, lines, capitals, marks = counts.astype(float).T
    words = np.maximum(n, 1)
    return np.stack([chars / words, symbols / words, dup_lines / np.maximum(lines, 1), repeats / words,
                     capitals / np.maximum(chars, 1), marks / words], 1)


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees as arrays (tree, node): the axis and point of each split, and path lengths at the leaves."""

    axis: np.ndarray
    point: np.ndarray
    path: np.ndarray
    typical: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, near 1 for short paths and under 0.5 for usual ones."""
        total = np.zeros(len(rows))
        for axis, point, path in zip(self.axis, self.point, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(path)))):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), axis[node]] > point[node])
            total += path[node - len(axis)]
        return 2.0 ** (-total / len(self.axis) / self.typical)


def _mean_path(n: int) -> float:
    """Mean path of a failed search in a binary tree of n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649 if n > 2 else 0.5) - 2 * (n - 1) / n


def grow(rows: np.ndarray, trees: int = 100, size: int = 256, seed: int = 7) -> IsolationForest:
    """Isolate random subsamples of ``size`` rows; splits may fall a little outside the rows seen."""
    rng = np.random.default_rng(seed)
    depth = max(1, int(np.ceil(np.log2(max(2, min(size, len(rows)))))))
    axis, point = np.zeros((trees, 2 ** depth - 1), np.int64), np.zeros((trees, 2 ** depth - 1))
    path = np.zeros((trees, 2 ** depth))
    low, high = rows.min(0), rows.max(0)
    room = 0.1 * (high - low) + 1e-3
    for tree in range(trees):
        nodes = {0: (rows[rng.choice(len(rows), min(size, len(rows)), replace=False)], low - room, high + room, 0)}
        for node in range(2 ** (depth + 1) - 1):
            here, a, b, length = nodes.pop(node)
            if node >= 2 ** depth - 1:
                path[tree, node - 2 ** depth + 1] = length + _mean_path(len(here))
                continue
            split = int(rng.integers(rows.shape[1]))
            at = rng.uniform(a[split], b[split])
            axis[tree, node], point[tree, node] = split, at
            right = here[:, split] > at
            grown = length + (len(here) > 1)
            upper, lower = b.copy(), a.copy()
            upper[split] = lower[split] = at
            nodes[2 * node + 1], nodes[2 * node + 2] = (here[~right], a, upper, grown), (here[right], lower, b, grown)
    return IsolationForest(axis, point, path, max(_mean_path(min(size, len(rows))), 1.0))


def base_failed() -> Column:
    """Whether the fixed limits drop a document: too short, or mostly repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def threshold(scores: DataFrame, good_weight: float = 5.0) -> float:
    """The anomaly score above which documents are dropped, from all rows of (score, quality).

    Of BINS equal steps it is the one with the least share of good rows dropped,
    which weighs ``good_weight`` times, and of bad rows kept.
    """
    step = F.least(F.floor(F.col("score") * BINS), F.lit(BINS - 1)).cast("int").alias("step")
    # two counts for each of BINS steps
    rows = scores.groupBy(step).agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).collect()
    good, bad = np.zeros(BINS), np.zeros(BINS)
    for at, n_good, n_bad in rows:
        good[at], bad[at] = n_good, n_bad
    if not bad.sum():
        return 1.0
    dropped = 1 - np.cumsum(good) / max(1, good.sum())
    kept = np.cumsum(bad) / bad.sum()
    cost = good_weight * dropped + kept
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    return float(best[len(best) // 2] + 1) / BINS


def judge(docs: DataFrame, labels: DataFrame, sample: int = 5000) -> DataFrame:
    """(doc_id, *COUNTS, base_failed, score, kept) for every document.

    ``labels`` has doc_id and quality (1 good, 0 bad; an id with both counts as
    bad).  The forest sees at most ``sample`` good documents, chosen by a hash
    of their ids; the threshold comes from all labelled ones.  Without good
    labelled documents only the fixed limits decide.
    """
    counted = materialize(docs.select("doc_id", statistics().alias("s")).select("doc_id", "s.*"), "rule-statistics")
    rows = counted.withColumn("base_failed", base_failed())
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = rows.where("NOT base_failed").join(known, "doc_id")
    usual = labelled.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(*COUNTS).toPandas()
    if usual.empty:
        return rows.select("doc_id", *COUNTS, "base_failed", F.lit(0.0).alias("score"), (~F.col("base_failed")).alias("kept"))
    forest = grow(features(usual.to_numpy()))

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(forest.scores(features(np.stack([c.to_numpy() for c in columns], 1))))

    scored = rows.withColumn("score", score(*COUNTS))
    most = threshold(labelled.withColumn("score", score(*COUNTS)))
    return scored.select("doc_id", *COUNTS, "base_failed", "score", (~F.col("base_failed") & (F.col("score") < most)).alias("kept"))
