"""Toxicity scores from averaged subword embeddings.

A text is a bag of hashed character n-grams taken inside its words, word ends
included.  The n-gram embeddings of a bag are averaged and a linear softmax on
the average gives the probability of toxicity; embeddings and softmax are
trained together.  A misspelt or inflected word that training never saw still
shares most n-grams, and so most of its vector, with the forms it did see.

A long text is cut into passages of about ``PASSAGE`` bytes at word ends, all
of them scored, and the text is as toxic as its most toxic passage: averaged
over a whole book, a few abusive lines would vanish.  Training starts with
whole bags and then goes on with the passage of each text that scores highest.

Null and empty texts have no n-grams and get the score of an empty bag.
Without any labelled text nothing is toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.text import as_bytes

SIZES = (4, 5, 6)
BUCKET_BITS = 20
PASSAGE = 2048
_SLICE = 1 << 16
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(raw: np.ndarray, count: int):
    """For each of SIZES: buckets of the n-grams that start at the first ``count`` bytes, and which have no space inside."""
    space = raw == 32
    wide = raw.astype(np.uint64)
    code, inside, done = np.zeros(count, np.uint64), np.zeros(count, bool), 0
    for n in SIZES:
        for i in range(done, n):
            code = (code << np.uint64(8)) | wide[i:i + count]
        for i in range(max(1, done - 1), n - 1):
            inside = inside | space[i:i + count]
        done = n
        yield ((code * _MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), ~inside


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as one array of bytes with spaces between and after; start and text number of each passage."""
    sizes = np.array([len(t) + 1 for t in texts])
    parts = np.maximum(1, np.round(sizes / PASSAGE).astype(np.int64))
    text = np.repeat(np.arange(len(texts)), parts)
    first = np.cumsum(parts) - parts
    starts = (np.cumsum(sizes) - sizes)[text] + (np.arange(len(text)) - first[text]) * sizes[text] // parts[text]
    raw = np.frombuffer(b" " + b" ".join(texts).lower() + b" " * max(SIZES), np.uint8)
    return np.where(_SPACE[raw], np.uint8(32), raw), starts, text


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: each bucket's embedding seen through the softmax, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of toxicity of each text's most toxic passage."""
        raw, starts, text = _joined(texts)
        total = len(raw) - max(SIZES)
        value, count = np.zeros(total, np.float32), np.zeros(total, np.int8)
        for at in range(0, total, _SLICE):
            size = min(_SLICE, total - at)
            for bucket, valid in _ngrams(raw[at:at + size + max(SIZES)], size):
                value[at:at + size] += self.weights[bucket] * valid
                count[at:at + size] += valid
        n = np.add.reduceat(count, starts, dtype=np.int64)
        logit = np.add.reduceat(value, starts, dtype=np.float64) / np.maximum(n, 1) + self.bias
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        return 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(logit, first), -50, 50)))


def _bags(text: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each passage with their shares of its n-grams."""
    raw, starts, _ = _joined([text])
    found = list(_ngrams(raw, len(raw) - max(SIZES)))
    bags = []
    for a, b in zip(starts, [*starts[1:], None], strict=True):
        buckets, counts = np.unique(np.concatenate([x[a:b][ok[a:b]] for x, ok in found]), return_counts=True)
        bags.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    return bags


def fit(texts: list[bytes], labels: list[int], dim: int = 8, steps: int = 20_000, rate: float = 1.0,
        seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together, text by text, with Adagrad steps."""
    if not texts:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -5.0)
    rng = np.random.default_rng(seed)
    table = (rng.random((1 << BUCKET_BITS, dim), np.float32) - 0.5) / dim
    table_sq = np.full(1 << BUCKET_BITS, 1e-4, np.float32)
    soft, bias = rng.standard_normal(dim).astype(np.float32), 0.0
    soft_sq, bias_sq = 1.0, 1.0
    bags = [_bags(text) for text in texts]
    for _ in range(max(4, round(steps / len(bags)))):
        for i in rng.permutation(len(bags)):
            means = [share @ table[rows] for rows, share in bags[i]]
            best = int(np.argmax([mean @ soft for mean in means]))
            (rows, share), mean = bags[i][best], means[best]
            error = float(1 / (1 + np.exp(-np.clip(mean @ soft + bias, -50, 50))) - labels[i])
            pull = error * share
            table_sq[rows] += pull ** 2
            table[rows] -= (rate * pull / np.sqrt(table_sq[rows]))[:, None] * soft
            soft_sq += error ** 2 * float(mean @ mean)
            soft -= np.float32(0.1 * rate * error / np.sqrt(soft_sq)) * mean
            bias_sq += error ** 2
            bias -= rate * error / np.sqrt(bias_sq)
    return ToxicityModel((table @ soft).astype(np.float32), bias)


def train(docs: DataFrame, labels: DataFrame, toxic: int = 1000, clean: int = 2000) -> ToxicityModel:
    """Fit on at most ``toxic`` and ``clean`` labelled texts, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); an id labelled both ways counts as
    toxic.  Only the chosen texts come to the driver.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = None
    for label, most in ((1, toxic), (0, clean)):
        some = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = some if chosen is None else chosen.unionByName(some)
    # at most toxic + clean rows of two numbers
    rows = (docs.select("doc_id", as_bytes("text").alias("text")).join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow())
    labels = rows["toxic"].to_numpy()
    # two clean texts for each toxic one, so that rare toxic texts still weigh
    kept = np.flatnonzero((labels == 1) | (np.cumsum(labels == 0) <= max(100, 2 * labels.sum())))
    return fit(rows["text"].take(kept).to_pylist(), labels[kept].tolist())


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Column with the score, from 0 to 1, of a text column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()) if len(texts) else [], pa.float64())

    return score(as_bytes(text))
