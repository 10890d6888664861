"""Word bigram model with Katz backoff: how probable each text is.

Words and pairs of neighbouring words are counted over every training text and
kept as tables.  A word after another has its Good-Turing discounted share of
what followed in training.  What the discounts save goes to words not seen
there, in proportion to their own frequency, with a weight per context that
makes all of them add up to one.  Words that training lacks count as one.

In a text each token stands once before and once after another.  So its score
is a sum over its tokens, as if every word were backed off to, plus a gain for
each pair that training has.  The parts of the most frequent ``WORDS`` words and
``PAIRS`` pairs are broadcast; all others are joined from their tables.  These
sizes decide what is joined, never a score.

Letters A-Z are lower-cased.  A text is its words and one end token, which also
stands before the first word.  A null text is an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.text import as_bytes
from pagewise.sinks.tables import materialize

WORDS = 1 << 20
PAIRS = 1 << 21
TURNS = 4
TASK_PAIRS = 1 << 20
SHARE_TOKENS = 1 << 21
STRETCH_TOKENS = 1 << 20
END = np.int64(xxhash.xxh3_64_intdigest(b"") - 2 ** 63)  # the empty word
_K = 5
_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd, so different keys stay different; the upper bits then depend on all others


def hashed(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's tokens, the end token last."""
    words = text.lower().split()
    words.append(b"")
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8")
    return (digests.astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing share that a pair seen r times keeps, by r from 0 to _K; a half less if counts are too few to tell."""
    n = np.r_[counts_of_counts[:_K + 2].astype(float), np.zeros(max(0, _K + 2 - len(counts_of_counts)))]
    kept = np.ones(_K + 1)
    common = (_K + 1) * n[_K + 1] / n[1] if n[1] else 1.0
    for r in range(1, _K + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common < 1 else 0.0
        kept[r] = share if 0 < share < 1 else (r - 0.5) / r
    return kept


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key among sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    order = np.argsort(wanted)  # searches in order stay in the processor's cache
    at = np.empty(len(wanted), np.int64)
    at[order] = np.minimum(np.searchsorted(keys, wanted[order]), len(keys) - 1)
    return at, keys[at] == wanted


def _pick(values: np.ndarray, at: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Values at the places found, 0 elsewhere."""
    return np.where(there, values[at], 0) if len(values) else np.zeros(len(at), values.dtype)


def _numbers(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each token, which is its place among ``words`` or else its hash; the place, and whether it has one."""
    at, there = _find(words, tokens)
    return np.where(there, at, tokens), at, there


def _before(numbers: np.ndarray, end: int) -> np.ndarray:
    """What stands before each token of texts in a row: each text ends with the end token."""
    return np.r_[end, numbers][:-1]


def _pair(first: Column | str, second: Column | str) -> Column:
    """One key for two word numbers, the same as ``_pairs`` gives."""
    return F.shiftleft(first, 32).bitwiseOR(F.shiftrightunsigned(first, 32)).bitwiseXOR(F.col(second))


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    bits = first.view(np.uint64)
    return ((bits << np.uint64(32)) | (bits >> np.uint64(32))).view(np.int64) ^ second


def _add_up(first: np.ndarray, second: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair once with the sum of its counts, in order of the spread keys, which come last."""
    key = _pairs(first, second).view(np.uint64) * _SPREAD
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    row = order[starts]
    return first[row], second[row], np.add.reduceat(n[order], starts) if len(n) else n, key[starts]


def _pair_counts(texts: DataFrame, word: np.ndarray, count: np.ndarray, tokens: int) -> DataFrame:
    """Pairs of neighbouring tokens as (first, second, second_n, n); second_n is 0 for words that are not at hand.

    Pairs are dealt out by key as arrays, not row by row.  There are as many
    shares as keep each within about ``SHARE_TOKENS`` pairs, and a frequent pair
    comes once from each stretch of text, so no share outgrows a task.
    """
    shares = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-tokens // SHARE_TOKENS))
    end = int(_numbers(word, np.array([END]))[0][0])

    def deal(found: list[np.ndarray]) -> pa.RecordBatch:
        token = _numbers(word, np.concatenate(found))[0]
        *columns, key = _add_up(_before(token, end), token, np.ones(len(token), np.int64))
        share = ((key >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int32)  # ascends with the key
        starts = np.flatnonzero(np.r_[True, share[1:] != share[:-1]])
        parts = [pa.array([part.tobytes() for part in np.split(column, starts[1:])], pa.binary()) for column in columns]
        return pa.record_batch([pa.array(share[starts]), *parts], ["share", "first", "second", "n"])

    def count_stretches(batches):
        found, size = [], 0
        for batch in batches:
            found += map(hashed, batch["text"].to_pylist())
            size += sum(map(len, found[len(found) - len(batch):]))
            if size >= STRETCH_TOKENS:
                yield deal(found)
                found, size = [], 0
        if size:
            yield deal(found)

    def add_shares(batches):
        parts = [[np.frombuffer(part, np.int64) for part in column.to_pylist()] for batch in batches for column in batch.columns[1:]]
        if parts:
            first, second, n, _ = _add_up(*[np.concatenate([part for column in parts[i::3] for part in column]) for i in range(3)])
            del parts
            there = (second >= 0) & (second < len(word))
            second_n = _pick(count, np.where(there, second, 0), there)
            for at in range(0, len(n), 1 << 17):
                yield pa.record_batch([pa.array(column[at:at + (1 << 17)]) for column in (first, second, second_n, n)],
                                      ["first", "second", "second_n", "n"])

    return (texts.mapInArrow(count_stretches, "share int, first binary, second binary, n binary").repartitionById(shares, F.col("share"))
            .mapInArrow(add_shares, "first bigint, second bigint, second_n bigint, n bigint"))


@dataclass(frozen=True)
class Model:
    """Arrays for lookups by binary search, and tables with what they lack."""

    tokens: int  # in training
    distinct: int
    unseen: int  # tokens expected to be new
    words: np.ndarray  # hashes of the most frequent words, sorted; a word's place is its number
    counts: np.ndarray  # of these words
    alone: np.ndarray  # log10 of their backed-off probability, with the backoff weight they give to what follows
    pairs: np.ndarray  # keys of the most frequent pairs, sorted
    gains: np.ndarray  # what log10 probability gains where the pair is known
    other_words: DataFrame  # word, n, alone
    other_pairs: DataFrame  # turn, pair, gain
    known_pairs: int  # in training, the most frequent included

    def smoothed(self, count: np.ndarray | Column) -> np.ndarray | Column:
        """Probability of a word by its count alone."""
        return (count + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))


def _rows_by_count(table: DataFrame) -> dict[int, int]:
    """How many rows of (.., n) have each count; counts from 65,536 up in steps of 0.02%, by the smallest of a step."""
    step = F.when(F.col("n") < 1 << 16, F.col("n")).otherwise(F.floor(4096 * F.log2("n")))  # at most 262,144 steps
    return {n: rows for _, n, rows in table.groupBy(step.alias("step")).agg(F.min("n"), F.count(F.lit(1))).collect()}


def _least_count(rows_by_count: dict[int, int], most: int) -> int:
    """The smallest count that at most ``most`` rows reach."""
    bound = 1 << 62
    for n, rows in sorted(rows_by_count.items(), reverse=True):
        most -= rows
        if most < 0:
            break
        bound = n
    return bound


def _sorted_table(rows: DataFrame) -> list[np.ndarray]:
    """Columns of a table of bounded size, sorted by the first."""
    table = rows.toArrow()
    columns = [column.to_numpy() for column in table.columns]
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


def train(docs: DataFrame, words: int = WORDS, pairs: int = PAIRS) -> Model:
    """Count all texts of ``docs`` (text) and fit the model."""
    texts = docs.select(as_bytes("text").alias("text"))

    def count_words(batches):
        for batch in batches:
            found = [hashed(text) for text in batch["text"].to_pylist()]
            word, n = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.int64),) * 2
            yield pa.record_batch({"word": word, "n": n})

    table = materialize(texts.mapInArrow(count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")),
                        "word-counts")
    tokens, distinct, once = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()
    unseen = max(1, once)  # as many tokens as words seen once are expected to be new
    total = float(tokens + unseen)
    word, count = _sorted_table(table.where(F.col("n") >= _least_count(_rows_by_count(table), words)).select("word", "n"))

    # pairs are stored by the turn in which texts look them up, those with a word that is not at hand under later numbers:
    # one column for both, as rows sort faster by one than by two
    near = F.col("first").between(0, len(word) - 1)
    turn = F.pmod(_pair("first", "second"), F.lit(TURNS)) + F.when(near & (F.col("second_n") > 0), 0).otherwise(TURNS)
    stored = materialize(_pair_counts(texts, word, count, int(tokens)).withColumn("turn", turn.cast("int")), "pair-counts", ["turn"])
    rows_by_count = _rows_by_count(stored)
    few = np.array([rows_by_count.get(times, 0) for times in range(_K + 2)], float)
    kept = F.col("n") * F.when(F.col("n") > _K, 1.0).otherwise(
        F.get(F.array(*map(F.lit, discounts(few).tolist())), F.least("n", F.lit(_K)).cast("int")))
    bound = _least_count(rows_by_count, pairs)
    others = table.select(F.col("word").alias("second"), F.col("n").alias("second_n"))

    common = stored.where(F.col("turn") < TURNS).withColumn("kept", kept)
    rare = stored.where(F.col("turn") >= TURNS).withColumn("kept", kept).withColumn("turn", F.col("turn") - TURNS)
    rare = rare.where("second_n > 0").unionByName(rare.where("second_n = 0").drop("second_n").join(others, "second"))

    # every token is followed by one, so these sums of n are the words' counts
    sums = common.unionByName(rare).groupBy("first").agg(*[F.sum(c).alias(c) for c in ("n", "kept", "second_n")])
    full = F.col("kept") > (1 - 1e-9) * F.col("n")  # nothing left for other words: make room for one more token
    given = F.when(full, F.col("n") / (F.col("n") + 1)).otherwise(F.col("kept") / F.col("n"))
    weight = F.log10((1 - F.col("given")) * total / (total - F.col("second_n")))
    contexts = materialize(sums.withColumn("given", given).select(
        F.col("first").alias("word"), "n", (weight + F.log10(F.col("n") / total)).alias("alone"),
        (F.log10(F.col("given") / F.col("kept")) - weight).alias("lift")), "word-contexts")
    at_hand = F.col("word").between(0, len(word) - 1)
    _, _, alone, lift = _sorted_table(contexts.where(at_hand).select("word", "n", "alone", "lift"))

    @F.arrow_udf("double")
    def lifted(first: pa.Array) -> pa.Array:
        return pa.array(lift[first.to_numpy()])

    def gained(some: DataFrame) -> DataFrame:
        return some.select("turn", _pair("first", "second").alias("pair"), "n",
                           (F.log10("kept") + F.col("lift") - F.log10(F.col("second_n") / total)).alias("gain"))

    rare = materialize(gained(rare.where(near).withColumn("lift", lifted("first")).unionByName(
        rare.where(~near).join(contexts.select(F.col("word").alias("first"), "lift"), "first"))), "rare-pairs", ["turn"])
    gains = gained(common.withColumn("lift", lifted("first"))).unionByName(rare)
    pair, gain = _sorted_table(gains.where(F.col("n") >= bound).select("pair", "gain"))
    return Model(int(tokens), int(distinct), int(unseen), word, count, alone, pair, gain,
                 contexts.where(~at_hand).select("word", "n", "alone"), gains.where(F.col("n") < bound).select("turn", "pair", "gain"),
                 sum(rows_by_count.values()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Rows of ``docs`` (doc_id, text) with n_tokens, n_known, base_score and score, in log10.

    base_score uses word counts alone, score the model.  n_known counts tokens
    seen in training.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.words, model.alone, np.log10(model.smoothed(model.counts)), model.pairs, model.gains))
    kinds = "struct<n_tokens bigint, n_known bigint, base_score double, score double, words array<bigint>"
    turns = [f"pairs{turn}" for turn in range(TURNS)]
    kinds += "".join(f", {share} array<bigint>" for share in turns) + ">"

    @F.arrow_udf(kinds)
    def scored(texts: pa.Array) -> pa.Array:
        words, alone, base, pairs, gains = shared.value
        found = [hashed(text) for text in texts.to_pylist()]
        size = np.array([len(tokens) for tokens in found], np.int64)
        text = np.repeat(np.arange(len(size)), size)
        token, at, known = _numbers(words, np.concatenate([np.empty(0, np.int64), *found]))
        pair = _pairs(_before(token, int(_numbers(words, np.array([END]))[0][0])), token)
        place, there = _find(pairs, pair)
        turn_of = np.where(there, -1, pair % TURNS)

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, values, len(size))

        def left(values: np.ndarray, chosen: np.ndarray) -> pa.Array:
            ends = np.cumsum(np.bincount(text[chosen], minlength=len(size)))
            return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(values[chosen], pa.int64()))

        return pa.StructArray.from_arrays(
            [pa.array(size), pa.array(total(known).astype(np.int64)), pa.array(total(_pick(base, at, known))),
             pa.array(total(_pick(alone, at, known) + _pick(gains, place, there))), left(token, ~known),
             *[left(pair, turn_of == turn) for turn in range(TURNS)]],
            ["n_tokens", "n_known", "base_score", "score", "words", *turns])

    rows = materialize(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), scored(as_bytes("text")).alias("s"))
                       .select("doc_id", "row", "s.*"), "text-scores")
    new = float(np.log10(model.unseen / (model.tokens + model.unseen)))
    words = (rows.select("row", F.explode("words").alias("word")).join(model.other_words, "word", "left")
             .select("row", F.col("n").isNotNull().cast("bigint").alias("more"),
                     F.log10(model.smoothed(F.coalesce("n", F.lit(0)))).alias("base"), F.coalesce("alone", F.lit(new)).alias("gain")))
    # known pairs differ, so each task looks up its share in a table of about TASK_PAIRS of them, and nothing is sorted
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-model.known_pairs // (TURNS * TASK_PAIRS)))
    for turn, share in enumerate(turns):  # all pairs are joined, a share of the keys at a time, so that less is on disk at once
        pairs = rows.select("row", F.explode(share).alias("pair"))
        known = model.other_pairs.where(F.col("turn") == turn).drop("turn").repartition(tasks, "pair").hint("shuffle_hash")
        some = materialize(pairs.repartition(tasks, "pair").join(known, "pair")
                           .groupBy("row").agg(F.sum("gain").alias("gain")), "pair-gains")
        words = words.unionByName(some.select("row", F.lit(0).cast("bigint").alias("more"), F.lit(0.0).alias("base"), "gain"))
    joined = rows.drop("words", *turns).join(
        words.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("more", "base", "gain")]), "row", "left")
    return joined.select("doc_id", "n_tokens", *[(F.col(a) + F.coalesce(b, F.lit(0))).alias(a) for a, b in
                                                 (("n_known", "more"), ("base_score", "base"), ("score", "gain"))])
