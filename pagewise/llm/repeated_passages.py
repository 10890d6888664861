"""Substring deduplication: remove passages that an earlier document already has.

A window is ``WINDOW`` consecutive words.  Its key is the smallest hash among
its word 8-grams, so equal windows have equal keys, and neighbouring windows
mostly share one: a text falls into runs of windows with one key.

Runs are compared by hash first.  One that a smaller document has as a whole is
removed without a search, so copies of one text cost one of them.  Words are
read again only for the first document of each distinct run whose key has
others, and dealt by key into shards.  Each shard builds a compressed FM-index
of its runs and streams them through it: backward search gives the longest
part, ending at a word, that a document with a smaller id has, and parts of a
window's length or more are reported.

A key with more than ``COMMON`` distinct runs, such as a passage that many
documents put between words of their own, doesn't go to a shard.  The windows of
its runs are reduced to the smallest document of each distinct window, by hashes
and partial aggregates: no task needs to hold all documents that share a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.fm_index import FMIndex
from pagewise.llm.text import as_bytes
from pagewise.sinks.tables import materialize

WINDOW = 50
GRAM = 8
SHARD_RUNS = 30_000
PROBE = 4
LONGEST = 64
COMMON = 1000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (minimum or maximum) of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def grams(words: list[bytes], gram: int = GRAM) -> np.ndarray:
    """Hash of every ``gram`` consecutive words."""
    digest = xxhash.xxh3_64_intdigest
    word = np.fromiter(map(digest, words), np.uint64, len(words))
    code = np.zeros(len(words) - gram + 1, np.uint64)
    for i in range(gram):
        code = (code ^ word[i:len(words) - gram + 1 + i]) * _ODD
        code ^= code >> np.uint64(32)
    return code


def windows(code: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> np.ndarray:
    """Hash of every window, from those of the word n-grams that make it up."""
    size = len(code) - window + gram
    whole = np.zeros(size, np.uint64)
    for i in (*range(0, window - gram, gram), window - gram):
        whole = (whole ^ code[i:i + size]) * _ODD
        whole ^= whole >> np.uint64(32)
    return whole.view(np.int64)


def runs(words: list[bytes], window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first word and end word of every run of at most LONGEST windows with one key."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    code = grams(words, gram)
    key = _extreme(code, window - gram + 1, np.minimum).view(np.int64)
    number = np.arange(len(key))
    since = number - np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], number, 0))
    start = np.flatnonzero(since % LONGEST == 0)
    return key[start], start, np.r_[start[1:], len(key)] + window - 1


def covered(contents: list[list[bytes]], owner: np.ndarray, ask: np.ndarray, window: int = WINDOW) -> list[list[tuple[int, int]]]:
    """For each distinct run, the stretches covered by windows that a run of a smaller owner has too; empty unless asked."""
    size = np.array([len(words) for words in contents])
    owner = np.unique(owner, return_inverse=True)[1].astype(np.int32)
    known: dict[bytes, int] = {}
    # symbol 0 ends each run
    symbols = np.array([s for words in contents for s in (*[known.setdefault(w, len(known) + 1) for w in words], 0)], np.int64)
    start = np.cumsum(size + 1) - size - 1
    index = FMIndex(symbols, np.repeat(owner, size + 1), int(size.max()) + 1)
    found: list[list[tuple[int, int]]] = [[] for _ in contents]
    # Windows are decided from the last to the first. `top` is the last start still open, `back` the last end.
    # A search goes left from `end`. What lies left of a found or failed part is mostly foreign to its right side,
    # so probes of `top` and a few words after it, doubled while they are found, come before the next whole search.
    # One that fails rules out all windows around it.
    run = np.flatnonzero(ask)
    end, back, top = size[run] - 1, size[run] - 1, size[run] - window
    at, low, high = end, np.zeros(len(run), np.int64), np.full(len(run), index.size)
    probe, reach = np.zeros(len(run), bool), np.full(len(run), PROBE)
    while len(run):
        low, high = index.extend(symbols[start[run] + at], low, high)
        earlier = index.smallest(low, high) < owner[run]  # never empty: the run itself is there
        through = probe & earlier & (at <= top)
        missed = probe & ~earlier
        done = ~probe & (~earlier | (at == 0))
        first = np.where(earlier, at, at + 1)
        hit = done & (end - first + 1 >= window)
        for r, a, b in zip(run[hit].tolist(), first[hit].tolist(), end[hit].tolist(), strict=True):
            found[r].append((a, b + 1))
        back = np.where(missed | done, end - 1, back)
        top = np.where(done, first - 1, top)
        top = np.minimum(top, back - window + 1)
        back = np.minimum(back, top + window - 1)
        fresh = through | missed | done
        reach = np.where(through, 2 * reach, np.where(fresh, PROBE, reach))
        probe = np.where(fresh, (done | through) & (top + reach - 1 < back), probe)
        end = np.where(fresh, np.where(probe, top + reach - 1, back), end)
        at = np.where(fresh, end, at - 1)
        low, high = np.where(fresh, 0, low), np.where(fresh, index.size, high)
        if (top < 0).any():
            keep = top >= 0
            run, end, back, top, at, low, high, probe, reach = (
                x[keep] for x in (run, end, back, top, at, low, high, probe, reach))
    return found


def common_stretches(found: DataFrame) -> DataFrame:
    """Rows as of ``repeated_stretches`` for distinct runs (key, doc_id, version, start, windows), the windows as hashes."""
    single = found.select("key", "doc_id", "version", "start", F.posexplode("windows").alias("at", "window"))
    earliest = single.groupBy("key", "window").agg(F.min("doc_id").alias("owner"))
    first = F.col("start") + F.col("at")
    return (single.join(earliest, ["key", "window"]).where("owner < doc_id")
            .select("doc_id", "version", first.alias("first"), (first + WINDOW).alias("end")))


def repeated_stretches(docs: DataFrame, shard_runs: int = SHARD_RUNS, common: int = COMMON) -> DataFrame:
    """(doc_id, version, first, end): words covered by windows that a document with a smaller id has too.

    ``docs`` has doc_id, version (which tells rows of one id apart) and text.
    """

    @F.arrow_udf("array<struct<key: bigint, run: bigint, first: int, end: int>>")
    def cut(texts: pa.Array) -> pa.Array:
        size, columns = [0], [[], [], [], []]
        for text in texts.to_pylist():
            words = text.split()
            key, start, end = runs(words)
            code = grams(words) if len(key) else key
            digests = [xxhash.xxh3_64_intdigest(code[a:b - GRAM + 1]) - 2 ** 63 for a, b in zip(start.tolist(), end.tolist(), strict=True)]
            for column, values in zip(columns, (key, np.array(digests, np.int64), start, end), strict=True):
                column.append(values)
            size.append(size[-1] + len(key))
        kinds = {"key": pa.int64(), "run": pa.int64(), "first": pa.int32(), "end": pa.int32()}
        parts = [pa.array(np.concatenate([np.empty(0, np.int64), *c]), t) for c, t in zip(columns, kinds.values(), strict=True)]
        return pa.ListArray.from_arrays(pa.array(size, pa.int32()), pa.StructArray.from_arrays(parts, list(kinds)))

    named = docs.where("doc_id IS NOT NULL")
    cuts = materialize(named.select("doc_id", "version", cut(as_bytes("text")).alias("runs")), "passage-runs")
    single = cuts.select("doc_id", "version", F.inline("runs"))
    distinct = materialize(single.groupBy("key", "run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")), "distinct-runs")
    # nothing is earlier than the first owner of a key
    keys = materialize(distinct.groupBy("key").agg(F.min("owner").alias("earliest"), F.max("owner").alias("latest"), F.count(F.lit(1)).alias("n"))
                       .where("earliest < latest"), "shared-passage-keys")
    searched = keys.agg(F.sum(F.when(F.col("n") <= common, F.col("n")))).first()[0]
    shards = int((searched or 0) // shard_runs) + 1
    # only runs that repeat, or share their key with others, matter from here on
    known = distinct.join(keys, "key", "left").where("owner < last OR n IS NOT NULL").select("key", "run", "owner", "earliest", "n")
    told = materialize(single.join(known, ["key", "run"]).where("owner < doc_id OR n IS NOT NULL").drop("run"), "repeated-runs")
    wanted = (told.where("owner = doc_id AND n IS NOT NULL").groupBy("doc_id", "version")
              .agg(F.collect_list(F.struct("key", "first", "end", (F.col("earliest") < F.col("owner")).alias("ask"),
                                           (F.col("n") > common).alias("common"))).alias("runs")))

    def take(batches):
        for batch in batches:
            rows = []
            for doc, version, text, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = text.split()
                code = windows(grams(words)) if any(run["common"] for run in own) else None
                for run in own:
                    a, b = run["first"], run["end"]
                    rows.append((run["key"] % shards, run["key"], doc, version, a, run["ask"],
                                 None if run["common"] else b" ".join(words[a:b]), code[a:b - WINDOW + 1] if run["common"] else None))
            columns = list(zip(*rows, strict=True)) or [()] * 8
            types = (*[pa.int64()] * 5, pa.bool_(), pa.binary(), pa.list_(pa.int64()))
            for at in range(0, max(1, len(rows)), 10_000):
                yield pa.record_batch([pa.array(c[at:at + 10_000], t) for c, t in zip(columns, types, strict=True)],
                                      ["shard", "key", "doc_id", "version", "start", "ask", "words", "windows"])

    def search(shard: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        doc, version, start, ask = (table[c].to_pylist() for c in ("doc_id", "version", "start", "ask"))
        text = table["words"].to_pylist()
        # a document can have a run more than once
        owner, asked = dict(zip(text, doc, strict=True)), dict(zip(text, ask, strict=True))
        found = dict(zip(owner, covered([t.split() for t in owner], np.array(list(owner.values()), np.int64), np.array(list(asked.values()))),
                         strict=True))
        rows = [(d, v, s + a, s + b) for d, v, s, t in zip(doc, version, start, text, strict=True) for a, b in found[t]]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["doc_id", "version", "first", "end"])

    taken = materialize(
        named.join(wanted, ["doc_id", "version"]).select("doc_id", "version", as_bytes("text").alias("text"), "runs")
        .mapInArrow(take, "shard bigint, key bigint, doc_id bigint, version bigint, start bigint, ask boolean, words binary, windows array<bigint>"),
        "shared-runs")
    found = (taken.where("words IS NOT NULL").drop("key", "windows")
             .groupBy("shard").applyInArrow(search, "doc_id bigint, version bigint, first bigint, end bigint"))
    return (told.where("owner < doc_id").select("doc_id", "version", "first", "end").unionByName(found)
            .unionByName(common_stretches(taken.where("windows IS NOT NULL"))))


def without_repeats(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs`` (doc_id, text); kept is the words left, as UTF-8.

    Rows that share an id don't count as earlier than each other.  Rows without
    an id keep all their words, and nothing is removed for them.
    """

    @F.arrow_udf("struct<n_words bigint, n_removed bigint, kept binary>")
    def keep(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        rows = []
        for text, some in zip(texts.to_pylist(), stretches.to_pylist(), strict=True):
            words = text.split()
            stay = np.ones(len(words), bool)
            for stretch in some or ():
                stay[stretch["first"]:stretch["end"]] = False
            kept = words if stay.all() else [words[i] for i in np.flatnonzero(stay)]
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())]))

    versions = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    stretches = materialize(repeated_stretches(versions, common=common).groupBy("doc_id", "version")
                            .agg(F.collect_set(F.struct("first", "end")).alias("stretches")), "repeated-stretches")
    return (versions.join(stretches, ["doc_id", "version"], "left")
            .select("doc_id", keep(as_bytes("text"), F.col("stretches")).alias("k")).select("doc_id", "k.*"))
