"""Alignment of two tokenizers: which tokens of one end where tokens of the other end, and how often.

A model that changes its tokenizer can start from the old embeddings if one
knows which old tokens stand for a new one.  Both tokenizers cut the same bytes
(a space and the text), so the places where both have a token end cut a text
into groups of tokens that cover the same bytes.  The two tokens that end a
group are linked.

Tasks work on Arrow columns: token lists are flattened with their parents'
numbers, ends are running sums of token lengths per text, and a join on (text,
end) finds the common ends.  Each task counts its id pairs; Spark adds the
counts up.

Of two linked tokens the bytes of one end with those of the other.  The number
of distinct pairs is thus bounded by the vocabularies (at most the summed
lengths of their tokens) and not by the corpus, so the counts of all pairs fit
into every task.

A long text is cut before single spaces between words, which no token of either
tokenizer crosses.  Texts that are null or empty, or that a tokenizer doesn't
give back byte by byte, have no tokens.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm import tokens

PIECE = 1 << 14
_BLOCK = 1 << 18
_CUT = re.compile(r"(?<=\S) (?=\S)")
COUNTS = "a int, b int, links bigint"


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for their own code, the others in turn for
    the characters from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def _labels(ids: int, inner: str, last: str) -> pa.Array:
    """Each id as text with the mark that follows it inside a list, then each with the mark after a list."""
    return pa.array([f"{i}{mark}" for mark in (inner, last) for i in range(ids)])


class Pair:
    """The two tokenizers with the bytes of their tokens, from a byte-level BPE's JSON and a sentencepiece model.

    The BPE runs in tiktoken, several times as fast as the library that the
    JSON is made for.  It merges by token ids, so they must follow the order of
    the merges.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        letters, content = _byte_of_letter(), json.loads(byte_level)
        vocabulary, special = content["model"]["vocab"], {token["content"] for token in content.get("added_tokens", [])}
        merged = [vocabulary["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level BPE don't follow its merges")
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
        known = {i: token for token, i in ranks.items()}
        self.a_bytes = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.binary())
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = pa.array([self._piece(i) for i in range(self.b.get_piece_size())], pa.binary())
        self.a_labels, self.b_labels = _labels(len(self.a_bytes), ",", "|"), _labels(len(self.b_bytes), ",", ";")

    def _piece(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of a space and each text, by both tokenizers."""
        return [self.a.encode_ordinary(" " + text) for text in texts], self.b.encode(texts, num_threads=1)


@functools.lru_cache(1)
def _pair(byte_level: bytes, pieces: bytes) -> Pair:
    return Pair(byte_level, pieces)


def _cut(text: str, size: int) -> Iterator[str]:
    """Parts of a text between single spaces, which are left out, of about ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def _tokens(lists: list[list[int]], vocabulary: pa.Array, parents: np.ndarray) -> pa.Table:
    """Tokens of all texts in order: text number, id, place and end, which counts the bytes of its text up to there."""
    nested = pa.array(lists, pa.list_(pa.int32()))
    ids = nested.flatten()
    text = parents[pc.list_parent_indices(nested).to_numpy()]
    ends = np.cumsum(pc.binary_length(vocabulary).take(ids).to_numpy().astype(np.int64))
    first = np.searchsorted(text, np.arange(parents[-1] + 1 if len(parents) else 0))
    before = np.r_[0, ends][first]
    return pa.table({"text": text, "id": ids, "place": np.arange(len(ids)), "end": ends - before[text]})


def _same_bytes(cut: pa.Table, vocabulary: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Whether the joined tokens of each text are a space and the text."""
    joined = vocabulary.take(cut["id"].combine_chunks())
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    stops = np.searchsorted(cut["text"].to_numpy(), np.arange(len(texts) + 1))
    offsets = np.frombuffer(joined.buffers()[1] or bytes(4), np.int32)[stops]
    return np.array([data[start:stop] == b" " + text for text, start, stop in zip(texts, offsets, offsets[1:])], bool)


def _align(pair: Pair, texts: list[bytes]) -> pa.Table:
    """For each text: numbers of tokens, its groups as text and its links as packed pairs of ids."""
    parts = [(i, part) for i, text in enumerate(texts) if text for part in _cut(text.decode("utf-8", "replace"), PIECE)]
    parents = np.array([i for i, _ in parts], np.int64)
    a_ids, b_ids = pair.encode([part for _, part in parts])
    a, b = _tokens(a_ids, pair.a_bytes, parents), _tokens(b_ids, pair.b_bytes, parents)
    good = np.array([bool(text) for text in texts], bool)
    good &= _same_bytes(a, pair.a_bytes, texts) & _same_bytes(b, pair.b_bytes, texts)
    a, b = (side.filter(pa.array(good[side["text"].to_numpy()], pa.bool_())) for side in (a, b))
    a, b = (side.set_column(2, "place", pa.array(np.arange(len(side)))) for side in (a, b))
    links = a.join(b, ["text", "end"], join_type="inner", right_suffix="_b", use_threads=False).sort_by("place")
    text = links["text"].to_numpy()

    # tokens in the order of the groups: those of a group by the first tokenizer, then those by the second
    a_last, b_last = links["place"].to_numpy(), links["place_b"].to_numpy()
    a_group, b_group = np.searchsorted(a_last, np.arange(len(a))), np.searchsorted(b_last, np.arange(len(b)))
    label = np.empty(len(a) + len(b), np.int64)
    a_at, b_at = np.arange(len(a)) + np.r_[0, b_last + 1][a_group], np.arange(len(b)) + (a_last + 1)[b_group]
    label[a_at], label[b_at] = a["id"].to_numpy(), b["id"].to_numpy() + len(pair.a_labels)
    label[a_at[a_last]] += len(pair.a_bytes)
    label[b_at[b_last]] += len(pair.b_bytes)
    written = pa.chunked_array([pair.a_labels, pair.b_labels]).combine_chunks().take(pa.array(label))
    data, offsets = written.buffers()[2], np.frombuffer(written.buffers()[1] or bytes(4), np.int32)

    numbers = np.arange(len(texts) + 1)
    a_stop, b_stop = np.searchsorted(a["text"].to_numpy(), numbers), np.searchsorted(b["text"].to_numpy(), numbers)
    stops, link_stop = offsets[a_stop + b_stop], np.searchsorted(text, numbers)
    packed = np.column_stack([links["id"].to_numpy(), links["id_b"].to_numpy()]).astype("<i4").tobytes()
    return pa.table({
        "n_a": np.diff(a_stop), "n_b": np.diff(b_stop),
        # without the mark after the last group
        "groups": pa.array([data[start:stop - 1].to_pybytes().decode() if stop > start else ""
                            for start, stop in zip(stops.tolist(), stops[1:].tolist())], pa.string()),
        "links": pa.array([packed[8 * start:8 * stop] for start, stop in zip(link_stop, link_stop[1:])], pa.binary())})


def align(byte_level: bytes, pieces: bytes, text: str | Column = "text") -> Column:
    """Column struct<n_a, n_b, groups, links> for a text column.

    ``groups`` has the ids of each group, like ``5,7|3;8|4,6``.  ``links`` has an
    id of each tokenizer per link, packed as little-endian 32-bit integers.
    """
    text = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("n_a bigint, n_b bigint, groups string, links binary")
    def aligned(texts: pa.Array) -> pa.Array:
        pair, values = _pair(byte_level, pieces), [value or b"" for value in texts.to_pylist()]
        sizes = np.cumsum([len(value) for value in values])
        # texts in blocks of about _BLOCK bytes, as tokenizers take many times the memory of their texts
        blocks = np.flatnonzero(np.diff(sizes // _BLOCK, prepend=-1)) if values else []
        found = [_align(pair, values[start:stop]) for start, stop in zip(blocks, [*blocks[1:], len(values)])]
        if not found:
            return pa.array([], pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("links", pa.binary())]))
        return pa.concat_tables(found).combine_chunks().to_struct_array().combine_chunks()

    return aligned(text.cast("binary"))


def _ids(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.drop_null().to_pylist()), "<i4").reshape(-1, 2)


def count_pairs(aligned: DataFrame, links: str = "links") -> pa.Table:
    """How many links of all rows hold each pair of ids: columns a, b and links.

    Its size is bounded by the vocabularies.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()), "links": pa.array([], pa.int64())})
        for batch in batches:
            ids = _ids(batch[0])
            new = pa.table({"a": ids[:, 0], "b": ids[:, 1], "links": np.ones(len(ids), np.int64)})
            total = pa.concat_tables([total, new]).group_by(["a", "b"], use_threads=False).aggregate([("links", "sum")]).rename_columns({"links_sum": "links"})
        yield from total.select(["a", "b", "links"]).combine_chunks().to_batches()

    return aligned.select(links).mapInArrow(counted, COUNTS).groupBy("a", "b").agg(F.sum("links").alias("links")).toArrow()


def link_counts(counts: pa.Table, links: str | Column = "links") -> Column:
    """Column struct<n_best, count_sum> for a column of packed links.

    ``count_sum`` adds up the counts of a row's links; ``n_best`` are those whose
    count is the highest that their second token has with any first token.
    """
    a, b, number = (counts[name].to_numpy() for name in ("a", "b", "links"))
    key = a.astype(np.int64) << 32 | b
    order = np.argsort(key)
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, number)
    key, number, best = key[order], number[order], (number == highest[b])[order]

    @F.arrow_udf("n_best bigint, count_sum bigint")
    def counted(rows: pa.Array) -> pa.Array:
        ids = _ids(rows).astype(np.int64)
        at = np.searchsorted(key, ids[:, 0] << 32 | ids[:, 1])
        stops = np.r_[0, np.cumsum(pc.fill_null(pc.binary_length(rows), 0).to_numpy(zero_copy_only=False) // 8)]
        sums = [np.r_[0, np.cumsum(values[at], dtype=np.int64)][stops] for values in (best, number)]
        return pa.StructArray.from_arrays([pa.array(np.diff(total)) for total in sums], ["n_best", "count_sum"])

    return counted(links)
