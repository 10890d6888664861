"""Byte-level BPE token ids of texts, and texts back from token ids.

Token ids are packed as little-endian unsigned 32-bit integers in one binary
value per text, the form in which training data is stored and read.  Encoding
is tiktoken's, without special tokens.  A long text is first cut where a word
ends before white space: no match of the split pattern crosses such a point, so
the pieces encode to exactly the ids of the whole.  Decoding joins the raw
bytes of the ids, also where an id ends inside a character.

A null text encodes and decodes like an empty one.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagewise.llm.text import as_bytes

# the split pattern that the rank files are made for
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 1 << 16
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")


def read_ranks(path: str) -> bytes:
    """A rank file's content: one base64 token and its id per line."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(2)
def _vocabulary(ranks: bytes, pattern: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    by_token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    tokens = [b""] * (max(by_token.values()) + 1)
    for token, rank in by_token.items():
        tokens[rank] = token
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=by_token, special_tokens={}), tokens


def pieces(text: str, size: int = PIECE):
    """Cut a text into parts of at least ``size`` characters at safe points only."""
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(ranks: bytes, text: str | Column = "text", pattern: str = PATTERN) -> Column:
    """Column with the packed token ids of a text column."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        encoding, _ = _vocabulary(ranks, pattern)
        return pa.array([b"".join(np.asarray(encoding.encode_ordinary(piece), "<u4").tobytes()
                                  for piece in pieces(text.decode("utf-8", "replace")))
                         for text in texts.to_pylist()], pa.binary())

    return packed(as_bytes(text))


def decode(ranks: bytes, ids: str | Column, pattern: str = PATTERN) -> Column:
    """Column with the bytes that packed token ids stand for."""

    @F.arrow_udf("binary")
    def unpacked(values: pa.Array) -> pa.Array:
        _, tokens = _vocabulary(ranks, pattern)
        return pa.array([b"".join(map(tokens.__getitem__, np.frombuffer(value, "<u4").tolist()))
                         for value in values.to_pylist()], pa.binary())

    return unpacked(as_bytes(ids))
