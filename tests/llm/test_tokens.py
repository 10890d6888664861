import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from pagewise.llm import tokens


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_the_library_on_whole_texts_and_round_trip(spark, ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("t", pat_str=tokens.PATTERN, mergeable_ranks=table, special_tokens={})
    rng = random.Random(2)
    parts = ["word", " ", "  ", "\n", "\t", "\x1f", "　", "'s", "é", "漢字", "12", "!?", "<|endoftext|>", "́", "'"]
    texts = ["", " ", "don't", "a" * 200_000, " " * 200_000 + "x", "".join(rng.choices(parts, k=150_000)), None]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = frame.select("id", tokens.encode(ranks).alias("ids"))
    for row in got.select("id", "ids", tokens.decode(ranks, "ids").alias("back")).collect():
        text = texts[row["id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["back"]).decode() == text


def test_small_pieces_join_to_the_text_and_its_ids(ranks):
    encoding, _ = tokens._vocabulary(ranks, tokens.PATTERN)
    text = "They're  here \n\n now, it's 5 o'clock !  \n x" * 50
    cut = list(tokens.pieces(text, 7))
    assert len(cut) > 50 and "".join(cut) == text
    assert [i for p in cut for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)
