import os
import random
import re

import pandas as pd

from pagewise.llm import quality, queries


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_counts_equal_a_plain_version(spark):
    rng = random.Random(3)
    parts = ["a", "b", "é#", "c&", " ", " ", "\n", "\t", "\x0b", "\x1f", "　", "漢", "a b c "]
    texts = [None, "", " \n", "a b c", "a a a a", "x\nx\n \n \nx "] + ["".join(rng.choices(parts, k=80)) for _ in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", quality.statistics().alias("s"))
    for row in rows.collect():
        assert tuple(row["s"])[:5] == plain(texts[row["id"]])


def test_good_documents_stay_and_unusual_ones_go(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = queries.quality_verdicts(spark, folder).toPandas()
    assert (got["base_failed"] <= ~got["kept"]).all()
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    rows = got[~got["base_failed"]].merge(labels, on="doc_id")
    assert rows[rows["quality"] == 1]["kept"].mean() > 0.98
    assert rows[rows["quality"] == 0]["kept"].mean() < 0.1


def test_without_labels_only_the_limits_decide(spark):
    docs = spark.createDataFrame([(1, "w " * 60), (2, " ".join(map(str, range(70)))), (None, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r["doc_id"]: r["kept"] for r in quality.judge(docs, labels).collect()} == {1: False, 2: True, None: False}
    assert quality.judge(docs.limit(0), labels).collect() == []
