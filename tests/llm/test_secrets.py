import random
import re

from pyspark.sql import functions as F

from pagewise.llm import secrets


def plain(text, rules):
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), order, m.end(), rule.kind))
    return [(s, e, k) for s, _, e, k in sorted(found)]


# all credentials below are made up for the test
PARTS = ["password = ", "Token:", "API_KEY='", "apikey\"=", "secret", "AKIA", "ABCD1234EFGH", "0123456789abcdef" * 2, "é", "漢", " ",
         "\n", "hunter2hunter2", "x", "=", "ghp_" + "a1B2" * 10, "xoxb-1234567890-abc", "-----BEGIN RSA PRIVATE KEY-----",
         "https://me:pass@host", "passwd: ", "AIza" + "b" * 35, "K", "ſecret=aaaaaaaaaa"]


def test_spans_equal_a_plain_search(spark):
    rng = random.Random(12)
    texts = [None, "", "token=secret: abcdefghijk", "password", "AKIAAKIA" + "Z" * 12] + [
        "".join(rng.choices(PARTS, k=12)) for _ in range(300)]
    rules = secrets.BASE + secrets.MORE
    docs = [(i // 2 if i < 20 else i, text, "kept") for i, text in enumerate(texts)] + [(None, "token=abcdefgh12", "kept")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, kinds string")
    got = secrets.scan(frame).collect()
    want = sorted(str((i, t, k, plain(t, rules))) for i, t, k in docs)
    assert sorted(str((r["doc_id"], r["text"], r["kinds"], [tuple(x) for x in r["secrets"]])) for r in got) == want


def test_queries_demand_only_what_a_match_must_hold():
    assert secrets.trigram_query("[0-9a-f]{32,}") == [] and secrets.trigram_query("(abc)?x*") == []
    assert secrets.trigram_query("(?i:Abcd|xyz)+1") == [frozenset({"abc", "bcd"}), frozenset({"xyz"})]
    assert secrets.trigram_query("a[bc]d.*") == [frozenset({"abd"}), frozenset({"acd"})]
    for rule in secrets.BASE + secrets.MORE:
        text = {"assign": "my API_key: 'abcdefgh'", "access": "AKIAABCDEFGHIJKL"}.get(rule.kind)
        if text:
            assert any(all(t in text.lower() for t in need) for need in secrets.trigram_query(rule.pattern))


def test_redaction_covers_overlaps(spark):
    text = "é token=" + "ab" * 20 + " end"
    row = secrets.scan(spark.createDataFrame([(1, text), (2, "nothing")], "doc_id bigint, text string"))
    got = {r[0]: r[1] for r in row.select("doc_id", secrets.redacted(F.col("text"), F.col("secrets"))).collect()}
    assert got == {1: "é [secret] end", 2: "nothing"}
