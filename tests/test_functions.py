"""Column functions on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.functions import timestamps, urls
from pagewise.operators import pages

ENVELOPES = [
    ('[{"id":1}]', 1, 1),
    ('{"data":[{"id":1}]}', 2, 1),
    ('{"result":true,"value":[{"id":1}]}', 3, 1),
    ('{"result":true,"value":{"data":[{"id":1}]}}', 4, 1),
    ('{"data":[{"id":1}],"value":[{"id":2}]}', 2, 1),
    ('{"data":[],"value":[{"id":2}]}', 2, 0),
    ('{"data":{"id":1},"value":[{"id":2}]}', 3, 1),
    ('{"data":"[1]","value":[{"id":2}]}', 3, 1),
    ('{"data":null,"value":{"data":[{"id":2}]}}', 4, 1),
    ('[{"data":[{"id":1}]}]', 1, 1),
    ('{"Data":[{"id":1}]}', 0, 0),
    ('{"value":{"data":null}}', 0, 0),
    ('{"result":false}', 0, 0),
    ("42", 0, 0),
    ("null", 0, 0),
    ('[1, "x", null, {"a":1,"a":2}]', 1, 4),
]


def test_envelope_rules(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(ENVELOPES)], "i int, body string")
    got = {r["i"]: (r["shape"], r["n_records"], r["parsed"]) for r in pages.unwrap(df).collect()}
    for i, (_, shape, n) in enumerate(ENVELOPES):
        assert got[i] == (shape, n, True), ENVELOPES[i]


def test_element_text_keeps_order_and_quotes(spark):
    df = spark.createDataFrame([('[{"b":1,"a":null,"b":2}, "x", 7, null, true]',)], "body string")
    row = pages.unwrap(df).collect()[0]
    assert row["records"] == ['{"b":1,"a":null,"b":2}', '"x"', "7", "null", "true"]
    assert row["kinds"] == ["object", "string", "number", "null", "boolean"]


def test_strict_json(spark):
    cases = {"<html>": False, "": False, "  ": False, '[{"id":1},': False, "{'a':1}": False,
             '{"a":NaN}': False, '{"a":1} trailing': False, '{"a":1},{"b":2}': False,
             "42": True, '"s"': True, "null": True, ' {"a":[1,{"b":null}]} ': True, '{"a":1,"a":2}': True}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", J.is_json("t").alias("ok")).collect()}
    assert got.pop(None) is False
    assert got == cases


def test_timestamps(spark):
    utc = dt.timezone.utc
    cases = {
        "2026-01-02": dt.datetime(2026, 1, 2, tzinfo=utc),
        "2026-01-02T03:04:05": dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=utc),
        "2026-01-02T03:04:05.5Z": dt.datetime(2026, 1, 2, 3, 4, 5, 500000, tzinfo=utc),
        "2026-01-02T03:04:05.123456+00:00": dt.datetime(2026, 1, 2, 3, 4, 5, 123456, tzinfo=utc),
        "2026-02-30": None, "02/01/2026": None, "2026-01-02 03:04:05": None, "2026-01-02T03:04:05+01:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", timestamps.parse_utc_timestamp(F.col("t")).alias("ts")).collect()}
    for k, want in cases.items():
        have = got[k]
        if have is not None and have.tzinfo is None:
            have = have.replace(tzinfo=utc)
        assert have == want, k


def test_form_encoding(spark):
    cases = {
        '{"lastUpdate":"2026-01-01"}': "lastUpdate=2026-01-01",
        '{"id":[1,2],"x":null}': "id=1&id=2",
        '{"q":"a b~c*d/é","flag":true,"off":false,"n":2.5}': "q=a+b~c%2Ad%2F%C3%A9&flag=True&off=False&n=2.5",
        '{"only":null}': "",
        '{"a":100.0,"c":["1.0",2,100.0,null],"d":true}': "a=100.0&c=1.0&c=2&c=100.0&d=True",
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["q"] for r in df.select("p", urls.form_encode(F.col("p")).alias("q")).collect()}
    assert got == cases


def test_paging_body_merge(spark):
    df = spark.createDataFrame([('{"filter":{},"sort":""}', 100, 50, '{"filter":{"a":1}}')],
                               "db string, skip long, take int, params string")
    body = df.select(urls.paging_body("db", "skip", "take", F.col("params")).alias("b")).collect()[0]["b"]
    import json
    assert json.loads(body) == {"filter": {"a": 1}, "sort": "", "skip": 100, "take": 50}
