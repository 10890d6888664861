from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.operators.pages import unwrap


def test_surplus_brackets_and_trailing_text_are_not_json(spark):
    texts = {'[{"id":1}]]': False, '{"id":1}] junk': False, "[1],[2]": False, '{"id":1}': True, "[]": True, "null": True,
             '"]"': True, "[1, [2]]": True, "": False}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in frame.select("t", J.is_json(F.col("t"))).collect()} == texts


def test_string_elements_that_look_like_objects_stay_strings(spark):
    bodies = ['["{\\"id\\": 7}"]', '{"data": [{"id": 1}, "\\u007b\\"id\\": 7}"]}', '[{"id": 1}]']
    rows = unwrap(spark.createDataFrame(list(enumerate(bodies)), "n int, body string")).collect()
    kinds = {r["n"]: r["kinds"] for r in rows}
    assert kinds == {0: ["string"], 1: ["object", "string"], 2: None}
