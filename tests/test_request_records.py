import json
import os

import pytest

from pagewise.plans import requests


def plain(body):
    """Records of a body: the first array found, or the object itself."""
    value = json.loads(body)
    if isinstance(value, list):
        return value
    if not isinstance(value, dict):
        return []
    inner = value.get("value")
    for found in (value.get("data"), inner, inner.get("data") if isinstance(inner, dict) else None):
        if isinstance(found, list):
            return found
    return [value]


def good(status, body):
    try:
        json.loads(body or "")
    except ValueError:
        return False
    return status is not None and not 400 <= status <= 599


def wanted(answers):
    rows = {}
    for number, status, body in answers:
        for pos, record in enumerate(plain(body) if good(status, body) else []):
            own = record.get("id") if isinstance(record, dict) else None
            rows[number, pos] = (own if type(own) is int else None), record
    return rows


def got(frame):
    rows = frame.collect()
    found = {(r["request_id"], r["pos"]): (r["id"], json.loads(r["record"])) for r in rows}
    assert len(found) == len(rows)
    return found


def test_answers_of_all_shapes(spark, tmp_path):
    bodies = ['[]', '[{"id": 1}, null, 2, "x", {"id": "3"}]', '{"data": [{"id": 4}]}', '{"value": {"data": [{"id": 5}]}}', '{"id": 6, "data": {}}',
              '{}', '"text"', '7', 'null', 'not json', '', None, '{"id": 8}}', ' {"id": 9} ']
    answers = [(i, 200, body) for i, body in enumerate(bodies)] + [(50, 404, '{"id": 1}'), (51, None, None), (52, 500, "e" * 900), (53, 302, '{"id": 2}')]
    out = str(tmp_path / "landed")
    assert got(requests.land_records(spark.createDataFrame(answers, "request_id bigint, status int, body string"), out)) == wanted(answers)
    failures = {r["request_id"]: (r["status"], r["message"]) for r in spark.read.parquet(f"{out}/failures").collect()}
    assert failures == {i: (status, body and body[:500]) if body else (status, body) for i, status, body in answers if not good(status, body)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_replies(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    valid = {r["request_id"] for r in requests.validate_bulk_requests(spark, folder).where("valid").collect()}
    replies = {(r["request_id"], r["status"], r["body"]) for r in spark.read.parquet(f"{folder}/request_replies.parquet").collect()}
    assert got(requests.fetch_request_records(spark, folder)) == wanted(r for r in replies if r[0] in valid)
