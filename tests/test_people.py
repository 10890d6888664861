import json
import os

import pytest

from pagewise.plans import clusters, people, snapshot

COLUMNS = "entity string, id bigint, record string"


def whole(value):
    return value if type(value) is int else None


def plain_belongings(rows):
    """Distances by following every record's references, a step at a time."""
    records = {(r[0], r[1]): json.loads(r[2]) for r in rows}
    found = {}
    for start in records:
        seen, ring, distance = {start}, [start], 0
        if start[0] == "contacts":
            found[(start[1], *start)] = 0
        while ring:
            distance += 1
            following = []
            for node in ring:
                contact = whole(records[node].get("contactId"))
                if contact is not None:
                    found.setdefault((contact, *start), distance)
                for key, entity in people.THROUGH.items():
                    target = entity, whole(records[node].get(key))
                    if target in records and target not in seen:
                        seen.add(target)
                        following.append(target)
            ring = following
    return found


def distances(frame):
    rows = frame.select("contact_id", "entity", "id", "distance").collect()
    found = {(r["contact_id"], r["entity"], r["id"]): r["distance"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_long_chains_and_circles(spark):
    rows = [("contacts", 1, '{"contactId": 2}'), ("jobs", 0, '{"contactId": 1}'), ("activities", 1, '{"jobId": 70, "contactId": 5}')]
    rows += [("jobs", i, json.dumps({"jobId": i - 1})) for i in range(1, 71)]
    rows += [("contracts", 1, '{"contractId": 2}'), ("contracts", 2, '{"contractId": 3, "jobId": 3}'), ("contracts", 3, '{"contractId": 1, "contactId": 9}'),
             ("jobs", 500, '{"jobId": 500}'), ("jobs", 501, '{"jobId": "1", "contactId": 1.5}'), ("invoices", 1, '{"contractId": 1}')]
    got = distances(people.belongings(spark.createDataFrame(rows, COLUMNS)))
    assert got == plain_belongings(rows) and got[1, "activities", 1] == 72
    assert people.belongings(spark.createDataFrame([], COLUMNS)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_everything_held_on_each_person(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = snapshot.upsert_entity_snapshot(spark, folder).select("entity", "id", "record").collect()
    assert distances(people.subject_access_export(spark, folder)) == plain_belongings(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_contacts(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    current = snapshot.upsert_entity_snapshot(spark, folder).collect()
    cluster = {r["id"]: r["cluster_id"] for r in clusters.contact_duplicate_clusters(spark, folder).collect()}
    contacts = sorted((r for r in current if r["entity"] == "contacts"),
                      key=lambda r: (r["last_update"] is None, -r["last_update"].timestamp() if r["last_update"] else 0, r["id"]))
    want = {("contacts", c): ({}, sorted(i for i in cluster if cluster[i] == c)) for c in set(cluster.values())}
    for r in contacts:
        merged = want["contacts", cluster[r["id"]]][0]
        for key, value in json.loads(r["record"]).items():
            if merged.get(key) is None:
                merged[key] = value
    want |= {(r["entity"], r["id"]): (json.loads(r["record"]), None) for r in current if r["entity"] != "contacts"}
    for (_, number), (record, _) in want.items():
        record["id"] = number
        if type(record.get("contactId")) is int:
            record["contactId"] = cluster.get(record["contactId"], record["contactId"])
    rows = people.merge_duplicate_contacts(spark, folder).collect()
    assert {(r["entity"], r["id"]): (json.loads(r["record"]), r["merged_ids"]) for r in rows} == want and len(rows) == len(want)
    assert all(r["contact_id"] == whole(json.loads(r["record"]).get("contactId")) for r in rows)
