"""Snapshot and typed tables against the plain-Python model."""

import datetime as dt

import pytest

from conftest import scale_folders
from model import Model, canon, loads, snapshot, typed_value
from pagewise.plans import snapshot as S

FOLDERS = scale_folders()

TYPED = {
    "typed_jobs": ("jobs", [("name", "name", "text"), ("contact_id", "contactId", "int"), ("status", "status", "text"),
                            ("value", "value", "amount"), ("city", "address.city", "text"),
                            ("created_at", "createdAt", "ts"), ("last_update", "lastUpdate", "ts")]),
    "typed_activities": ("activities", [("type", "type", "text"), ("subject", "subject", "text"),
                                        ("contact_id", "contactId", "int"), ("job_id", "jobId", "int"),
                                        ("done", "done", "bool"), ("notes", "notes", "text"),
                                        ("last_update", "lastUpdate", "ts")]),
    "typed_tasks": ("tasks", [("title", "title", "text"), ("assignee_id", "assigneeId", "int"), ("job_id", "jobId", "int"),
                              ("priority", "priority", "text"), ("due_date", "dueDate", "date"),
                              ("completed", "completed", "bool"), ("last_update", "lastUpdate", "ts")]),
    "typed_contracts": ("contracts", [("job_id", "jobId", "int"), ("contact_id", "contactId", "int"),
                                      ("status", "status", "text"), ("amount", "amount", "amount"),
                                      ("signed_at", "signedAt", "ts"), ("last_update", "lastUpdate", "ts")]),
    "typed_invoices": ("invoices", [("number", "number", "text"), ("contact_id", "contactId", "int"),
                                    ("contract_id", "contractId", "int"), ("amount", "amount", "amount"),
                                    ("paid", "paid", "bool"), ("issued_at", "issuedAt", "date"),
                                    ("last_update", "lastUpdate", "ts")]),
    "typed_contacts": ("contacts", [("first_name", "firstName", "text"), ("last_name", "lastName", "text"),
                                    ("company_name", "companyName", "text"), ("email", "email", "text"),
                                    ("phone", "phone", "text"), ("tags", "tags", "tags"), ("city", "address.city", "text"),
                                    ("zip", "address.zip", "text"), ("last_update", "lastUpdate", "ts")]),
}


@pytest.fixture(scope="module", params=FOLDERS, ids=lambda p: p.rstrip("/").split("/")[-1])
def case(request):
    m = Model(request.param)
    return request.param, m, snapshot(m)


def _utc(t):
    return None if t is None else t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t


def test_upsert_entity_snapshot(spark, case):
    root, m, snap = case
    got = {(r["entity"], r["id"]): (canon(loads(r["record"])), _utc(r["last_update"]), r["run_id"], r["record_no"], r["n_versions"])
           for r in S.upsert_entity_snapshot(spark, root).collect()}
    want = {k: (canon(v[0]), v[1], v[2], v[3], v[4]) for k, v in snap.items()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k][1:], want[k][1:]) for k in bad[:5]]


@pytest.mark.parametrize("job", sorted(TYPED))
def test_typed_tables(spark, case, job):
    root, m, snap = case
    entity, fields = TYPED[job]
    got = {r["id"]: tuple(_utc(r[c]) if isinstance(r[c], dt.datetime) else r[c] for c, _, _ in fields)
           for r in getattr(S, job)(spark, root).collect()}
    want = {k[1]: tuple(typed_value(v[0], path, kind) for _, path, kind in fields)
            for k, v in snap.items() if k[0] == entity}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]


def test_entity_views_answer_sql(spark, case):
    root, m, snap = case
    views = S.register_entity_views(spark, root)
    assert "contacts" in views and "typed_invoices" in views
    n = spark.sql("SELECT count(*) AS n FROM contacts").collect()[0]["n"]
    assert n == sum(1 for k in snap if k[0] == "contacts")
    joined = spark.sql("SELECT count(*) AS n FROM typed_invoices i JOIN typed_contacts c ON i.contact_id = c.id")
    assert joined.collect()[0]["n"] >= 0
