"""Snapshot reports, earlier exports, request rendering and sketches against plain Python."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal
from urllib.parse import urlencode

import pyarrow.parquet as pq
import pytest

from conftest import scale_folders
from model import Model, Obj, canon, is_int, jtype, loads, parse_ts, snapshot, try_loads, typed_value
from pagewise.plans import approx, health, previous, requests, snapshot as S

FOLDERS = scale_folders()


@pytest.fixture(scope="module", params=FOLDERS, ids=lambda p: p.rstrip("/").split("/")[-1])
def case(request):
    m = Model(request.param)
    return request.param, m, snapshot(m)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _utc(t):
    return None if t is None else (t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t)


def test_contact_references(spark, case):
    root, m, snap = case
    contacts = {k[1] for k in snap if k[0] == "contacts"}
    refs, orphans = Counter(), []
    for (entity, rid), v in snap.items():
        if entity in ("jobs", "activities", "contracts", "invoices"):
            c = v[0].get_last("contactId")
            if is_int(c):
                refs[(c, entity)] += 1
                if c not in contacts:
                    orphans.append((entity, rid, c))
    want = sorted(((c, e, n, c in contacts) for (c, e), n in refs.items()), key=repr)
    assert rows(S.contact_reference_counts(spark, root), "contact_id", "entity", "refs", "known") == want
    assert rows(S.orphan_contact_references(spark, root), "entity", "id", "contact_id") == sorted(orphans, key=repr)


def test_activity_invoice_job_summaries(spark, case):
    root, m, snap = case
    acts = defaultdict(lambda: [0, 0, None])
    inv = defaultdict(lambda: [0, None, None])
    jobs = defaultdict(lambda: [0, None])
    for (entity, _), v in snap.items():
        el = v[0]
        if entity == "activities":
            c = typed_value(el, "contactId", "int")
            if c is not None:
                a = acts[c]
                a[0] += 1
                a[1] += int(typed_value(el, "done", "bool") is True)
                lu = typed_value(el, "lastUpdate", "ts")
                a[2] = lu if a[2] is None or (lu is not None and lu > a[2]) else a[2]
        elif entity == "invoices":
            c = typed_value(el, "contactId", "int")
            if c is not None:
                a = inv[c]
                a[0] += 1
                amt = typed_value(el, "amount", "amount")
                if amt is not None:
                    a[1] = (a[1] or Decimal(0)) + amt
                    if typed_value(el, "paid", "bool") is not True:
                        a[2] = (a[2] or Decimal(0)) + amt
        elif entity == "jobs":
            st = typed_value(el, "status", "text")
            key = st.strip().lower() if st is not None else None
            j = jobs[key]
            j[0] += 1
            val = typed_value(el, "value", "amount")
            if val is not None:
                j[1] = (j[1] or Decimal(0)) + val
    got = [(a, b, c, _utc(d)) for a, b, c, d in rows(S.contact_activity_summary(spark, root), "contact_id",
                                                      "n_activities", "n_done", "last_update")]
    assert got == sorted(((c, *v) for c, v in acts.items()), key=repr)
    want = sorted(((c, n, t, (u if u is not None else (Decimal("0.00") if t is not None else None)))
                   for c, (n, t, u) in inv.items()), key=repr)
    assert rows(S.invoice_totals_per_contact(spark, root), "contact_id", "n_invoices", "total_amount", "unpaid_amount") == want
    assert rows(S.job_status_summary(spark, root), "status", "n_jobs", "total_value") == \
        sorted(((s, *v) for s, v in jobs.items()), key=repr)


def test_watermarks_profiles(spark, case):
    root, m, snap = case
    per = defaultdict(lambda: [None, 0])
    prof = defaultdict(lambda: [0, 0, set()])
    counts = Counter()
    for (entity, _), v in snap.items():
        p = per[entity]
        p[1] += 1
        if v[1] is not None and (p[0] is None or v[1] > p[0]):
            p[0] = v[1]
        counts[entity] += 1
        last = {}
        for k, x in v[0]:
            last[k] = x
        for k, x in last.items():
            a = prof[(entity, k)]
            a[0] += 1
            if x is None:
                a[1] += 1
            else:
                a[2].add(jtype(x))
    want = sorted(((e, mx, None if mx is None else json.dumps({"lastUpdate": mx.strftime("%Y-%m-%d")},
                                                             separators=(",", ":")), n)
                   for e, (mx, n) in per.items()), key=repr)
    got = [(e, _utc(t), p, n) for e, t, p, n in rows(S.incremental_watermarks(spark, root), "entity", "max_last_update",
                                                      "next_params", "records")]
    assert got == want
    want = sorted(((e, k, a[0], a[1], sorted(a[2]), a[0] / counts[e]) for (e, k), a in prof.items()), key=repr)
    got = rows(S.key_presence_profile(spark, root), "entity", "key", "present", "nulls", "types", "share")
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert all(abs(g[5] - w[5]) < 1e-12 for g, w in zip(got, want))


FORMS = [("date", r"\d{4}-\d{2}-\d{2}"), ("datetime", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"),
         ("datetime_z", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z"),
         ("datetime_offset", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+00:00")]


def test_timestamp_forms_and_repeats(spark, case):
    root, m, snap = case
    forms, reps = Counter(), defaultdict(list)
    for rid in m.good_runs():
        entity = m.runs[rid]["entity"]
        for n, _, _, el in m.exported(rid):
            if not isinstance(el, Obj):
                continue
            if not el.has("lastUpdate"):
                f = "absent"
            else:
                v = el.get_last("lastUpdate")
                f = "null" if v is None else next((name for name, p in FORMS if isinstance(v, str) and re.fullmatch(p, v)), "other")
            forms[(entity, f)] += 1
            if is_int(el.get_last("id")):
                reps[(rid, el.get_last("id"))].append((n, json.dumps(canon(el), sort_keys=True)))
    assert rows(S.timestamp_format_profile(spark, root), "entity", "form", "records") == \
        sorted(((e, f, n) for (e, f), n in forms.items()), key=repr)
    want = sorted(((rid, i, len(v), min(x[0] for x in v), max(x[0] for x in v), len({x[1] for x in v}) == 1)
                   for (rid, i), v in reps.items() if len(v) > 1), key=repr)
    assert rows(S.repeated_records_in_run(spark, root), "run_id", "id", "occurrences", "first_record_no",
                "last_record_no", "identical") == want


def test_changes_between_full_exports(spark, case):
    root, m, snap = case
    full = [rid for rid in m.good_runs() if m.runs[rid]["params"] is None and m.runs[rid]["max_records"] is None
            and m.reached_end.get(rid, False)]
    by_entity = defaultdict(list)
    for rid in full:
        by_entity[m.runs[rid]["entity"]].append((m.runs[rid]["started_at"], rid))
    def latest(rid):
        out = {}
        for n, _, _, el in m.exported(rid):
            if isinstance(el, Obj) and is_int(el.get_last("id")):
                out[el.get_last("id")] = json.dumps(canon(el), sort_keys=True)
        return out
    want = []
    for entity, rs in by_entity.items():
        rs.sort()
        for (_, prev), (_, cur) in zip(rs, rs[1:]):
            a, b = latest(cur), latest(prev)
            for i in a.keys() | b.keys():
                ch = "added" if i not in b else "removed" if i not in a else "changed" if a[i] != b[i] else None
                if ch:
                    want.append((cur, prev, entity, i, ch))
    assert rows(S.records_changed_between_runs(spark, root), "run_id", "prev_run_id", "entity", "id", "change") == \
        sorted(want, key=repr)


def _lines(root):
    out = []
    for r in pq.read_table(f"{root}/export_lines.parquet").to_pylist():
        clean = re.sub("\r+$", "", r["line"][1:] if r["line"].startswith("﻿") else r["line"])
        if clean.strip() == "":
            continue
        ok, v = try_loads(clean)
        reason = None if ok and isinstance(v, Obj) and is_int(v.get_last("id")) else \
            "not_json" if not ok else "not_object" if not isinstance(v, Obj) else "no_integer_id"
        name = r["file"].rsplit("/", 1)[-1]
        entity = name.rsplit("-", 1)[0] if "-" in name else name
        out.append((r["file"], r["line_no"], entity, v.get_last("id") if reason is None else None, clean, reason, r["line"]))
    return out


def test_previous_exports(spark, case):
    root, m, snap = case
    lines = _lines(root)
    assert rows(previous.load_previous_exports(spark, root), "file", "line_no", "entity", "id", "record") == \
        sorted(((f, n, e, i, c) for f, n, e, i, c, r, _ in lines if r is None), key=repr)
    assert rows(previous.quarantine_export_lines(spark, root), "file", "line_no", "reason", "line") == \
        sorted(((f, n, r, raw) for f, n, e, i, c, r, raw in lines if r is not None), key=repr)
    old = {}
    for f, n, e, i, c, r, _ in lines:
        if r is None and ((e, i) not in old or (f, n) > old[(e, i)][:2]):
            old[(e, i)] = (f, n, c)
    want = []
    for (e, i), (f, n, c) in old.items():
        cur = snap.get((e, i))
        if cur is None:
            want.append((e, i, "missing", f, n))
        elif canon(loads(c)) != canon(cur[0]):
            want.append((e, i, "changed", f, n))
    assert rows(previous.reconcile_previous_exports(spark, root), "entity", "id", "state", "file", "line_no") == \
        sorted(want, key=repr)


def _form(params):
    if params is None:
        return ""
    pairs = []
    for k, v in loads(params):
        vals = v if isinstance(v, list) and not isinstance(v, Obj) else [v]
        for x in vals:
            if x is None:
                continue
            pairs.append((k, "True" if x is True else "False" if x is False else x))
    return urlencode(pairs)


def test_bulk_requests(spark, case):
    root, m, snap = case
    reqs = pq.read_table(f"{root}/fetch_requests.parquet").to_pylist()
    want, urls = [], []
    for r in reqs:
        verb = r["method"].strip().upper()
        p_ok, p = try_loads(r["params"]) if r["params"] is not None else (True, None)
        reason = ("bad_method" if verb not in ("GET", "POST") else
                  "bad_params" if r["params"] is not None and (not p_ok or not isinstance(p, Obj)
                                                              or any(isinstance(x, Obj) for _, x in p)) else
                  "body_on_get" if verb == "GET" and r["json"] is not None else
                  "bad_body" if r["json"] is not None and not try_loads(r["json"])[0] else None)
        want.append((r["request_id"], verb, reason is None, reason))
        if reason is None:
            q = _form(r["params"])
            url = requests.DEFAULT_BASE_URL + r["path"] + ("?" + q if q else "")
            headers = dict(r["headers"])
            if not any(k.lower() == "accept" for k in headers):
                headers["Accept"] = "application/json"
            headers = {k: "***" if k.lower() in ("authorization", "x-api-key") else v for k, v in headers.items()}
            urls.append((r["request_id"], verb, url, sorted(headers.items())))
    assert rows(requests.validate_bulk_requests(spark, root), "request_id", "verb", "valid", "reason") == sorted(want, key=repr)
    got = sorted(((r["request_id"], r["verb"], r["url"], sorted(r["headers"].items()))
                  for r in requests.bulk_request_urls(spark, root).collect()), key=repr)
    assert got == sorted(urls, key=repr)


def test_render_page_requests(spark, case):
    root, m, snap = case
    want = []
    for (rid, page_no), f in m.final.items():
        run = m.runs[rid]
        if m.verdict(run) is not None:
            continue
        spec = m.specs[run["entity"]]
        base = run["base_url"].rstrip("/")
        params = loads(run["params"].strip()) if run["params"] is not None else Obj()
        if spec["pagination"] == "query":
            pairs = [("skip", f["skip"]), ("take", f["requested"])]
            url = base + spec["path"] + "?" + urlencode(pairs) + ("&" + _form(run["params"].strip()) if _form(run["params"].strip() if run["params"] else None) else "")
            want.append((rid, page_no, "GET", url, None, url == f["url"]))
        else:
            body = {}
            for k, v in (loads(spec["default_body"]) if spec["default_body"] else Obj()):
                body[k] = v
            body["skip"], body["take"] = f["skip"], f["requested"]
            for k, v in params:
                body[k] = v
            url = base + spec["path"]
            want.append((rid, page_no, "POST", url, canon(Obj(body.items())), url == f["url"]))
    got = [(a, b, c, d, None if e is None else canon(loads(e)), g) for a, b, c, d, e, g in
           rows(health.render_page_requests(spark, root), "run_id", "page_no", "method", "url", "body", "url_matches")]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_sketches_and_sample(spark, case):
    root, m, snap = case
    ids, bodies = defaultdict(list), defaultdict(list)
    for rid in m.good_runs():
        for n, _, _, el in m.exported(rid):
            if isinstance(el, Obj) and is_int(el.get_last("id")):
                ids[m.runs[rid]["entity"]].append(el.get_last("id"))
    for f in m.final.values():
        if f["body"] is not None:
            bodies[f["entity"]].append(len(f["body"].encode("utf-8")))
    for r in approx.approx_distinct_record_ids(spark, root).collect():
        exact = len(set(ids[r["entity"]]))
        assert r["records"] == len(ids[r["entity"]]) and abs(r["est_ids"] - exact) <= 0.05 * exact
    for r in approx.approx_body_size_quantiles(spark, root).collect():
        sizes = sorted(bodies[r["entity"]])
        assert r["pages"] == len(sizes)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            import math
            exact = sizes[max(0, math.ceil(q * len(sizes)) - 1)]
            assert abs(r[col] - exact) <= 0.05 * exact, (r["entity"], q, r[col], exact)
    sample = approx.sample_records(spark, root)
    again = approx.sample_records(spark, root)
    assert rows(sample, "run_id", "record_no") == rows(again, "run_id", "record_no")
    per = Counter(r["entity"] for r in sample.collect())
    total = Counter(m.runs[rid]["entity"] for rid in m.good_runs() for _ in m.exported(rid))
    for e, n in total.items():
        assert abs(per.get(e, 0) - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5 + 1


def test_entity_header_union(spark, case):
    root, m, snap = case
    first, runs = {}, defaultdict(set)
    for rid in m.good_runs():
        run = m.runs[rid]
        for n, _, _, el in m.exported(rid):
            if isinstance(el, Obj):
                for kpos, (k, _) in enumerate(el):
                    key = (run["entity"], k)
                    order = (run["started_at"], rid, n, kpos)
                    if key not in first or order < first[key]:
                        first[key] = order
                    runs[key].add(rid)
    want = []
    for entity in {e for e, _ in first}:
        keys = sorted((o, k) for (e, k), o in first.items() if e == entity)
        want += [(entity, k, i, len(runs[(entity, k)])) for i, (_, k) in enumerate(keys)]
    assert rows(health.entity_header_union(spark, root), "entity", "key", "col", "runs") == sorted(want, key=repr)
