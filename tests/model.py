"""A plain-Python model of the export rules, for checking the Spark jobs.

It follows the same written rules as the jobs but shares no code with them:
JSON is parsed with the standard library, runs are walked page by page like a
one-at-a-time pager would, and everything happens in memory.  It is meant for
the small test tables only.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


class Obj(list):
    """A JSON object as its ordered (key, value) pairs, repeats kept."""

    def get_last(self, key, default=None):
        found = default
        for k, v in self:
            if k == key:
                found = v
        return found

    def has(self, key):
        return any(k == key for k, _ in self)


def _bad_constant(name):
    raise ValueError(name)


def loads(text):
    return json.loads(text, object_pairs_hook=Obj, parse_constant=_bad_constant)


def try_loads(text):
    if text is None:
        return False, None
    try:
        return True, loads(text)
    except (ValueError, RecursionError):
        return False, None


def jtype(v):
    if isinstance(v, Obj):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def canon(v):
    """Order-free canonical form of a JSON value (keys sorted, last value wins)."""
    if isinstance(v, Obj):
        d = {}
        for k, x in v:
            d[k] = x
        return {k: canon(x) for k, x in sorted(d.items())}
    if isinstance(v, list):
        return [canon(x) for x in v]
    if isinstance(v, float) and v == int(v) and not math.isinf(v):
        return int(v)
    return v


def ordered(v):
    """Order-keeping form of a JSON value (keys in document order, repeats kept)."""
    if isinstance(v, Obj):
        return ("obj", tuple((k, ordered(x)) for k, x in v))
    if isinstance(v, list):
        return ("arr", tuple(ordered(x) for x in v))
    if isinstance(v, float) and v == int(v) and not math.isinf(v):
        return int(v)
    return v


def read(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


class Model:
    def __init__(self, root):
        self.specs = {r["entity"]: r for r in read(root, "entity_specs")}
        self.runs = {r["run_id"]: r for r in read(root, "export_runs")}
        self.pages_raw = read(root, "api_pages")
        self._build()

    # -- pages --------------------------------------------------------------
    def _build(self):
        by_page = defaultdict(dict)
        for r in self.pages_raw:
            by_page[(r["run_id"], r["page_no"])][r["page_id"]] = r
        self.final = {}
        for key, landings in by_page.items():
            best = max(landings.values(), key=lambda r: (r["attempt"], r["fetched_at"], r["page_id"]))
            row = dict(best)
            row["attempts"] = len(landings)
            ok, v = try_loads(row["body"])
            row["parsed"] = ok
            shape, recs = 0, []
            if ok:
                if isinstance(v, list) and not isinstance(v, Obj):
                    shape, recs = 1, v
                elif isinstance(v, Obj):
                    data = v.get_last("data")
                    value = v.get_last("value")
                    if isinstance(data, list) and not isinstance(data, Obj):
                        shape, recs = 2, data
                    elif isinstance(value, list) and not isinstance(value, Obj):
                        shape, recs = 3, value
                    elif isinstance(value, Obj):
                        inner = value.get_last("data")
                        if isinstance(inner, list) and not isinstance(inner, Obj):
                            shape, recs = 4, inner
            row["shape"], row["records"], row["n_records"] = shape, recs, len(recs)
            row["body_value"] = v
            self.final[key] = row
        self.run_pages = defaultdict(dict)
        for (run_id, page_no), row in self.final.items():
            self.run_pages[run_id][page_no] = row
        self.kept = {}
        self.reached_end = {}
        for run_id, pages in self.run_pages.items():
            kept, p, end = [], 0, False
            while p in pages:
                row = pages[p]
                kept.append(row)
                if self.is_stop(row):
                    end = True
                    break
                p += 1
            self.kept[run_id] = kept
            self.reached_end[run_id] = end

    @staticmethod
    def is_failure(row):
        s = row["status"]
        return s is None or 400 <= s <= 599 or not row["parsed"]

    def is_stop(self, row):
        return self.is_failure(row) or row["n_records"] < row["requested"]

    @staticmethod
    def failure_kind(row):
        s = row["status"]
        if s is None:
            return "no_response"
        if 400 <= s <= 599:
            return "http_error"
        return "malformed"

    # -- runs ---------------------------------------------------------------
    def verdict(self, run):
        spec = self.specs.get(run["entity"])
        if spec is None:
            return "unknown_entity"
        if spec["pagination"] not in ("query", "body"):
            return "bad_pagination"
        if run["take"] <= 0:
            return "bad_take"
        if run["max_records"] is not None and run["max_records"] <= 0:
            return "bad_limit"
        if run["params"] is not None:
            ok, v = try_loads(run["params"].strip())
            if not ok or not isinstance(v, Obj):
                return "bad_params"
            if v.has("skip") or v.has("take"):
                return "paging_key_in_params"
            if spec["pagination"] == "query" and any(isinstance(x, Obj) for _, x in v):
                return "object_in_query"
        fmt = run["format"]
        if fmt is not None and fmt.strip().lower() not in ("jsonl", "csv"):
            return "bad_format"
        return None

    def failed_rows(self, run_id):
        return [r for r in self.kept.get(run_id, []) if self.is_failure(r)]

    def good_runs(self):
        return [rid for rid, run in self.runs.items() if self.verdict(run) is None and not self.failed_rows(rid)]

    def records(self, run_id):
        out, n = [], 0
        for page in self.kept.get(run_id, []):
            for pos, el in enumerate(page["records"]):
                out.append((n, page["page_no"], pos, el))
                n += 1
        return out

    def exported(self, run_id):
        limit = self.runs[run_id]["max_records"]
        recs = self.records(run_id)
        return recs if limit is None else [r for r in recs if r[0] < limit]

    def header(self, run_id):
        seen = {}
        for record_no, _, _, el in self.exported(run_id):
            if isinstance(el, Obj):
                for kpos, (k, _) in enumerate(el):
                    if k not in seen:
                        seen[k] = (record_no, kpos)
        keys = sorted(seen, key=lambda k: seen[k])
        return [(k, i, seen[k][0]) for i, k in enumerate(keys)]

    def summary(self, run_id):
        run = self.runs[run_id]
        fmt = (run["format"].strip().lower() if run["format"] is not None else "jsonl")
        output = run["output"] if run["output"] is not None else f"{run['entity']}.{fmt}"
        reason = self.verdict(run)
        if reason is not None:
            return (run_id, run["entity"], fmt, output, "rejected", reason, None, None)
        failed = sorted(self.failed_rows(run_id), key=lambda r: r["page_no"])
        if failed:
            return (run_id, run["entity"], fmt, output, "failed", self.failure_kind(failed[0]), None, None)
        ex = self.exported(run_id)
        if any(not isinstance(r[3], Obj) for r in ex):
            return (run_id, run["entity"], fmt, output, "failed", "non_object_record", None, None)
        limit = run["max_records"]
        complete = self.reached_end.get(run_id, False) or (limit is not None and len(self.records(run_id)) >= limit)
        return (run_id, run["entity"], fmt, output, "exported", None, len(ex), complete)


# -- cell and timestamp rules --------------------------------------------------

def cell(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (Obj, list)):
        return json.dumps(ordered_to_plain(v), separators=(",", ":"), ensure_ascii=False)
    return v


def ordered_to_plain(v):
    if isinstance(v, Obj):
        return {k: ordered_to_plain(x) for k, x in v}
    if isinstance(v, list):
        return [ordered_to_plain(x) for x in v]
    return v


TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|\+00:00)?)?$")


def parse_ts(text):
    import datetime as dt
    if not isinstance(text, str):
        return None
    m = TS.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, _ = m.groups()
    try:
        micro = int((frac or "0")[:6].ljust(6, "0"))
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro,
                           tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def amount(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def snapshot(m: Model):
    """(entity, id) -> (record element, last_update, run_id, record_no, n_versions)."""
    best, counts = {}, defaultdict(int)
    for rid in m.good_runs():
        run = m.runs[rid]
        for n, _, _, el in m.exported(rid):
            if not isinstance(el, Obj) or not is_int(el.get_last("id")):
                continue
            key = (run["entity"], el.get_last("id"))
            lu = parse_ts(el.get_last("lastUpdate"))
            order = (lu is not None, lu or 0, run["started_at"], rid, n)
            counts[key] += 1
            if key not in best or order > best[key][0]:
                best[key] = (order, el, lu, rid, n)
    return {k: (v[1], v[2], v[3], v[4], counts[k]) for k, v in best.items()}


def typed_value(el, path, kind):
    v = el
    for part in path.split("."):
        if not isinstance(v, Obj) or not v.has(part):
            return None
        v = v.get_last(part)
    if kind == "text":
        return v if isinstance(v, str) else None
    if kind == "int":
        return v if is_int(v) else None
    if kind == "bool":
        return v if isinstance(v, bool) else None
    if kind == "amount":
        return amount(v)
    if kind == "ts":
        return parse_ts(v)
    if kind == "date":
        t = parse_ts(v)
        return t.date() if t else None
    if kind == "tags":
        if isinstance(v, list) and not isinstance(v, Obj) and all(x is None or isinstance(x, str) for x in v):
            return list(v)
        return None
    raise ValueError(kind)
