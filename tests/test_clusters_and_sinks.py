"""Duplicate clusters against union-find, and export files read back."""

import json
import os
import re
import tempfile

from conftest import data_dir
from pagewise.plans import clusters, export, snapshot
from pagewise.sinks import files


def test_clusters_match_union_find(spark):
    root = os.path.join(data_dir(), "sf0.01")
    contacts = snapshot.typed_contacts(spark, root).collect()
    parent = {c["id"]: c["id"] for c in contacts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for c in contacts:
        keys = []
        if c["email"] and c["email"].strip().lower():
            keys.append("e" + c["email"].strip().lower())
        digits = re.sub(r"[^0-9]", "", c["phone"] or "")
        if digits:
            keys.append("p" + digits)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(c["id"])
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = c["id"]
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in clusters.contact_duplicate_clusters(spark, root).collect()}
    assert got == want


def test_export_files_round_trip(spark):
    root = os.path.join(data_dir(), "sf0.01")
    out = tempfile.mkdtemp(prefix="pagewise-export-")
    summary = export.export_files(spark, root, out).collect()
    exported = [s for s in summary if s["outcome"] == "exported"]
    lines = export.export_runs_jsonl(spark, root)
    cells = export.export_runs_csv(spark, root)
    started = {r["run_id"]: r["started_at"] for r in spark.read.parquet(f"{root}/export_runs.parquet").collect()}
    survivor = {}
    for s in exported:
        best = survivor.get(s["output"])
        if best is None or (started[s["run_id"]], s["run_id"]) > (started[best], best):
            survivor[s["output"]] = s["run_id"]
    for s in exported:
        folder = files.output_folder(spark, out, s["output"])
        if survivor[s["output"]] != s["run_id"]:
            continue
        if s["format"] == "jsonl":
            parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
            back = [json.loads(line) for f in parts for line in open(os.path.join(folder, f), encoding="utf-8")]
            want = [json.loads(r["line"]) for r in lines.where(f"run_id = {s['run_id']}").orderBy("record_no").collect()]
            assert len(back) == s["n_records"] == len(want)
            assert back == want
        else:
            if s["n_records"] == 0:
                assert not any(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.startswith("part-"))
                continue
            back = spark.read.csv(folder, header=True, multiLine=True, escape='"')
            assert back.count() == s["n_records"]
            header = [r["key"] for r in cells.where(f"run_id = {s['run_id']}").select("col", "key").distinct()
                      .orderBy("col").collect()]
            assert back.columns == header
            by_record = {}
            for r in cells.where(f"run_id = {s['run_id']}").collect():
                by_record.setdefault(r["record_no"], {})[r["col"]] = r["cell"]
            want = sorted((tuple(v[c] for c in range(len(header))) for v in by_record.values()), key=repr)
            got = sorted((tuple(r) for r in back.collect()), key=repr)
            assert got == want


def test_file_manifest_adds_up(spark):
    root = os.path.join(data_dir(), "sf0.01")
    manifest = export.export_file_manifest(spark, root).collect()
    lines = {}
    parts = {}
    for r in manifest:
        lines[r["output"]] = lines.get(r["output"], 0) + r["lines"]
        parts[r["output"]] = parts.get(r["output"], 0) + 1
    started = {r["run_id"]: r["started_at"] for r in spark.read.parquet(f"{root}/export_runs.parquet").collect()}
    best = {}
    for s in export.export_run_summary(spark, root).where("outcome = 'exported'").collect():
        if s["output"] not in best or (started[s["run_id"]], s["run_id"]) > best[s["output"]][0]:
            best[s["output"]] = ((started[s["run_id"]], s["run_id"]), s)
    for output, (_, s) in best.items():
        header_lines = parts.get(output, 0) if s["format"] == "csv" else 0
        assert lines.get(output, 0) == s["n_records"] + header_lines, output
