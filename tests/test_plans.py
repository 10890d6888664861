"""Plan shape: what the optimizer is asked to do stays scalable."""

import os
import re

import pytest

from conftest import data_dir
from pagewise.operators import columns, pages
from pagewise.plans import approx, clusters, export, health, pacing, previous, requests, snapshot
from pagewise.sources.landing import Landing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def test_final_attempts_need_one_exchange(spark, root):
    text = plan(pages.parsed_landings(pages.final_attempts(Landing.at(spark, root).pages)))
    assert text.count("Exchange hashpartitioning(run_id") == 1
    assert "Window" not in text
    # partial aggregation before the exchange collapses copies of a page in each task
    assert re.search(r"(Sort|ObjectHash|Hash)Aggregate\(keys=\[run_id#\d+L, page_no#\d+L\], functions=\[partial_", text)


JOBS = [export.validate_run_options, export.unwrap_envelopes, export.end_of_data_cutoff, export.failed_pages,
        export.explode_pages, export.first_records, export.discover_keys, export.widen_records,
        export.export_record_count, export.export_runs_jsonl, export.export_runs_csv, export.export_run_summary,
        health.page_gaps, health.run_audit_report, health.retry_outcomes, health.overfetch_requests,
        health.capped_page_warnings, health.entity_header_union, health.render_page_requests,
        health.resume_interrupted_runs, snapshot.upsert_entity_snapshot, snapshot.typed_estimate_lines,
        snapshot.contact_reference_counts, snapshot.records_changed_between_runs, snapshot.key_presence_profile,
        previous.reconcile_previous_exports, requests.bulk_request_urls, approx.approx_top_contacts,
        pacing.predict_rate_limited_requests]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_pairwise_joins(spark, root, job):
    text = plan(job(spark, root))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_failure_filter_reaches_the_scan(spark, root):
    text = plan(export.failed_pages(spark, root))
    assert re.search(r"PushedFilters: \[[^\]]*IsNull\(status\)", text)


def test_light_passes_do_not_read_record_arrays(spark, root):
    text = plan(export.export_record_count(spark, root))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and not any(re.search(r"(^|,)records:", s) for s in schemas)


def test_cluster_edges_have_no_pairs(spark, root):
    contacts = snapshot.typed_contacts(spark, root)
    edges = clusters.match_keys(contacts)
    assert edges.count() <= 2 * contacts.count()


def test_bodies_of_pages_landed_once_are_not_aggregated(spark):
    rows = [(1, 0, 10, 1, "once"), (1, 1, 11, 1, "first"), (1, 1, 12, 2, "last"), (1, 2, 13, 1, "copy"), (1, 2, 13, 1, "copy"),
            (1, None, 14, 1, "no page"), (1, None, 15, 2, "no page again"), (2, None, None, 1, "no id")]
    landings = spark.createDataFrame([(*r, None) for r in rows],
                                     "run_id bigint, page_no bigint, page_id bigint, attempt int, body string, fetched_at timestamp")
    final = pages.final_attempts(landings)
    assert "LeftAnti" in plan(final)
    assert {(r["run_id"], r["page_no"], r["body"], r["attempts"]) for r in final.collect()} == {
        (1, 0, "once", 1), (1, 1, "last", 2), (1, 2, "copy", 1), (1, None, "no page again", 2), (2, None, "no id", 0)}
    assert final.count() == 5


def test_keys_are_found_without_sorting_them(spark):
    found = [(1, 5, '{"b":1,"a":2}'), (1, 3_000_000_000, '{"c":1}'), (1, 6, '{"d":1,"a":2}'), (2, 0, '{"a":1,"b":2,"a":3}')]
    header = columns.discover_keys(spark.createDataFrame(found, "run_id bigint, record_no bigint, record string"))
    assert "SortAggregate" not in plan(header)
    assert sorted((r["run_id"], r["col"], r["key"], r["first_record_no"]) for r in header.collect()) == [
        (1, 0, "b", 5), (1, 1, "a", 5), (1, 2, "d", 6), (1, 3, "c", 3_000_000_000), (2, 0, "a", 0), (2, 1, "b", 0)]


def test_parsed_pages_stay_where_they_are_when_records_are_taken_from_them(spark, root):
    ex = export.Export.at(spark, root)
    for found in (ex.records, ex.exported_from(ex.exported_pages)):
        text = plan(found)
        assert text.count("Exchange hashpartitioning") == 1 and "Sort [" not in text  # the light page rows come to them
        assert re.search(r"Bucketed: true.*records:", text)
