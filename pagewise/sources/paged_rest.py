"""``paged_rest``: a Spark data source reading a paged list endpoint in parallel stripes.

Offsets never depend on responses, so pages can be fetched out of order:
partition ``p`` of ``P`` requests pages ``p, p+P, p+2P, ...`` and stops at
its own first page that is short, empty or failed.  Every response (or
transport failure) becomes one row of the page table; the global end-of-data
cut, failure check and record numbering are ordinary DataFrame steps on the
landed rows (``pagewise.plans.export``), so a stripe running past the end
costs at most ``P - 1`` extra requests and never changes the records.

Options: ``base_url``, ``path``, ``paging`` (``query`` or ``body``),
``default_body`` (JSON object), ``params`` (JSON object), ``take``,
``max_records``, ``parallelism``, ``run_id``, ``entity``, ``api_key_env``,
``token_env``, ``transport`` (``module:callable``), ``transport_args`` (JSON), ``retries`` and
``backoff`` (seconds) for failed requests, ``max_pages`` (a guard that raises
when a stripe exceeds it).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pagewise.sources.http import Connection, send_with_retries, strip_query

PAGE_SCHEMA = ("page_id bigint, run_id bigint, entity string, page_no bigint, skip bigint, requested int, "
               "attempt int, status int, url string, body string, fetched_at timestamp")


def count_records(text: str | None) -> int | None:
    """Records in a response body by the envelope rules; None when the body is not JSON."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if isinstance(v, list):
        return len(v)
    if isinstance(v, dict):
        for cand in (v.get("data"), v.get("value")):
            if isinstance(cand, list):
                return len(cand)
        inner = v.get("value")
        if isinstance(inner, dict) and isinstance(inner.get("data"), list):
            return len(inner["data"])
    return 0


def page_request(opts: dict, page_no: int) -> tuple[str, dict | None, dict | None, int] | None:
    """(method, query params, JSON body, requested) of page ``page_no``; None past a limit."""
    take = int(opts["take"])
    limit = opts.get("max_records")
    skip = page_no * take
    requested = take if limit in (None, "") else min(take, int(limit) - skip)
    if requested <= 0:
        return None
    params = json.loads(opts["params"]) if opts.get("params") else {}
    if opts["paging"] == "query":
        return "GET", {"skip": skip, "take": requested, **params}, None, requested
    body = {**json.loads(opts.get("default_body") or "{}"), "skip": skip, "take": requested, **params}
    return "POST", None, body, requested


def fetch_stripe(opts: dict, stripe: int, stripes: int, start: int = 0):
    """Page rows of one stripe: pages start + stripe, + stripes, ... until a short, empty or failed page.

    A rate-limited, failed or unanswered request is repeated; each answer is a row with its attempt number.
    """
    conn = Connection(opts["base_url"], opts.get("api_key_env") or None, opts.get("token_env") or None,
                      transport=opts.get("transport") or Connection.transport,
                      transport_args=opts.get("transport_args") or "{}",
                      retries=int(opts.get("retries", Connection.retries)),
                      backoff=float(opts.get("backoff", Connection.backoff)))
    transport = conn.open()
    headers = conn.auth_headers()
    run_id = int(opts.get("run_id", "0"))
    max_pages = int(opts["max_pages"]) if opts.get("max_pages") else None
    page_no = start + stripe
    while True:
        req = page_request(opts, page_no)
        if req is None:
            return
        if max_pages is not None and page_no >= max_pages:
            raise RuntimeError(f"stripe passed max_pages={max_pages}")
        method, params, body, requested = req
        tries = send_with_retries(transport, conn, method, conn.url(opts["path"]), headers, params, body)
        for attempt, (status, url, text) in enumerate(tries, 1):
            fetched = dt.datetime.now(dt.timezone.utc)
            # a fresh landing id: re-fetching a page must never look like a copy of an earlier landing
            yield (uuid.uuid4().int >> 65, run_id, opts.get("entity"), page_no, page_no * int(opts["take"]),
                   requested, attempt, status, url if method == "GET" else strip_query(url), text, fetched)
        n = count_records(text)
        if status is None or 400 <= status <= 599 or n is None or n < requested:
            return
        page_no += stripes


class PagedRestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.opts = dict(options)
        self.stripes = int(self.opts.get("parallelism", "4"))

    def partitions(self):
        return [InputPartition(i) for i in range(self.stripes)]

    def read(self, partition):
        yield from fetch_stripe(self.opts, partition.value, self.stripes)


class PagedRest(DataSource):
    @classmethod
    def name(cls):
        return "paged_rest"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedRestReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedRest)
