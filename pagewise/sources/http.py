"""HTTP transport for executors: authenticated JSON calls with timeout and bounded retry.

Credentials never travel in plans or tables: options name the environment
variables that hold them and each executor reads its own environment.  A key
is sent as ``x-api-key`` and a token as ``Authorization: Bearer <token>``
(both when both are set); at least one is required before any request.
Every request sends ``Accept: application/json`` and a fixed User-Agent;
per-request headers override these.

The transport is injectable: ``transport`` names an importable factory
``module:callable`` returning an object with ``send(method, url, headers,
params, body) -> (status, url, text)``.  Executors import it, so it must be
on their Python path.
"""

from __future__ import annotations

import importlib
import json
import os
import random
import time
from dataclasses import dataclass
from urllib.parse import urljoin, urlsplit, urlunsplit

USER_AGENT = "pagewise/1.0"


@dataclass(frozen=True)
class Connection:
    base_url: str
    api_key_env: str | None = None
    token_env: str | None = None
    timeout: float = 30.0
    retries: int = 3
    backoff: float = 1.0
    transport: str = "pagewise.sources.http:RequestsTransport"
    transport_args: str = "{}"

    def auth_headers(self) -> dict[str, str]:
        key = os.environ.get(self.api_key_env, "") if self.api_key_env else ""
        token = os.environ.get(self.token_env, "") if self.token_env else ""
        if not key and not token:
            raise PermissionError("no credentials: set the environment variable named by api_key_env or token_env")
        headers = {}
        if key:
            headers["x-api-key"] = key
        if token:
            headers["Authorization"] = f"Bearer {token}"
        return headers

    def url(self, path: str) -> str:
        return self.base_url.rstrip("/") + path

    def open(self):
        module, _, name = self.transport.partition(":")
        return getattr(importlib.import_module(module), name)(self, **json.loads(self.transport_args))


class RequestsTransport:
    """One ``requests`` session; drops the API key on redirects to another host."""

    def __init__(self, connection: Connection, **_):
        import requests

        self.connection = connection
        self.session = requests.Session()
        self.session.headers.update({"User-Agent": USER_AGENT, "Accept": "application/json"})
        self.session.max_redirects = 5

    def send(self, method, url, headers, params, body):
        import requests

        try:
            resp = self.session.request(method, url, headers=headers, params=params, json=body,
                                        timeout=self.connection.timeout, allow_redirects=False)
            hops = 0
            while resp.is_redirect and hops < 5:
                target = urljoin(resp.url, resp.headers["location"])
                same_host = urlsplit(target).netloc == urlsplit(url).netloc
                hdrs = headers if same_host else {k: v for k, v in headers.items()
                                                  if k.lower() not in ("x-api-key", "authorization")}
                resp = self.session.request(method, target, headers=hdrs, json=body,
                                            timeout=self.connection.timeout, allow_redirects=False)
                hops += 1
            return resp.status_code, resp.url, resp.text
        except requests.RequestException:
            return None, url, None


def call(transport, connection: Connection, method: str, path: str, params=None, body=None, headers=None):
    """One request with bounded retry on 429/5xx and transport errors; returns (status, url, text, attempts)."""
    merged = {**connection.auth_headers(), **(headers or {})}
    tries = list(send_with_retries(transport, connection, method, connection.url(path), merged, params, body))
    status, final_url, text = tries[-1]
    return status, strip_query(final_url), text, len(tries)


def send_with_retries(transport, connection: Connection, method: str, url: str, headers, params, body):
    """Every answer (status, url, text) until one is final or the retries are used up, with growing waits between."""
    for attempt in range(connection.retries + 1):
        if attempt:
            time.sleep(connection.backoff * (2 ** (attempt - 1)) * (0.5 + random.random() / 2))
        answer = transport.send(method, url, headers, params, body)
        yield answer
        if not (answer[0] is None or answer[0] == 429 or 500 <= answer[0] <= 599):
            return


def strip_query(url: str | None) -> str | None:
    if url is None:
        return None
    parts = urlsplit(url)
    return urlunsplit((parts.scheme, parts.netloc, parts.path, "", ""))


def send_partition(connection: Connection):
    """A ``mapInPandas`` function sending each row's request with one transport per partition.

    Input columns: request_id, verb, path, params (JSON text), json (JSON text),
    headers (map).  Output: request_id, status, url, body, attempts.
    """
    import pandas as pd

    def run(batches):
        transport = connection.open()
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                params = json.loads(r.params) if r.params is not None else None
                body = json.loads(r.json) if r.json is not None else None
                headers = dict(r.headers) if r.headers is not None else {}
                status, url, text, attempts = call(transport, connection, r.verb, r.path, params, body, headers)
                out.append((r.request_id, status, url, text, attempts))
            yield pd.DataFrame(out, columns=["request_id", "status", "url", "body", "attempts"])

    return run


SEND_SCHEMA = "request_id bigint, status int, url string, body string, attempts int"
