"""A made-up list API answering from memory, injected as the HTTP transport in tests."""

import json
from collections import Counter
from urllib.parse import parse_qs, urlencode


class FakeApi:
    """``rows`` records per path; pages capped at ``cap``; paths in ``fail`` answer 500.

    The first ``busy`` requests of each page answer 429; ``log`` names a file that gets a line per request.
    """

    def __init__(self, connection, rows=None, cap=1000, fail=(), envelope="data", busy=0, log=None):
        self.busy, self.log, self.asked = busy, log, Counter()
        self.rows = rows or {}
        self.cap = cap
        self.fail = set(fail)
        self.envelope = envelope

    def send(self, method, url, headers, params, body):
        if "x-api-key" not in headers and "Authorization" not in headers:
            return 401, url, "unauthorized"
        path = "/" + url.split("://", 1)[-1].split("/", 1)[-1].split("?")[0]
        if self.log:
            with open(self.log, "a") as f:
                f.write(path + "\n")
        if path == "/api/me/infos":
            return 200, url, '{"id": 1}'
        if path in self.fail:
            return 500, url, "upstream error"
        if method == "GET" and not params and "?" in url:
            params = {k: v[-1] for k, v in parse_qs(url.split("?", 1)[1]).items()}
            url = url.split("?", 1)[0]
        args = params if method == "GET" else body
        skip, take = int(args["skip"]), int(args["take"])
        self.asked[path, skip] += 1
        if self.asked[path, skip] <= self.busy:
            return 429, url, '{"message": "slow down"}'
        n = self.rows.get(path, 0)
        recs = [{"id": i, "name": f"row {i}"} for i in range(skip, min(n, skip + min(take, self.cap)))]
        full = url + ("?" + urlencode(params) if params else "")
        text = json.dumps(recs) if self.envelope == "bare" else json.dumps({self.envelope: recs})
        return 200, full, text
