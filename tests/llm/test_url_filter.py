import re

from pagewise.llm import url_filter
from pagewise.llm.queries import URL_RULES

HOSTS = ["example.com", "www.example.com", "a.www.EXAMPLE.com", "notexample.com", "x.net", "net", "com", "y.org", "internet", "é.net", ""]
PATHS = ["", "/", "/en/", "/en", "/en/a?b=/es/", "/es/1", "/fr/x#y", "?q=/fr/", "#/es/", "/EN/", "/de/es/"]


def plain(url):
    """Host, path and longest fitting rule."""
    _, known, rest = (url or "").partition("://")
    if not known:
        return "", "", None
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [rule for rule in URL_RULES for name, _, start in [rule.partition("/")]
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start)]
    return host, path, max(fits, key=len, default=None)


def test_rules_equal_a_plain_version(spark):
    urls = [f"{scheme}://{host}{path}" for scheme in ("http", "HTTPS") for host in HOSTS for path in PATHS]
    urls += [None, "", "example.com/en/", "a://b://example.com/en/", "http://", "http://example.com/" + "x" * 100_000]
    pages = list(enumerate(urls)) + [(0, urls[0]), (None, "http://x.net/es/"), (7, "http://y.org/z")]
    frame = spark.createDataFrame([(i, url, "kept apart") for i, url in pages], "page_id bigint, url string, rule string")
    rows = url_filter.judge(frame, URL_RULES).collect()
    assert sorted(str((r["page_id"], r["host"], r["path"], r["rule"])) for r in rows) == sorted(str((i, *plain(url))) for i, url in pages)
    assert all(r["verdict"] == URL_RULES[r["rule"]] if r["rule"] else r["verdict"] in ("allow", "block") for r in rows)


def test_without_labels_of_both_kinds(spark):
    frame = spark.createDataFrame([(1, "http://y.org/"), (2, None)], "page_id bigint, url string")
    assert {r["verdict"] for r in url_filter.judge(frame, URL_RULES).collect()} == {"allow"}
    assert url_filter.judge(frame.limit(0), URL_RULES).collect() == []
