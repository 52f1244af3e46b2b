"""Url verdicts against a loop over all rules."""

from __future__ import annotations

import re

from tripworks.llm.url_filter import PATTERN_RULES, SITE_RULES, judge_urls, page_verdicts

SITES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]
URLS = [None, "", "no scheme", "http://example.com", "http://EXAMPLE.com/en/1", "http://www.example.com/en/",
        "http://a.www.example.com/en/x?y", "http://notexample.com/en/", "http://x.net/es/?q", "http://x.net/ES/",
        "http://net/fr/1#a", "http://x.net/de/", "a://b://c.com/x", "http://x.org/login", "http://ads-track.x.org/",
        "http://x.org/reads-now", "http://x.org?u=http://y.com/", "HTTP://com/", "http://x.com:80/en/",
        "http://x.org/a\nb/cart", "http://doubleclick.org/", "http://é.com/en/"]


def expected(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), v, h + p) for v, h, p in SITES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, max(fits)[2], max(fits)[1]
    blocked = any(re.search(r.pattern, host + path) for r in PATTERN_RULES)
    return host, path, None, "block" if blocked else "allow"


def test_verdicts(spark, tmp_path):
    rows = [(i, u, "x", "x") for i, u in enumerate(URLS)] * 2
    spark.createDataFrame(rows, "page_id long, url string, host string, rule string").write.parquet(
        str(tmp_path / "pages.parquet"))
    got = page_verdicts(spark, str(tmp_path))
    assert "Python" not in got._jdf.queryExecution().toString()
    assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in got.collect()) == sorted(
        (i, *(x or "" for x in expected(u))) for i, u, *_ in rows)


def test_no_rows_and_no_rules(spark):
    empty = spark.createDataFrame([], "url string")
    assert judge_urls(empty, SITE_RULES).collect() == []
    one = spark.createDataFrame([("http://a.b/c",)], "url string")
    assert judge_urls(one, ()).first().verdict == "allow"
