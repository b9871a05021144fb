"""URL verdicts against a plain scan over all rules."""

import numpy as np

from orderflow.llm import url_filter
from orderflow.llm.url_filter import SITE_RULES, DigestArray, filter_urls, judged_pages, write_digest_file
from orderflow.sources.tables import read_table


def by_hand(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules for h, _, p in [r.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule, "allow")


# Made-up addresses: no scheme, odd case, empty parts, look-alike hosts.
ODD = [None, "", "org/x", "http://ORG/", "http://example.org", "http://example.org?x=/es/", "https://a.b.Example.org/en/12#t",
       "https://notexample.org/en/1", "ftp://x.com/de", "ftp://x.com/de/", "a://b://c.org/fr/", "http://x.com/fr/\nz?y", "http://É.com/de/ü", "http://.org/é"]


def test_pages_and_odd_urls(spark, tables_dir):
    urls = {r.page_id: r.url for r in read_table(spark, tables_dir, "pages").collect()}
    rows = judged_pages(spark, tables_dir).collect()
    assert len(rows) == len(urls) and any(r.rule for r in rows)
    assert all(tuple(r)[1:] == by_hand(urls[r.page_id], SITE_RULES) for r in rows)
    odd = spark.createDataFrame([(i, u, 1) for i, u in enumerate(ODD)] * 2, "page_id long, url string, rule int")
    rows = filter_urls(odd, SITE_RULES).collect()
    assert len(rows) == 2 * len(ODD)
    for r in rows:
        assert tuple(r)[1:] == by_hand(ODD[r.page_id], SITE_RULES)
    assert filter_urls(odd.limit(0), SITE_RULES).count() == 0
    assert {r.verdict for r in filter_urls(odd, {}, "block").collect()} == {"block"}


def test_colliding_hashes_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: len(text))
    write_digest_file({"a.org/": "block", "b.org/": "allow", "long.org/": "allow"}, str(tmp_path / "rules"))
    rules = DigestArray(str(tmp_path / "rules"))
    found = rules.find([b"b.org/", b"c.org/", b"a.org/", b"x"])
    assert [rules.text(k) if k >= 0 else None for k in found] == [b"b.org/", None, b"a.org/", None]
    assert np.all(np.diff(rules.digests.astype(int)) >= 0)
