from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from callmart.llm import url_filter
from callmart.llm.url_filter import ALLOW, BLOCK, Rule, judge

RULES = [Rule(BLOCK, "net", "/"), Rule(ALLOW, "shop.net", "/en/"), Rule(BLOCK, "shop.net", "/en/old")]


def judged(spark, urls, listed, rules=RULES):
    rows = spark.createDataFrame([(i, u, "mine", "mine") for i, u in enumerate(urls)], "id long, url string, host string, row string")
    got = judge(rows, spark.createDataFrame([(u,) for u in listed], "url string"), rules)
    assert set(got.columns) == {"id", "url", "row", "host", "path", "rule", "verdict"}
    return {r.url: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}


def test_the_longest_rule_decides_and_then_the_list(spark):
    got = judged(
        spark,
        ["http://a.net/x?q", "https://WWW.Shop.net/en/1", "http://shop.net/en/old#t", "http://notshop.net", "http://hot.org/a/?b=2&a=1",
         "https://www.hot.org:443/a?a=1&utm_source=x&b=2#f", "http://hot.org/b", "no scheme", None, ""],
        ["https://hot.org/a?a=1&b=2", "http://shop.net/en/1", None, None, "text"],
    )
    assert got == {
        "http://a.net/x?q": ("a.net", "/x", "net/", BLOCK),
        "https://WWW.Shop.net/en/1": ("www.shop.net", "/en/1", "shop.net/en/", ALLOW),
        "http://shop.net/en/old#t": ("shop.net", "/en/old", "shop.net/en/old", BLOCK),
        "http://notshop.net": ("notshop.net", "", None, ALLOW),
        "http://hot.org/a/?b=2&a=1": ("hot.org", "/a/", None, BLOCK),
        "https://www.hot.org:443/a?a=1&utm_source=x&b=2#f": ("www.hot.org:443", "/a", None, BLOCK),
        "http://hot.org/b": ("hot.org", "/b", None, ALLOW),
        "no scheme": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
    }


def test_a_full_filter_only_passes_more_urls_on(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "words_for", lambda bits: 8)
    urls = [f"http://h{i}.org/" for i in range(400)]
    got = judged(spark, urls, urls[::2])
    assert [got[u][3] for u in urls] == [BLOCK, ALLOW] * 200


def test_the_filter_misses_none_and_stops_most(spark):
    urls = spark.range(20_000).select(F.concat(F.lit("u"), "id").alias("url"))
    n_words = url_filter.words_for(16 * 10_000)
    bits = url_filter.filter_of(urls.limit(10_000), n_words)
    hashes = urls.select(F.xxhash64("url").alias("h")).toPandas()["h"].to_numpy(np.int64)
    words, wanted = url_filter.places(hashes, n_words)
    found = ((bits[words] & wanted) == wanted).all(1)
    assert found.sum() >= 10_000 and found.sum() < 10_300


def test_no_pages_and_no_list(spark):
    assert judged(spark, [], ["http://a.org"]) == {}
    assert judged(spark, ["http://a.org/"], [], [])["http://a.org/"][3] == ALLOW
