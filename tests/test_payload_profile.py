"""The payload profile against a plain recursive count."""

from __future__ import annotations

import json

from feeds import feed_rows, write_feeds

from callmart.plans.payload_profile import outline, payload_field_profile
from callmart.sources.feeds import FEEDS, read_feed


def paths(value, path=""):
    """(path, type) of everything inside a JSON value."""
    inside = []
    if isinstance(value, dict):
        inside = [(f"{path}.{k}" if path else k, v) for k, v in value.items()]
    elif isinstance(value, list):
        inside = [(f"{path}[]", v) for v in value]
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    for p, v in inside:
        yield p, kinds.get(type(v), "number")
        yield from paths(v, p)


def by_hand(spark, feeds_dir):
    found = {}
    for feed in FEEDS:
        records = {(r.page_id, r.position): r for r in read_feed(spark, feeds_dir, feed).collect()}
        for r in records.values():
            try:
                body = json.loads(r.body)
            except ValueError:
                continue
            for key in set(paths(body)) if isinstance(body, dict) else ():
                n, first, last = found.get((feed, *key), (0, r.pull_id, r.pull_id))
                found[(feed, *key)] = n + 1, min(first, r.pull_id), max(last, r.pull_id)
    return sorted((*k, *v) for k, v in found.items())


def test_equals_a_recursive_count(spark, odd):
    assert sorted(map(tuple, payload_field_profile(spark, odd).collect())) == by_hand(spark, odd)


def test_unknown_deep_and_late_fields(spark):
    deep = "x"
    for _ in range(40):
        deep = {"in": [deep]}
    # Made-up payloads: a field that comes late, one with a dot in its name, and JSON held in text.
    calls = feed_rows([{"conversationId": "a", "n": 1, "Tag": None}, {"deep": deep}, "[1]", "{bad", {}], 1, 1)
    calls += feed_rows([{"conversationId": "b", "n": "1", "tag": [1, 2.5, True, [], {}], "a.b": 1, "a": {"b": 2}}], 9, 9) * 2
    feeds_dir = write_feeds(spark, {"call_feed": calls, "user_feed": feed_rows([{"id": '{"x": 1}'}], 3, 3, lookup=True)})
    got = sorted(map(tuple, payload_field_profile(spark, feeds_dir).collect()))
    assert got == by_hand(spark, feeds_dir)
    assert ("call_feed", "n", "string", 1, 9, 9) in got and ("call_feed", "a.b", "number", 1, 9, 9) in got
    assert ("user_feed", "id", "string", 1, 3, 3) in got


def test_records_that_differ_in_values_have_one_outline(spark):
    # Made-up bodies: quotes, brackets and numbers inside names and texts, and a long text.
    name = r'"a\"1 [,2"'
    bodies = [
        (f'{{{name} : "x", "n":[-1.5e+3, "t:1", null], "o":{{"5":"\\\\"}}}}',),
        (f'{{{name} : "{"y" * 50_000}", "n":[7, "{{\\"k\\":[1]}}", null], "o":{{"5":""}}}}',),
    ]
    found = {r.o for r in spark.createDataFrame(bodies, "body string").select(outline("body").alias("o")).collect()}
    assert found == {f'{{{name} : "", "n":[0, "", null], "o":{{"5":""}}}}'}
