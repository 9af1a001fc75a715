"""Field-level merge of deliveries into the raw layer."""

from __future__ import annotations

import json

from callmart.operators.merge import latest_fields, merge_documents, upsert_raw
from callmart.plans import model
from callmart.sources.feeds import loadable_records, parse_records


def lookup_rows(spark, bodies, pull_id=1, page_id=None):
    page_id = page_id if page_id is not None else pull_id
    rows = [(page_id, pull_id, 1, 1, pos, None, b) for pos, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "page_id bigint, pull_id bigint, page_no int, page_count int, position int, fetched_at timestamp, body string"
    )


def merged(spark, *batches):
    """Apply batches of bodies in order, one pull each; returns {key: (doc, deliveries, first, last)}."""
    raw = None
    for i, bodies in enumerate(batches, start=1):
        recs = loadable_records(lookup_rows(spark, bodies, pull_id=i), "id")
        raw = upsert_raw(raw, recs, "id")
        raw = spark.createDataFrame(raw.collect(), raw.schema)
    return {
        r.raw_key: (json.loads(r.payload), r.deliveries, r.first_pull_id, r.last_pull_id) for r in raw.collect()
    }


def test_absent_field_survives(spark):
    out = merged(spark, ['{"id":"u1","name":"A","email":"e"}'], ['{"id":"u1","name":"B"}'])
    assert out['"u1"'][0] == {"id": "u1", "name": "B", "email": "e"}
    assert out['"u1"'][1:] == (2, 1, 2)


def test_explicit_null_replaces(spark):
    out = merged(spark, ['{"id":"u1","name":"A","email":"e"}'], ['{"id":"u1","email":null}'])
    assert out['"u1"'][0] == {"id": "u1", "name": "A", "email": None}


def test_nested_value_is_replaced_whole(spark):
    out = merged(spark, ['{"id":"u1","division":{"id":"d1","x":1}}'], ['{"id":"u1","division":{"id":"d2"}}'])
    assert out['"u1"'][0]["division"] == {"id": "d2"}


def test_string_and_array_keys_differ_and_collapse_in_dimension(spark):
    raw_rows = None
    for i, body in enumerate(['{"id":"u1","name":"Old"}', '{"id":["u1"],"name":"New"}'], start=1):
        recs = loadable_records(lookup_rows(spark, [body], pull_id=i), "id")
        raw_rows = upsert_raw(raw_rows, recs, "id")
    assert sorted(r.raw_key for r in raw_rows.collect()) == ['"u1"', '["u1"]']
    dim = model.build_dim_users(raw_rows).collect()
    assert [(r.User_Id, r.User_Name) for r in dim] == [("u1", "New")]


def test_within_one_batch_arrival_order_decides(spark):
    # Same pull, later position wins; a repeated page counts once.
    rows = lookup_rows(spark, ['{"id":"k","v":1}', '{"id":"k","v":2}'], pull_id=5)
    repeated = rows.unionByName(rows)
    raw = merge_documents(loadable_records(repeated, "id"), "id").collect()
    assert len(raw) == 1
    assert json.loads(raw[0].payload) == {"id": "k", "v": 2}
    assert raw[0].deliveries == 2


def test_reapplying_a_batch_changes_nothing(spark):
    first = lookup_rows(spark, ['{"id":"k","v":1}'], pull_id=1)
    second = lookup_rows(spark, ['{"id":"k","v":2}', '{"id":"j","v":0}'], pull_id=2)
    raw = upsert_raw(None, loadable_records(first, "id"), "id")
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    raw = upsert_raw(raw, loadable_records(second, "id"), "id")
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    again = upsert_raw(raw, loadable_records(second, "id"), "id")
    again = upsert_raw(again, loadable_records(first, "id"), "id")
    assert sorted(again.collect()) == sorted(raw.collect())


def test_empty_batch_and_null_keys_leave_layer_unchanged(spark):
    raw = upsert_raw(None, loadable_records(lookup_rows(spark, ['{"id":"k","v":1}']), "id"), "id")
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    nothing = lookup_rows(spark, ['{"v":3}', '{"id":null,"v":4}', "not json", "[1,2]"], pull_id=9)
    after = upsert_raw(raw, loadable_records(nothing, "id"), "id")
    assert after.collect() == raw.collect()


def test_parse_status_of_odd_bodies(spark):
    # Made-up bodies: truncated JSON, a bare array, no key, a null key, an empty-string key.
    bodies = ['{"id":"a"', "[1]", '{"v":1}', '{"id":null}', '{"id":""}', '  {"id":"x"}']
    got = [r.status for r in parse_records(lookup_rows(spark, bodies), "id").orderBy("position").collect()]
    assert got == ["malformed", "malformed", "missing_key", "null_key", "ok", "ok"]


def test_non_ascii_key_text_is_unescaped(spark):
    recs = parse_records(lookup_rows(spark, ['{"id":"\\u00e9t\\u00e9"}']), "id")
    assert recs.select("raw_key").first().raw_key == '"été"'


def test_known_fields_read_as_the_full_merge_has_them(spark):
    # Made-up deliveries: "a" comes once, "b" ends as JSON null, "c" never comes.
    bodies = ['{"id":"k","a":1,"b":2,"x":9}', '{"id":"k","b":3}', '{"id":"k","b":null}', '{"id":"m"}']
    records = loadable_records(lookup_rows(spark, bodies), "id")
    full = {r.raw_key: r for r in merge_documents(records, "id").collect()}
    some = {r.raw_key: r for r in latest_fields(records, ("id", "a", "b", "c")).collect()}
    assert set(some) == set(full)
    for key, row in some.items():
        assert row.last_arrival == full[key].last_arrival
        want = json.loads(full[key].payload)
        got = json.loads(row.payload)
        assert [got.get(f) for f in "abc"] == [want.get(f) for f in "abc"]


def test_repeated_member_name_keeps_last_value(spark):
    from callmart.session import use_model_settings

    use_model_settings(spark)
    recs = parse_records(lookup_rows(spark, ['{"id":"k","v":1,"v":2}']), "id").first()
    assert recs.status == "ok"
    raw = merge_documents(loadable_records(lookup_rows(spark, ['{"id":"k","v":1,"v":2}']), "id"), "id").first()
    assert json.loads(raw.payload) == {"id": "k", "v": 2}


def test_raw_layer_schema(spark):
    from pyspark.sql.types import StructType

    from callmart.operators.merge import RAW_LAYER_DDL

    raw = merge_documents(loadable_records(lookup_rows(spark, ['{"id":"k"}']), "id"), "id")
    want = StructType.fromDDL(RAW_LAYER_DDL)
    assert [(f.name, f.dataType) for f in raw.schema] == [(f.name, f.dataType) for f in want]


def test_merge_shuffles_whole_records_only_twice(spark):
    merged_rows = merge_documents(loadable_records(lookup_rows(spark, ['{"id":"k","v":1}']), "id"), "id", state=True)
    plan = merged_rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_records_move_as_text(spark):
    merged_rows = merge_documents(loadable_records(lookup_rows(spark, ['{"id":"k","v":1}']), "id"), "id", state=True)
    node = merged_rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "RepartitionByExpression":
        node = node.children().head()
    types = {field.dataType().simpleString() for field in node.schema().fields()}
    assert types == {"string", "bigint", "int"}


def test_merge_into_a_stored_layer_does_not_shuffle_after_the_union(spark):
    records = lambda v, pull: loadable_records(lookup_rows(spark, [f'{{"id":"k","v":{v}}}'], pull_id=pull), "id")
    merged_rows = merge_documents(records(2, 2), "id", upsert_raw(None, records(1, 1), "id").localCheckpoint())
    plan = merged_rows._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "Exchange" not in plan.split("Union")[0]


def test_deliveries_in_any_order_give_the_same_document(spark):
    # Made-up deliveries with different fields; the last one to come is the oldest.
    bodies = {3: '{"id":"k","a":3}', 2: '{"id":"k","a":2,"b":2}', 1: '{"id":"k","a":1,"b":1,"c":1}'}
    raw = None
    for pull, body in bodies.items():
        raw = upsert_raw(raw, loadable_records(lookup_rows(spark, [body], pull_id=pull), "id"), "id")
        raw = spark.createDataFrame(raw.collect(), raw.schema)
    row = raw.first()
    assert json.loads(row.payload) == {"id": "k", "a": 3, "b": 2, "c": 1}
    assert (row.deliveries, row.first_pull_id, row.last_pull_id) == (3, 1, 3)
    assert {f: at.pull_id for f, at in row.field_arrivals.items()} == {"b": 2, "c": 1}
