"""JSON bodies made up for the test: what counts as one object, and what a
declared text field may hold."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.json import ACCOUNT_SCHEMA, is_json_object, read_json_object
from skein.plans.accounts import account_id_reason
from skein.plans.care import located_accounts, parse_accounts

ONE = ['{"id":"7"}', ' \n{"id" : "7"}\t', '{}', '{ }', '{"id":"7","a":[{"b":1}],"c":2}', '{"id":"}],[{"}', '{"id":"7","id":"8"}', '{"a":{"b":{}}}']
OTHER = [None, "", "7", "null", '"x"', "[]", '[{"id":"7"}]', '{"id":"7"', '{"id":"7"} x', '{"id":"7"}{"x":1}', '{"id":"7"},{"x":1}', '{"id":"7"}],[{"x":1}',
         '{"id":"7"}],"x":[{"y":1}', '{"id":"7"},"x":{}', '{"id":"7"}}', '{"id":"7"}]', '{"id":"7"}] }', "{'id':'7'}", '{"id":"7",}', '{"id":"7"}],"e":1}']


def test_single_objects(spark):
    rows = spark.createDataFrame([(t, True) for t in ONE] + [(t, False) for t in OTHER], "t string, want boolean")
    got = rows.select("t", "want", is_json_object(F.col("t")).alias("got"), read_json_object(F.col("t"), T.StructType([T.StructField("id", T.StringType())])).alias("r"))
    for r in got.collect():
        assert r.got == r.want, r.t
        assert r.r["_corrupt_record"] == (None if r.want else r.t), r.t
        assert r.want or r.r.id is None


def test_objects_and_arrays_in_text_fields(spark):
    cases = []
    for path in ("id", "role", "address.region"):
        for value, mistyped in (({"a": 1}, True), ([1, 2], True), ([], True), ("{x}", False), ("[1]", False), (5, False), (None, False)):
            body = {"id": "7", "role": "r", "address": {"region": "q", "location": {"lat": 1, "lng": 2}}}
            (body["address"] if "." in path else body)[path.rsplit(".", 1)[-1]] = value
            cases.append((path, None if mistyped or value is None else str(value), mistyped, json.dumps(body)))
    rows = [(i, 1, c[3]) for i, c in enumerate(cases)]
    feed = spark.createDataFrame(rows, "landing_id long, poll_id long, body string").withColumn("fetched_at", F.lit(None).cast("timestamp")).coalesce(1)
    located = {r.landing_id: r for r in located_accounts(feed, ("role",)).collect()}
    reasons = {r.landing_id: r.reason for r in account_id_reason(feed).collect()}
    for r in parse_accounts(feed).collect():
        path, want, mistyped, body = cases[r.landing_id]
        assert (r.address.region if "." in path else r[path]) == want, body
        assert (r.corrupt_record == body) == mistyped and r.address.location.lat == 1
        assert located[r.landing_id][path.rsplit(".", 1)[-1]] == want
        assert (reasons[r.landing_id] == "mistyped") == mistyped


def test_declared_schema_is_kept(spark):
    r = spark.range(1).select(read_json_object(F.lit("{}"), ACCOUNT_SCHEMA).alias("r")).schema["r"].dataType
    assert [(f.name, f.dataType) for f in r.fields[:-1]] == [(f.name, f.dataType) for f in ACCOUNT_SCHEMA.fields]
