"""Jobs without a SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import json
import re

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skein.functions.bytes import sniff_mime
from skein.functions.ids import decimal_long
from skein.plans import care, intake, rates

STRING_FIELDS = ["id", "created", "updated", "email", "password", "first_name", "last_name", "gender",
                 "phone_number", "national_identity", "role", "is_active"]


def _string(v):
    """A declared string field: text as is, numbers and booleans as JSON text."""
    if v is None:
        return None, False
    if isinstance(v, str):
        return v, False
    if isinstance(v, bool):
        return ("true" if v else "false"), False
    if isinstance(v, (int, float)):
        return json.dumps(v), False
    return None, True


def _double(v):
    if v is None:
        return None, False
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v), False
    return None, True


def _struct(v, fields):
    if v is None:
        return None, False
    if not isinstance(v, dict):
        return None, True
    out, bad = {}, False
    for name, read in fields:
        out[name], b = read(v.get(name))
        bad = bad or b
    return out, bad


def _location(v):
    return _struct(v, [("lat", _double), ("lng", _double)])


def _address(v):
    return _struct(v, [("address", _string), ("location", _location), ("placeId", _string), ("region", _string)])


def parse_account(body):
    """Reference reading of one body under the declared account schema."""
    if body is None:
        return None, None
    try:
        doc = json.loads(body)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return None, body
    rec, bad = {}, False
    for f in STRING_FIELDS[:9]:
        rec[f], b = _string(doc.get(f))
        bad = bad or b
    rec["address"], b = _address(doc.get("address"))
    bad = bad or b
    for f in STRING_FIELDS[9:]:
        rec[f], b = _string(doc.get(f))
        bad = bad or b
    return rec, (body if bad else None)


def _row_dict(r):
    d = {f: r[f] for f in STRING_FIELDS}
    a = r["address"]
    d["address"] = None if a is None else {
        "address": a["address"], "placeId": a["placeId"], "region": a["region"],
        "location": None if a["location"] is None else {"lat": a["location"]["lat"], "lng": a["location"]["lng"]}}
    return d


def test_account_parse_matches_python_reading(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        got = {r.landing_id: (_row_dict(r), r.corrupt_record) for r in care.account_parse(spark, folder).collect()}
        rows = duckdb.sql(f"SELECT landing_id, body FROM '{folder}/account_feed.parquet'").fetchall()
        assert len(got) == len(rows)
        for lid, body in rows:
            rec, corrupt = parse_account(body)
            want = {f: None for f in STRING_FIELDS} | {"address": None} if rec is None else rec
            assert got[lid] == (want, corrupt), (lid, body)


def test_rate_doc_scan_matches_python_reading(spark, tables):
    got = {(r.doc_id, r.currency): r for r in rates.rate_doc_scan(spark, tables).collect()}
    rows = duckdb.sql(f"SELECT doc_id, status, body FROM '{tables}/rate_docs.parquet'").fetchall()
    want = {}
    for doc_id, status, body in rows:
        if status is None or not 200 <= status <= 299:
            continue
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("rates"), dict):
            continue
        for cur, v in doc["rates"].items():
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            t = doc.get("time_last_update_unix")
            want[(doc_id, cur)] = (doc.get("base_code"), float(v) if ok else None,
                                   t if isinstance(t, int) and not isinstance(t, bool) else None,
                                   doc.get("result"))
    assert set(got) == set(want)
    for k, (base, rate, t, result) in want.items():
        r = got[k]
        assert (r.base_code, r.rate, r.time_last_update_unix, r.result) == (base, rate, t, result), k


def test_upload_object_keys_agree_with_ingest(spark, tables):
    keys = {r.upload_id: r.object_key for r in intake.upload_object_key(spark, tables).collect()}
    judged = {r.upload_id: r.object_key for r in intake.judge_uploads(intake.load_uploads(spark, tables)).collect()
              if r.accepted}
    assert all(keys[u] == k for u, k in judged.items())
    assert len(set(keys.values())) == len(keys)
    assert all(re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\.(png|jpg|pdf)", k) for k in keys.values())


def _py_decimal_long(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t\n+-0123456789x.", max_size=22),
                          st.integers(-(2 ** 64), 2 ** 64).map(str)), min_size=1, max_size=40))
def test_decimal_long_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(decimal_long(F.col("s"))).collect()]
    assert got == [_py_decimal_long(v) for v in values]


def _py_mime(b):
    if b is None:
        return None
    for sig, mime in ((b"\x89PNG\r\n\x1a\n", "image/png"), (b"\xff\xd8\xff", "image/jpeg"),
                      (b"%PDF-", "application/pdf")):
        if b.startswith(sig):
            return mime
    return "application/octet-stream"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=12),
                          st.sampled_from([b"\x89PNG\r\n\x1a\n", b"\xff\xd8\xff", b"%PDF-"]).flatmap(
                              lambda p: st.binary(max_size=6).map(lambda t: p + t)),
                          st.sampled_from([b"\x89PNG\r\n", b"\xff\xd8", b"%PDF"])), min_size=1, max_size=40))
def test_sniff_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c binary")
    got = [r[0] for r in df.select(sniff_mime(F.col("c"))).collect()]
    assert got == [_py_mime(v) for v in values]
