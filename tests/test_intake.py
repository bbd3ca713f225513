"""Intake checks, keys, storage round trips and folder scans."""

from __future__ import annotations

import os
import re

import pytest
from oracle import assert_matches_sql, duck
from pyspark.sql import functions as F

from skein.plans import intake, intake_sql

CASES = [
    ("upload_presence_check", intake.upload_presence_check, intake_sql.UPLOAD_PRESENCE_CHECK_SQL),
    ("upload_size_check", intake.upload_size_check, intake_sql.UPLOAD_SIZE_CHECK_SQL),
    ("upload_mime_sniff", intake.upload_mime_sniff, intake_sql.UPLOAD_MIME_SNIFF_SQL),
    ("upload_type_check", intake.upload_type_check, intake_sql.UPLOAD_TYPE_CHECK_SQL),
    ("upload_extension", intake.upload_extension, intake_sql.UPLOAD_EXTENSION_SQL),
    ("upload_reject_summary", intake.upload_reject_summary, intake_sql.UPLOAD_REJECT_SUMMARY_SQL),
]
UUID_KEY = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\.(png|jpg|pdf)$")


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, tables, name, job, sql):
    assert_matches_sql(job(spark, tables), tables, sql)


def test_blob_ingest_verdicts_and_keys(spark, tables):
    got = intake.blob_ingest(spark, tables)
    verdicts = got.drop("object_key").withColumn("size_bytes", F.lit(0))
    _, want = duck(tables, intake_sql.UPLOAD_VERDICTS_SQL)
    rows = {r.upload_id: r for r in got.collect()}
    assert {(k, r.accepted, r.reason, r.mime) for k, r in rows.items()} == \
        {(u, a, reason, m) for u, a, reason, m, _ in want}
    keys = [r.object_key for r in rows.values() if r.accepted]
    assert all(UUID_KEY.match(k) for k in keys) and len(set(keys)) == len(keys)
    assert all(r.object_key is None for r in rows.values() if not r.accepted)
    again = {r.upload_id: r.object_key for r in intake.blob_ingest(spark, tables).collect()}
    assert again == {k: r.object_key for k, r in rows.items()}
    assert verdicts.count() == len(rows)


def test_blob_put_round_trip(spark, tables):
    got = intake.blob_put_twice(spark, tables).collect()
    _, want = duck(tables, "SELECT upload_id, content FROM uploads WHERE upload_id IN ("
                           "SELECT upload_id FROM (" + intake_sql.UPLOAD_VERDICTS_SQL + ") WHERE accepted)")
    assert sorted((r.upload_id, bytes(r.content)) for r in got) == sorted((u, bytes(c)) for u, c in want)


def test_size_edges(spark):
    # File contents made up for the test: real signatures followed by filler.
    rows = [(1, "a.pdf", b"%PDF-" + b" " * n) for n in (0,)] + [
        (2, "a.pdf", b""), (3, "b.pdf", b"%PDF-" + b" " * (1048576 - 5)),
        (4, "c.pdf", b"%PDF-" + b" " * (1048577 - 5)), (5, None, b"%PDF-"), (6, "", b"%PDF-"),
        (7, "a.txt", b"\x89PNG\r\n\x1a\nxx"), (8, "a.pdf", b"plain text"), (9, "x", None),
        (10, "big.txt", b"t" * 2_000_000)]
    df = spark.createDataFrame(rows, "upload_id bigint, file_name string, content binary")
    got = {r.upload_id: (r.accepted, r.reason, r.mime) for r in intake.judge_uploads(df).collect()}
    assert got == {1: (True, None, "application/pdf"), 2: (False, "size", "application/octet-stream"),
                   3: (True, None, "application/pdf"), 4: (False, "size", "application/pdf"),
                   5: (False, "missing", "application/pdf"), 6: (False, "missing", "application/pdf"),
                   7: (True, None, "image/png"), 8: (False, "type", "application/octet-stream"),
                   9: (False, "missing", None), 10: (False, "size", "application/octet-stream")}


def test_ingest_rerun_stores_no_second_copy(spark, tables, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    judged = intake.judge_uploads(intake.load_uploads(spark, tables))
    intake.ingest(judged, store, os.path.join(scratch_dir, "run1")).count()
    intake.ingest(judged, store, os.path.join(scratch_dir, "run2")).count()
    stored = sum(len(fs) for _, _, fs in os.walk(store))
    assert stored == judged.where("accepted").count()
    manifest = spark.read.parquet(os.path.join(scratch_dir, "run2", "manifest"))
    assert manifest.count() == stored
