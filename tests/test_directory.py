"""Snapshot encoding round trips and the whole care directory job."""

from __future__ import annotations

import functools
import json
import os

from oracle import assert_matches_sql, duck, normalize

from skein.operators.snapshot import snapshot_decode, snapshot_encode
from skein.plans import care_sql, directory, directory_sql
from skein.sinks.kv import FileKeyValueStore, kv_read


def test_etl_matches_sql(spark, tables):
    assert_matches_sql(directory.care_directory_etl(spark, tables), tables, directory_sql.CARE_DIRECTORY_ETL_SQL)


def test_decode_matches_sql(spark, tables):
    assert_matches_sql(directory.snapshot_decode(spark, tables), tables, directory_sql.SNAPSHOT_DECODE_SQL)


def test_patient_snapshots_parse_to_rows(spark, tables):
    snaps = {r.chunk: r for r in directory.patient_snapshot_encode(spark, tables).collect()}
    _, rows = duck(tables, directory_sql.SNAPSHOT_DECODE_SQL)
    by_chunk = {}
    for chunk, n, *vals in rows:
        by_chunk.setdefault(chunk, {})[n] = vals
    assert set(snaps) == set(by_chunk)
    for chunk, r in snaps.items():
        doc = json.loads(r.snapshot)
        assert r.rows == len(by_chunk[chunk])
        assert list(doc) == directory.PATIENT_COLUMNS
        for n, vals in by_chunk[chunk].items():
            got = [doc[c][str(n)] for c in directory.PATIENT_COLUMNS]
            assert normalize([got]) == normalize([vals])


def test_councillor_snapshot_rows(spark, tables):
    snaps = directory.councillor_snapshot_encode(spark, tables).collect()
    _, rows = duck(tables, care_sql.COUNCILLOR_LOCATIONS_SQL)
    assert sum(r.rows for r in snaps) == len(rows)
    decoded = []
    for r in snaps:
        doc = json.loads(r.snapshot)
        decoded += [tuple(doc[c][str(i)] for c in directory.COUNCILLOR_COLUMNS) for i in range(r.rows)]
    assert normalize(decoded) == normalize(rows)


def test_encode_edge_values(spark):
    df = spark.createDataFrame(
        [("007", 1.123456789012, "a/é", 3), (None, None, "a/é", 1), ("x", 2.5, None, 2),
         *[(str(i), float(i), "b", i) for i in range(12)]],
        "id string, lat double, region string, n bigint")
    snaps = snapshot_encode(df, "region", ["n", "id"], ["id", "lat", "region", "n"])
    schema = "id string, lat double, region string, n bigint"
    from pyspark.sql.types import _parse_datatype_string
    back = snapshot_decode(snaps, _parse_datatype_string(schema))
    got = {(r.chunk, r.row_number): (r.id, r.lat, r.region, r.n) for r in back.collect()}
    assert got[("a/é", 0)] == (None, None, "a/é", 1) and got[("a/é", 1)] == ("007", 1.123456789012, "a/é", 3)
    assert got[(None, 0)] == ("x", 2.5, None, 2)
    assert got[("b", 11)] == ("11", 11.0, "b", 11)


def test_published_snapshots_decode_to_tables(spark, tables, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    etl = directory.care_directory_etl(spark, tables, store_root=store)
    patients = etl.where("directory = 'patient_data'").drop("directory").collect()
    snaps = directory.patient_snapshot_encode(spark, tables)
    keys = directory.snapshot_entries(snaps, directory.PATIENT_KEY).select("key")
    got = kv_read(keys, functools.partial(FileKeyValueStore, store))
    assert got.where("found").count() == keys.count()
    published = spark.createDataFrame(
        [(None, bytes(r.value).decode("utf-8")) for r in got.collect()], "chunk string, snapshot string")
    rows = snapshot_decode(published, directory.PATIENT_SCHEMA).drop("chunk", "row_number", "ward")
    assert normalize(rows.collect()) == normalize(patients)


def test_kv_publish_round_trip(spark, tables):
    got = {r.key: bytes(r.value) for r in directory.kv_publish(spark, tables).collect()}
    _, rows = duck(tables, "SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "
                           "version DESC, value DESC NULLS LAST, written_at DESC) rn FROM cache_writes) "
                           "WHERE rn = 1 AND value IS NOT NULL")
    assert got == {k: bytes(v) for k, v in rows}


def test_kv_publish_matches_sql(spark, tables):
    assert_matches_sql(directory.kv_publish(spark, tables), tables, directory_sql.KV_PUBLISH_SQL)


def test_each_chunk_is_one_snapshot_under_its_name(spark):
    df = spark.range(30_000).selectExpr("concat('id', id) AS id", "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN 'a#0' END AS region", "id AS n")
    snaps = snapshot_encode(df, "region", ["n"], ["id", "region", "n"]).collect()
    assert {r.chunk: r.rows for r in snaps} == {"": 10_000, "a#0": 10_000, None: 10_000}


def test_rerun_republishes_same_values(spark, tables, scratch_dir):
    store = os.path.join(scratch_dir, "store")

    def contents():
        out = {}
        for root, _, files in os.walk(store):
            for f in files:
                with open(os.path.join(root, f), "rb") as fh:
                    out[os.path.join(root, f)] = fh.read()
        return out

    directory.care_directory_etl(spark, tables, store_root=store).count()
    first = contents()
    directory.care_directory_etl(spark, tables, store_root=store).count()
    assert contents() == first and len(first) > 0
