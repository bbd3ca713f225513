"""Care directory jobs against DuckDB statements and hand-made edge rows."""

from __future__ import annotations

import json

from oracle import assert_matches_sql
from pyspark.sql import functions as F

from skein.functions.ids import decimal_long
from skein.plans import care, care_sql


def test_patient_locations_matches_sql(spark, tables):
    assert_matches_sql(care.patient_locations(spark, tables), tables, care_sql.PATIENT_LOCATIONS_SQL)


def test_councillor_locations_matches_sql(spark, tables):
    assert_matches_sql(care.councillor_locations(spark, tables), tables, care_sql.COUNCILLOR_LOCATIONS_SQL)


def test_strip_personal_matches_sql(spark, tables):
    assert_matches_sql(care.account_strip_personal(spark, tables), tables, care_sql.ACCOUNT_STRIP_PERSONAL_SQL)


def test_flatten_matches_sql(spark, tables):
    sql = care_sql.ACCOUNT_FLAT_SQL
    assert_matches_sql(care.account_flatten(spark, tables), tables, sql)


def test_trims_match_sql(spark, tables):
    assert_matches_sql(care.patient_trim(spark, tables), tables, care_sql.PATIENT_TRIM_SQL)
    assert_matches_sql(care.councillor_trim(spark, tables), tables, care_sql.COUNCILLOR_TRIM_SQL)


def test_orphans_match_sql(spark, tables):
    assert_matches_sql(care.orphan_patients(spark, tables), tables, care_sql.ORPHAN_PATIENTS_SQL)
    assert_matches_sql(care.orphan_councillors(spark, tables), tables, care_sql.ORPHAN_COUNCILLORS_SQL)


def test_decimal_long_rules(spark):
    df = spark.createDataFrame([("7",), ("007",), (" 42 ",), ("+5",), ("-3",), ("7.5",), ("acct-7",),
                                (None,), ("99999999999999999999",), ("",), ("\t8\n",)], "s string")
    got = [r[0] for r in df.select(decimal_long(F.col("s"))).collect()]
    assert got == [7, 7, 42, 5, -3, None, None, None, None, None, 8]


def _feed(spark, bodies):
    rows = [(i, 1, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "landing_id bigint, poll_id bigint, fetched_at timestamp, body string")


def test_parse_edge_cases(spark):
    # Bodies made up for the test, including deliberately broken JSON.
    bodies = [
        json.dumps({"id": 7, "is_active": True, "avatar_url": "x",
                    "address": {"location": {"lat": 3, "lng": 4.5}, "region": " Old Town"}}),
        json.dumps({"id": "8", "address": {"location": {"lat": "12.5", "lng": 1.0}, "region": "R"}}),
        json.dumps({"id": "9", "address": None}),
        '[{"id": "10"}]',
        '{"id": "11", "address": ',
        None,
        "",
        json.dumps({"id": "12", "first_name": "Jāeltin, \"q\""}),
    ]
    rows = care.parse_accounts(_feed(spark, bodies)).orderBy("landing_id").collect()
    r0, r1, r2, r3, r4, r5, r6, r7 = rows
    assert (r0.id, r0.is_active, r0.address.location.lat, r0.address.region, r0.corrupt_record) == \
        ("7", "true", 3.0, " Old Town", None)
    assert r1.id == "8" and r1.address.location.lat is None and r1.address.location.lng == 1.0
    assert r1.corrupt_record == bodies[1]
    assert r2.address is None and r2.corrupt_record is None
    for r, b in ((r3, bodies[3]), (r4, bodies[4]), (r6, "")):
        assert r.id is None and r.address is None and r.corrupt_record == b
    assert r5.id is None and r5.corrupt_record is None
    assert r7.first_name == 'Jāeltin, "q"'


def test_join_matches_padded_and_signed_ids(spark):
    accounts = care.located_accounts(_feed(spark, [
        json.dumps({"id": "007"}), json.dumps({"id": " 7 "}), json.dumps({"id": "7.5"}),
        json.dumps({"id": "acct-7"}), json.dumps({"id": None}), json.dumps({"id": 8}),
    ])).withColumn("account_key", decimal_long(F.col("id")))
    patients = spark.createDataFrame(
        [(1, 7, "A"), (2, 7, "A"), (3, None, "B"), (4, -1, "C"), (5, 8, "D")],
        "id bigint, user_id bigint, ward string").withColumns(
        {"created": F.lit(None).cast("string"), "updated": F.lit(None).cast("string"),
         "guardian_phone_number": F.lit("555"), "fetched_at": F.current_timestamp()})
    out = care.locate_patients(accounts, care.trim_patients(patients))
    got = sorted((r.id, r.patients_id) for r in out.collect())
    assert got == [(" 7 ", 1), (" 7 ", 2), ("007", 1), ("007", 2), ("8", 5)]


def test_hot_key_join_splits_and_matches_plain_join(spark):
    from skein.operators.joins import hot_key_join, hot_keys

    # A hot key (7) with many patients, including exact copies, plus cold keys.
    patients = spark.createDataFrame(
        [(i, 7, "A") for i in range(40)] + [(1, 7, "A")] * 10 + [(100 + i, i % 3, "B") for i in range(9)]
        + [(200, None, "C")], "patients_id bigint, patients_user_id bigint, ward string")
    accounts = spark.createDataFrame([("7", 7), ("007", 7), ("0", 0), ("1", 1), ("x", None)],
                                     "id string, account_key bigint")
    assert [tuple(r) for r in hot_keys(patients, "patients_user_id", 5).collect()] == [(7, 10)]
    split = hot_key_join(patients, accounts, "patients_user_id", "account_key", "inner", 5)
    plain = patients.join(accounts, patients["patients_user_id"] == accounts["account_key"])
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    assert split.count() == 2 * 50 + 6


def test_account_parse_matches_sql(spark, tables, odd_tables):
    from skein.plans import accounts_sql

    for folder in (tables, odd_tables):
        assert_matches_sql(care.account_parse(spark, folder), folder, accounts_sql.ACCOUNT_PARSE_SQL)


def test_hot_account_rows_are_spread_over_partitions(spark):
    from skein.operators.joins import hot_key_join

    # Made-up patients: account 7 holds a third of all rows.
    n = 90_000
    patients = spark.range(n).select(
        F.col("id").alias("patients_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 5000 + 100).alias("patients_user_id"))
    accounts = spark.range(100, 5100).select(F.col("id").cast("string").alias("id"), F.col("id").alias("account_key")) \
        .unionByName(spark.createDataFrame([("7", 7)], "id string, account_key bigint"))
    # Small data would be broadcast, or coalesced into one partition by
    # adaptive execution; switch both off to see the shuffle join itself.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = hot_key_join(patients, accounts, "patients_user_id", "account_key", "inner", rows_per_task=5_000)
        per_part = (joined.where(F.col("account_key") == 7)
                    .groupBy(F.spark_partition_id().alias("p")).count().collect())
        assert sum(r["count"] for r in per_part) == n // 3
        assert len(per_part) >= 4 and max(r["count"] for r in per_part) < n // 3 // 2
        assert joined.count() == n
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_only_single_json_objects_are_read(spark):
    """Made-up bodies: text after the object, a second object and single quotes are no account."""
    good = ['{"id":"7"}', ' {"id": 7, "last_name": "O\'Neil"} ']
    bad = ['{"id":"7"} trailing', '{"id":"7"}{"id":"8"}', "{'id':'7'}", '{"id":"7"},{"id":"8"}', '{"id":"7"},"c":{}', '[{"id":"7"}]', '7', '']
    rows = spark.createDataFrame([(i, 1, None, b) for i, b in enumerate(good + bad)], "landing_id long, poll_id long, fetched_at timestamp, body string")
    got = care.parse_accounts(rows).orderBy("landing_id").collect()
    assert [(r.id, r.corrupt_record) for r in got] == [("7", None)] * 2 + [(None, b) for b in bad]
