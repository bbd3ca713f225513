"""DuckDB statements that state what the account history and quality jobs
return."""

from __future__ import annotations

from skein.functions.json import ACCOUNT_LEAVES
from skein.plans.care_sql import ACCOUNT_FLAT_SQL, ACCOUNT_KEY_EXPR

# One row per (poll_id, account_id): the delivery with the greatest landing_id.
KEYED_ACCOUNTS_SQL = (
    "SELECT poll_id, account_id, landing_id, latitude, longitude, region, role, is_active FROM ("
    "SELECT *, row_number() OVER (PARTITION BY poll_id, account_id ORDER BY landing_id DESC) AS rn FROM ("
    f"SELECT *, {ACCOUNT_KEY_EXPR} AS account_id FROM ({ACCOUNT_FLAT_SQL})) "
    "WHERE account_id IS NOT NULL) WHERE rn = 1"
)

ACCOUNT_LATEST_SQL = (
    "SELECT account_id, poll_id AS last_poll, latitude, longitude, region, role, is_active FROM ("
    "SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY poll_id DESC) AS rn "
    f"FROM ({KEYED_ACCOUNTS_SQL})) WHERE rn = 1"
)

ACCOUNT_CHANGES_SQL = (
    f"WITH k AS ({KEYED_ACCOUNTS_SQL}), "
    "polls AS (SELECT DISTINCT poll_id FROM account_feed WHERE poll_id > (SELECT min(poll_id) FROM account_feed)), "
    "j AS (SELECT coalesce(c.poll_id, p.poll_id + 1) AS poll_id, coalesce(c.account_id, p.account_id) AS account_id, "
    "CASE WHEN p.account_id IS NULL THEN 'insert' WHEN c.account_id IS NULL THEN 'delete' "
    "WHEN c.latitude IS DISTINCT FROM p.latitude OR c.longitude IS DISTINCT FROM p.longitude "
    "OR c.region IS DISTINCT FROM p.region THEN 'update' END AS change, "
    "c.latitude, c.longitude, c.region "
    "FROM k c FULL OUTER JOIN k p ON c.poll_id = p.poll_id + 1 AND c.account_id = p.account_id) "
    "SELECT * FROM j WHERE change IS NOT NULL AND poll_id IN (SELECT poll_id FROM polls)"
)

ACCOUNT_LOCATION_HISTORY_SQL = (
    f"WITH k AS ({KEYED_ACCOUNTS_SQL}), "
    "f AS (SELECT *, CASE WHEN lag(poll_id) OVER w = poll_id - 1 "
    "AND lag(latitude) OVER w IS NOT DISTINCT FROM latitude "
    "AND lag(longitude) OVER w IS NOT DISTINCT FROM longitude "
    "AND lag(region) OVER w IS NOT DISTINCT FROM region THEN 0 ELSE 1 END AS brk "
    "FROM k WINDOW w AS (PARTITION BY account_id ORDER BY poll_id)), "
    "g AS (SELECT *, sum(brk) OVER (PARTITION BY account_id ORDER BY poll_id) AS grp FROM f) "
    "SELECT account_id, min(poll_id) AS from_poll, max(poll_id) AS to_poll, any_value(latitude) AS latitude, "
    "any_value(longitude) AS longitude, any_value(region) AS region, "
    "max(poll_id) = (SELECT max(poll_id) FROM account_feed) AS is_current FROM g GROUP BY account_id, grp"
)

# Latest fetch per id; ties on (fetched_at, updated, user_id) fall through
# to the remaining columns so the pick is the same on every run.
_LATEST_ROLE = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, "
    "updated DESC NULLS LAST, user_id DESC NULLS LAST, {rest}) AS rn FROM {t}) WHERE rn = 1"
)
PATIENT_LATEST_SQL = _LATEST_ROLE.format(
    t="patient_feed", rest="created DESC NULLS LAST, guardian_phone_number DESC NULLS LAST, ward DESC NULLS LAST")
COUNCILLOR_LATEST_SQL = _LATEST_ROLE.format(
    t="councillor_feed",
    rest="created DESC NULLS LAST, specialization DESC NULLS LAST, description DESC NULLS LAST")

PATIENT_DIRECTORY_MERGE_SQL = (
    "SELECT p.id AS patients_id, p.user_id AS patients_user_id, a.latitude AS patients_latitude, "
    "a.longitude AS patients_longitude, a.region AS patients_region, p.ward "
    f"FROM ({PATIENT_LATEST_SQL}) p JOIN ({ACCOUNT_LATEST_SQL}) a ON p.user_id = a.account_id"
)

_NUM = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _wrong(path: str, kind: str) -> str:
    t = f"json_type(j, '$.{path}')"
    if kind == "double":
        return f"({t} IS NOT NULL AND {t} <> 'NULL' AND {t} NOT IN {_NUM})"
    return f"coalesce({t} IN ('OBJECT', 'ARRAY'), false)"


_STRUCT_WRONG = " OR ".join(
    f"coalesce(json_type(j, '$.{p}') NOT IN ('OBJECT', 'NULL'), false)" for p in ("address", "address.location"))
_ANY_WRONG = " OR ".join([_wrong(p, k) for p, k in ACCOUNT_LEAVES] + [_STRUCT_WRONG])
_FEED_JSON = ("SELECT landing_id, poll_id, body, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' "
              "THEN try_cast(body AS JSON) END AS j FROM account_feed")
_FLAT_KEYED = (f"SELECT landing_id, id, {ACCOUNT_KEY_EXPR} AS k FROM ({ACCOUNT_FLAT_SQL})")

ACCOUNT_QUARANTINE_SQL = (
    "SELECT landing_id, poll_id, reason, body FROM ("
    "SELECT f.landing_id, f.poll_id, f.body, CASE WHEN f.j IS NULL THEN 'unreadable' "
    f"WHEN {_ANY_WRONG} THEN 'mistyped' WHEN a.id IS NULL THEN 'no_id' WHEN a.k IS NULL THEN 'bad_id' END AS reason "
    f"FROM ({_FEED_JSON}) f JOIN ({_FLAT_KEYED}) a ON f.landing_id = a.landing_id) WHERE reason IS NOT NULL"
)


def _leaf_value(path: str, kind: str) -> str:
    t = f"json_type(j, '$.{path}')"
    if kind == "double":
        return f"CASE WHEN {t} IN {_NUM} THEN 1 END"
    return f"CASE WHEN {t} IN ('VARCHAR', 'BOOLEAN') OR {t} IN {_NUM} THEN 1 END"


ACCOUNT_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{p}' AS field, count(*) AS records, "
    f"CAST(count(*) - count({_leaf_value(p, k)}) AS BIGINT) AS nulls, "
    f"CAST(count(*) FILTER (WHERE {_wrong(p, k)}) AS BIGINT) AS mistyped "
    f"FROM ({_FEED_JSON}) WHERE j IS NOT NULL"
    for p, k in ACCOUNT_LEAVES
)


def _text_leaf(path: str) -> str:
    t = f"json_type(j, '$.{path}')"
    return (f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j, '$.{path}') "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN CAST(json_extract(j, '$.{path}') AS VARCHAR) END")


def _num_leaf(path: str) -> str:
    t = f"json_type(j, '$.{path}')"
    return f"CASE WHEN {t} IN {_NUM} THEN CAST(json_extract(j, '$.{path}') AS DOUBLE) END"


_ADDRESS = (
    "CASE WHEN json_type(j, '$.address') = 'OBJECT' THEN {"
    f"'address': {_text_leaf('address.address')}, "
    "'location': CASE WHEN json_type(j, '$.address.location') = 'OBJECT' THEN {"
    f"'lat': {_num_leaf('address.location.lat')}, 'lng': {_num_leaf('address.location.lng')}"
    "} END, "
    f"'placeId': {_text_leaf('address.placeId')}, 'region': {_text_leaf('address.region')}"
    "} END"
)

# Every account_feed row under the declared schema, with the corrupt record:
# the body when unreadable or when a declared field has a wrong JSON kind.
ACCOUNT_PARSE_SQL = (
    "SELECT landing_id, poll_id, fetched_at, "
    + ", ".join(f"{_text_leaf(f)} AS {f}" for f in ["id", "created", "updated", "email", "password",
                                                      "first_name", "last_name", "gender", "phone_number"])
    + f", {_ADDRESS} AS address, "
    + ", ".join(f"{_text_leaf(f)} AS {f}" for f in ["national_identity", "role", "is_active"])
    + f", CASE WHEN body IS NULL THEN NULL WHEN j IS NULL THEN body WHEN {_ANY_WRONG} THEN body END "
      "AS corrupt_record "
      "FROM (SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' "
      "THEN try_cast(body AS JSON) END AS j FROM account_feed)"
)
