"""DuckDB statements that state what the care-directory jobs return.

They read the landed tables as views of the same names and are used by the
tests as independent statements of each job's result.
"""

from __future__ import annotations

from skein.functions.json import ACCOUNT_LEAVES


def _string_leaf(path: str) -> str:
    # A JSON string gives its value; a number or boolean gives its JSON text;
    # any other kind (object, array, null) gives null.
    p = f"'$.{path}'"
    return (f"CASE WHEN json_type(j, {p}) = 'VARCHAR' THEN json_extract_string(j, {p}) "
            f"WHEN json_type(j, {p}) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN CAST(json_extract(j, {p}) AS VARCHAR) END")


def _double_leaf(path: str) -> str:
    p = f"'$.{path}'"
    return (f"CASE WHEN json_type(j, {p}) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN CAST(json_extract(j, {p}) AS DOUBLE) END")


def _leaf(path: str, kind: str) -> str:
    return _double_leaf(path) if kind == "double" else _string_leaf(path)


_FLAT_NAMES = {"address.location.lat": "latitude", "address.location.lng": "longitude",
               "address.region": "region"}

# Every account_feed row flattened: the twelve top-level strings plus
# latitude, longitude and region; unreadable bodies give nulls.
ACCOUNT_FLAT_SQL = (
    "SELECT landing_id, poll_id, "
    + ", ".join(f"{_leaf(p, k)} AS {p}" for p, k in ACCOUNT_LEAVES if "." not in p)
    + ", "
    + ", ".join(f"{_leaf(p, 'double' if 'location' in p else 'string')} AS {name}"
                for p, name in _FLAT_NAMES.items())
    + " FROM (SELECT landing_id, poll_id, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' "
      "THEN try_cast(body AS JSON) END AS j FROM account_feed)"
)

# The account id as an integer key: trimmed, optional sign and digits.
ACCOUNT_KEY_EXPR = ("CASE WHEN regexp_full_match(regexp_replace(id, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') "
                "THEN TRY_CAST(regexp_replace(id, '^\\s+|\\s+$', '', 'g') AS BIGINT) END")

# Accounts of the latest poll with their integer key, as the joins see them.
LATEST_POLL_ACCOUNTS_SQL = (
    f"SELECT id, latitude, longitude, region, {ACCOUNT_KEY_EXPR} AS account_key "
    f"FROM ({ACCOUNT_FLAT_SQL}) WHERE poll_id = (SELECT max(poll_id) FROM account_feed)"
)

ACCOUNT_STRIP_PERSONAL_SQL = (
    f"SELECT landing_id, poll_id, id, latitude, longitude, region FROM ({ACCOUNT_FLAT_SQL})"
)

PATIENT_TRIM_SQL = (
    "SELECT id AS patients_id, user_id AS patients_user_id, ward, fetched_at FROM patient_feed"
)

COUNCILLOR_TRIM_SQL = (
    "SELECT id AS councilors_id, user_id AS councilors_user_id, fetched_at FROM councillor_feed"
)

# Each patient row joined to every latest-poll account row whose id matches.
PATIENT_LOCATIONS_SQL = (
    "SELECT a.id, a.latitude AS patients_latitude, a.longitude AS patients_longitude, "
    "a.region AS patients_region, p.id AS patients_id, p.user_id AS patients_user_id, p.ward "
    f"FROM ({LATEST_POLL_ACCOUNTS_SQL}) a JOIN patient_feed p ON a.account_key = p.user_id"
)

COUNCILLOR_LOCATIONS_SQL = (
    "SELECT a.id, a.latitude, a.longitude, a.region, c.id AS councilors_id, "
    "c.user_id AS councilors_user_id "
    f"FROM ({LATEST_POLL_ACCOUNTS_SQL}) a JOIN councillor_feed c ON a.account_key = c.user_id"
)

# Distinct (id, user_id) patient pairs that no latest-poll account matches.
ORPHAN_PATIENTS_SQL = (
    "SELECT DISTINCT p.id, p.user_id, CASE WHEN p.user_id IS NULL THEN 'null_user' "
    "ELSE 'no_account' END AS reason FROM patient_feed p "
    f"WHERE p.user_id IS NULL OR p.user_id NOT IN (SELECT account_key FROM ({LATEST_POLL_ACCOUNTS_SQL}) "
    "WHERE account_key IS NOT NULL)"
)

ORPHAN_COUNCILLORS_SQL = (
    "SELECT DISTINCT c.id, c.user_id, CASE WHEN c.user_id IS NULL THEN 'null_user' "
    "ELSE 'no_account' END AS reason FROM councillor_feed c "
    f"WHERE c.user_id IS NULL OR c.user_id NOT IN (SELECT account_key FROM ({LATEST_POLL_ACCOUNTS_SQL}) "
    "WHERE account_key IS NOT NULL)"
)
