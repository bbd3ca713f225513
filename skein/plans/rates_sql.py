"""DuckDB statements that state what the exchange-rate jobs return."""

from __future__ import annotations

_NUMBER = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"

# Every fetch with its parsed body (2xx only), outcome and error text.
RATE_FETCHES_SQL = (
    "SELECT doc_id, fetched_at, url, status, j, outcome, "
    "CASE WHEN outcome = 'transport_error' THEN error WHEN outcome <> 'ok' THEN body END AS error "
    "FROM (SELECT *, CASE WHEN status IS NULL THEN 'transport_error' "
    "WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error' "
    "WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.rates') = 'OBJECT' THEN 'ok' "
    "ELSE 'shape_error' END AS outcome "
    "FROM (SELECT *, CASE WHEN status BETWEEN 200 AND 299 THEN try_cast(body AS JSON) END AS j "
    "FROM rate_docs))"
)

RATE_FETCH_ERRORS_SQL = f"SELECT doc_id, url, status, outcome, error FROM ({RATE_FETCHES_SQL})"

_BASE = ("CASE WHEN json_type(j, '$.base_code') = 'VARCHAR' THEN json_extract_string(j, '$.base_code') "
         "WHEN json_type(j, '$.base_code') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
         "THEN CAST(json_extract(j, '$.base_code') AS VARCHAR) END")
_T_LAST = ("CASE WHEN json_type(j, '$.time_last_update_unix') IN ('BIGINT', 'UBIGINT') "
           "THEN CAST(json_extract(j, '$.time_last_update_unix') AS BIGINT) END")

# One row per rates entry of each ok fetch, with the value's JSON kind.
RATE_ENTRIES_SQL = (
    f"SELECT doc_id, fetched_at, {_BASE} AS base_code, {_T_LAST} AS t, currency, "
    "json_type(json_extract(j, '$.rates'), '$.\"' || currency || '\"') AS kind, "
    "json_extract(json_extract(j, '$.rates'), '$.\"' || currency || '\"') AS v "
    f"FROM (SELECT doc_id, fetched_at, j, unnest(json_keys(j, '$.rates')) AS currency "
    f"FROM ({RATE_FETCHES_SQL}) WHERE outcome = 'ok')"
)

RATE_VALUE_EXPR = f"CASE WHEN kind IN {_NUMBER} THEN CAST(v AS DOUBLE) END"

RATE_ROWS_SQL = f"SELECT doc_id, base_code, currency, {RATE_VALUE_EXPR} AS rate FROM ({RATE_ENTRIES_SQL})"

RATES_LATEST_SQL = (
    "SELECT base_code, currency, rate, t AS time_last_update_unix FROM ("
    f"SELECT *, {RATE_VALUE_EXPR} AS rate, row_number() OVER (PARTITION BY base_code, currency "
    "ORDER BY t DESC, fetched_at DESC, doc_id DESC) AS rn "
    f"FROM ({RATE_ENTRIES_SQL}) WHERE t IS NOT NULL) WHERE rn = 1"
)

RATES_HISTORY_MERGE_SQL = (
    "SELECT base_code, t AS time_last_update_unix, currency, rate, doc_id FROM ("
    f"SELECT *, {RATE_VALUE_EXPR} AS rate, row_number() OVER (PARTITION BY base_code, t, currency "
    "ORDER BY fetched_at DESC, doc_id DESC) AS rn "
    f"FROM ({RATE_ENTRIES_SQL}) WHERE t IS NOT NULL) WHERE rn = 1"
)

RATE_VALUE_QUARANTINE_SQL = (
    "SELECT doc_id, currency, reason, CASE WHEN reason <> 'null' THEN CAST(v AS VARCHAR) END AS raw FROM ("
    "SELECT *, CASE WHEN kind = 'NULL' THEN 'null' "
    f"WHEN kind NOT IN {_NUMBER} THEN 'not_number' "
    "WHEN CAST(v AS DOUBLE) <= 0 THEN 'not_positive' END AS reason "
    f"FROM ({RATE_ENTRIES_SQL})) WHERE reason IS NOT NULL"
)

# Rate rows of each base's most recently fetched ok document.
RATES_TO_PARQUET_SQL = (
    f"SELECT base_code, currency, {RATE_VALUE_EXPR} AS rate, t AS time_last_update_unix, doc_id "
    f"FROM ({RATE_ENTRIES_SQL}) WHERE doc_id IN ("
    "SELECT doc_id FROM (SELECT doc_id, row_number() OVER (PARTITION BY "
    f"{_BASE} ORDER BY fetched_at DESC, doc_id DESC) AS rn "
    f"FROM ({RATE_FETCHES_SQL}) WHERE outcome = 'ok') WHERE rn = 1)"
)


def _text(path: str) -> str:
    t = f"json_type(j, '$.{path}')"
    return (f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j, '$.{path}') "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN CAST(json_extract(j, '$.{path}') AS VARCHAR) END")


def _int(path: str) -> str:
    t = f"json_type(j, '$.{path}')"
    return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.{path}') AS BIGINT) END"


# One row per rates entry of each ok document, with the envelope repeated.
RATE_DOC_SCAN_SQL = (
    "SELECT e.doc_id, "
    + ", ".join(f"{_text(n)} AS {n}" for n in ["result", "provider", "documentation", "terms_of_use"])
    + f", {_int('time_last_update_unix')} AS time_last_update_unix, {_text('time_last_update_utc')} AS time_last_update_utc, "
    f"{_int('time_next_update_unix')} AS time_next_update_unix, {_text('time_next_update_utc')} AS time_next_update_utc, "
    f"{_int('time_eol_unix')} AS time_eol_unix, {_text('base_code')} AS base_code, "
    f"e.currency, CASE WHEN e.kind IN {_NUMBER} THEN CAST(e.v AS DOUBLE) END AS rate "
    f"FROM ({RATE_ENTRIES_SQL}) e JOIN ({RATE_FETCHES_SQL}) f ON e.doc_id = f.doc_id"
)
