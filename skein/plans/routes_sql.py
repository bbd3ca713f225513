"""DuckDB statements that state what the route and cache jobs return."""

from __future__ import annotations

_LEN = ("CASE WHEN json_type(try_cast(body AS JSON), '$.routes[0].summary.lengthInMeters') "
        "IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(try_cast(body AS JSON), "
        "'$.routes[0].summary.lengthInMeters') AS BIGINT) END")

ROUTE_LENGTH_EXTRACT_SQL = f"SELECT request_id, route_key, {_LEN} AS length_m FROM route_requests"

DISTINCT_REQUESTS_SQL = (
    "SELECT request_id, requested_at, route_key, status, body, error FROM ("
    "SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM route_requests) WHERE rn = 1"
)

ROUTE_REQUEST_DEDUP_SQL = DISTINCT_REQUESTS_SQL

# Distinct requests with outcome and length (null unless ok).
CLASSIFIED_REQUESTS_SQL = (
    "SELECT request_id, requested_at, route_key, status, outcome, "
    "CASE WHEN outcome = 'ok' THEN len END AS length_m FROM ("
    "SELECT *, CASE WHEN status IS NULL THEN 'transport_error' "
    "WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error' "
    "WHEN len IS NULL THEN 'shape_error' ELSE 'ok' END AS outcome FROM ("
    f"SELECT *, {_LEN} AS len FROM ({DISTINCT_REQUESTS_SQL})))"
)

ROUTE_FETCH_ERRORS_SQL = (
    f"SELECT request_id, route_key, status, outcome, length_m FROM ({CLASSIFIED_REQUESTS_SQL})"
)

REQUESTS_PER_KEY_SQL = (
    "SELECT route_key, count(DISTINCT request_id) AS requests FROM route_requests GROUP BY route_key"
)

ROUTE_TOP_KEYS_SQL = (
    "SELECT CAST(rank AS INTEGER) AS rank, route_key, requests FROM ("
    "SELECT row_number() OVER (ORDER BY requests DESC, route_key ASC) AS rank, route_key, requests "
    f"FROM ({REQUESTS_PER_KEY_SQL})) WHERE rank <= 10"
)

# The current cache: per key the greatest version, then value (bytes), then time.
CURRENT_CACHE_SQL = (
    "SELECT key, value, version, written_at FROM (SELECT *, row_number() OVER (PARTITION BY key "
    "ORDER BY version DESC, value DESC NULLS LAST, written_at DESC) AS rn FROM cache_writes) WHERE rn = 1"
)

CACHE_UPSERT_SQL = CURRENT_CACHE_SQL

_TEXT = "CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END"
_LONG = ("CASE WHEN regexp_full_match(regexp_replace(txt, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') "
         "THEN TRY_CAST(regexp_replace(txt, '^\\s+|\\s+$', '', 'g') AS BIGINT) END")

CACHE_VALUE_DECODE_SQL = (
    f"SELECT key, version, txt AS value_text, {_LONG} AS value_long "
    f"FROM (SELECT *, {_TEXT} AS txt FROM cache_writes)"
)

# Current entries whose value decodes, as (key, distance_m).
DECODED_CACHE_SQL = (
    f"SELECT key, {_LONG} AS distance_m FROM (SELECT *, {_TEXT} AS txt FROM ({CURRENT_CACHE_SQL})) "
    f"WHERE {_LONG} IS NOT NULL"
)

# Every later good reply is looked at, and the newest of them compared.
CACHE_REVALIDATE_SQL = (
    f"SELECT route_key, cached_m, length_m, requested_at AS replied_at FROM (SELECT r.*, {_LONG} AS cached_m, "
    "row_number() OVER (PARTITION BY key ORDER BY requested_at DESC, request_id DESC) AS rn "
    f"FROM (SELECT *, {_TEXT} AS txt FROM ({CURRENT_CACHE_SQL})) c JOIN ({CLASSIFIED_REQUESTS_SQL}) r "
    "ON r.route_key = c.key AND r.outcome = 'ok' AND r.requested_at > c.written_at) "
    "WHERE rn = 1 AND cached_m IS DISTINCT FROM length_m"
)

ROUTE_CACHE_HITS_SQL = (
    "SELECT r.request_id, r.route_key, c.value, c.version FROM route_requests r "
    f"JOIN ({CURRENT_CACHE_SQL}) c ON r.route_key = c.key"
)

ROUTE_CACHE_MISSES_SQL = (
    f"SELECT route_key, requests FROM ({REQUESTS_PER_KEY_SQL}) "
    "WHERE route_key NOT IN (SELECT key FROM cache_writes)"
)

def enrich_sql(by_time: bool) -> str:
    """Requests served from the cache or fetched until the first success per
    key; service order is (requested_at, request_id), or request_id alone."""
    order = "requested_at, request_id" if by_time else "request_id"
    after = ("(f.fid IS NOT NULL AND (c.requested_at, c.request_id) > (f.ft, f.fid))" if by_time
             else "(f.fid IS NOT NULL AND c.request_id > f.fid)")
    return (
        "WITH c AS (" + CLASSIFIED_REQUESTS_SQL + "), "
        "h AS (" + DECODED_CACHE_SQL + "), "
        "f AS (SELECT route_key, requested_at AS ft, request_id AS fid, length_m AS fill FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY route_key ORDER BY {order}) AS rn "
        "FROM c WHERE outcome = 'ok' AND route_key NOT IN (SELECT key FROM h)) WHERE rn = 1) "
        "SELECT c.request_id, c.route_key, "
        f"CASE WHEN h.key IS NOT NULL THEN h.distance_m WHEN {after} THEN f.fill ELSE c.length_m END AS distance_m, "
        f"CASE WHEN h.key IS NOT NULL OR {after} THEN 'cache' ELSE 'fetch' END AS source, "
        f"CASE WHEN h.key IS NOT NULL OR {after} THEN 'ok' ELSE c.outcome END AS outcome "
        "FROM c LEFT JOIN h ON c.route_key = h.key LEFT JOIN f ON c.route_key = f.route_key"
    )


ROUTE_DISTANCE_ENRICH_SQL = enrich_sql(by_time=True)
ROUTE_ENRICH_STREAM_SQL = enrich_sql(by_time=False)

# The busiest key's decoded cache entry as of the end of every minute from
# its first write to the last write of the whole log.
CACHE_WATCH_SQL = (
    "WITH k AS (SELECT route_key FROM (" + REQUESTS_PER_KEY_SQL + ") ORDER BY requests DESC, route_key LIMIT 1), "
    "w AS (SELECT * FROM cache_writes WHERE key = (SELECT route_key FROM k)), "
    "g AS (SELECT unnest(generate_series(date_trunc('minute', (SELECT min(written_at) FROM w)), "
    "date_trunc('minute', (SELECT max(written_at) FROM cache_writes)), INTERVAL 1 MINUTE)) AS minute), "
    "cur AS (SELECT g.minute, (SELECT value FROM w WHERE written_at < g.minute + INTERVAL 1 MINUTE "
    "ORDER BY version DESC, value DESC NULLS LAST, written_at DESC LIMIT 1) AS value FROM g) "
    f"SELECT minute, (SELECT route_key FROM k) AS key, {_LONG} AS distance_m "
    f"FROM (SELECT *, {_TEXT} AS txt FROM cur) WHERE {_LONG} IS NOT NULL"
)


CACHE_REFRESH_PASSES_SQL = (
    "WITH c AS (" + CLASSIFIED_REQUESTS_SQL + "), "
    "h AS (" + DECODED_CACHE_SQL + "), "
    "w AS (SELECT DISTINCT route_key FROM c WHERE route_key NOT IN (SELECT key FROM h)), "
    "r AS (SELECT route_key, outcome, length_m, row_number() OVER (PARTITION BY route_key "
    "ORDER BY requested_at, request_id) AS n FROM c WHERE route_key IN (SELECT route_key FROM w)), "
    "f AS (SELECT route_key, min(n) AS n FROM r WHERE outcome = 'ok' GROUP BY route_key) "
    "SELECT w.route_key, CAST(CASE WHEN f.n <= 3 THEN f.n END AS INTEGER) AS resolved_pass, "
    "CASE WHEN f.n <= 3 THEN r.length_m END AS distance_m "
    "FROM w LEFT JOIN f ON w.route_key = f.route_key "
    "LEFT JOIN r ON r.route_key = f.route_key AND r.n = f.n"
)
