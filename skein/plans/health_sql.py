"""DuckDB statements that state what the fetch-health jobs return."""

from __future__ import annotations

from skein.plans.rates_sql import RATE_FETCH_ERRORS_SQL
from skein.plans.routes_sql import DISTINCT_REQUESTS_SQL, ROUTE_DISTANCE_ENRICH_SQL, ROUTE_FETCH_ERRORS_SQL

FETCH_OUTCOME_SUMMARY_SQL = (
    "SELECT source, outcome, status, count(*) AS fetches FROM ("
    f"SELECT 'rates' AS source, outcome, status FROM ({RATE_FETCH_ERRORS_SQL}) UNION ALL "
    f"SELECT 'routes' AS source, outcome, status FROM ({ROUTE_FETCH_ERRORS_SQL})) GROUP BY 1, 2, 3"
)

CACHE_HIT_RATIO_DAILY_SQL = (
    "SELECT CAST(r.requested_at AS DATE) AS day, count(*) AS requests, count(*) FILTER (source = 'cache') AS from_cache, "
    "count(*) FILTER (source = 'fetch') AS fetched, count(*) FILTER (source = 'cache') / count(*) AS hit_ratio "
    f"FROM ({ROUTE_DISTANCE_ENRICH_SQL}) s JOIN ({DISTINCT_REQUESTS_SQL}) r USING (request_id) GROUP BY 1"
)
