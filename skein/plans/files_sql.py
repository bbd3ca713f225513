"""DuckDB statement that states what the Parquet replacement job returns."""

from __future__ import annotations

# Only the second write survives: the requests answered with status 200.
PARQUET_OVERWRITE_SQL = (
    "SELECT request_id, requested_at, route_key, status, body, error FROM route_requests WHERE status = 200"
)
