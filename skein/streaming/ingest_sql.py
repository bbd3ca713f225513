"""DuckDB statements that state the final tables of the ingest streams."""

from __future__ import annotations

from skein.plans.accounts_sql import ACCOUNT_QUARANTINE_SQL
from skein.plans.care_sql import ACCOUNT_STRIP_PERSONAL_SQL
from skein.plans.rates_sql import RATE_ENTRIES_SQL, RATE_VALUE_EXPR

# Good account records, stripped: every row the quarantine does not hold.
ACCOUNT_LANDING_STREAM_SQL = (
    f"SELECT * FROM ({ACCOUNT_STRIP_PERSONAL_SQL}) "
    f"WHERE landing_id NOT IN (SELECT landing_id FROM ({ACCOUNT_QUARANTINE_SQL}))"
)

RATES_POLL_STREAM_SQL = (
    f"SELECT doc_id, fetched_at, base_code, currency, {RATE_VALUE_EXPR} AS rate FROM ({RATE_ENTRIES_SQL})"
)
