"""DuckDB statements that state what the jobs over publications return."""

from __future__ import annotations

from skein.plans.rates_sql import RATE_DOC_SCAN_SQL, RATE_FETCHES_SQL, RATES_HISTORY_MERGE_SQL

_USABLE = f"SELECT * FROM ({RATES_HISTORY_MERGE_SQL}) WHERE base_code IS NOT NULL AND rate > 0"

RATE_CROSS_RATES_SQL = (
    f"WITH r AS ({_USABLE}) SELECT a.base_code, a.time_last_update_unix, a.currency AS from_currency, b.currency AS to_currency, "
    "b.rate / a.rate AS cross_rate FROM r a JOIN r b ON a.base_code = b.base_code "
    "AND a.time_last_update_unix = b.time_last_update_unix AND a.currency <> b.currency"
)

RATE_MOVEMENTS_SQL = (
    "SELECT *, rate / previous_rate AS change_ratio FROM (SELECT base_code, currency, time_last_update_unix, rate, "
    "lag(time_last_update_unix) OVER w AS previous_update_unix, lag(rate) OVER w AS previous_rate "
    f"FROM ({_USABLE}) WINDOW w AS (PARTITION BY base_code, currency ORDER BY time_last_update_unix)) WHERE previous_rate IS NOT NULL"
)

# Day by day: each covered day with the rate last published by its end.
RATE_MONTH_AVERAGES_SQL = (
    f"WITH r AS (SELECT *, CAST(make_timestamp(time_last_update_unix * 1000000) AS DATE) AS day FROM ({_USABLE})), "
    "daily AS (SELECT base_code, currency, day, arg_max(rate, time_last_update_unix) AS rate FROM r GROUP BY ALL), "
    "ends AS (SELECT base_code, max(day) AS last_day FROM r GROUP BY ALL), "
    "days AS (SELECT base_code, currency, CAST(unnest(generate_series(min(day), any_value(last_day), INTERVAL 1 DAY)) AS DATE) AS day "
    "FROM r JOIN ends USING (base_code) GROUP BY base_code, currency), "
    "held AS (SELECT d.base_code, d.currency, d.day, p.rate FROM days d ASOF JOIN daily p "
    "ON d.base_code = p.base_code AND d.currency = p.currency AND d.day >= p.day) "
    "SELECT base_code, currency, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days, "
    "avg(rate) AS average_rate, arg_max(rate, day) AS closing_rate FROM held "
    "WHERE (base_code, date_trunc('month', day)) IN (SELECT (base_code, date_trunc('month', day)) FROM r) GROUP BY ALL"
)

# For documents that list a rate; the envelope is the same on each of their rows.
RATE_PUBLICATION_GAPS_SQL = (
    "WITH p AS (SELECT DISTINCT s.doc_id, f.fetched_at, s.base_code, s.time_last_update_unix AS t, s.time_next_update_unix AS due "
    f"FROM ({RATE_DOC_SCAN_SQL}) s JOIN ({RATE_FETCHES_SQL}) f ON s.doc_id = f.doc_id WHERE s.time_last_update_unix IS NOT NULL), "
    "q AS (SELECT d.doc_id, d.fetched_at, p.base_code, p.t, p.due, row_number() OVER (PARTITION BY d.doc_id "
    "ORDER BY p.t DESC, p.fetched_at DESC, p.doc_id DESC) AS rn FROM rate_docs d JOIN p "
    "ON p.base_code = regexp_extract(d.url, '[^/]*$') AND p.fetched_at <= d.fetched_at) "
    "SELECT doc_id, fetched_at, base_code, t AS time_last_update_unix, due AS time_next_update_unix, "
    "epoch_us(fetched_at) // 1000000 - due AS overdue_seconds FROM q WHERE rn = 1 AND epoch_us(fetched_at) > due * 1000000"
)
