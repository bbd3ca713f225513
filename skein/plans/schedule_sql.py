"""DuckDB statements that state what the appointment jobs return."""

from __future__ import annotations

from skein.plans.accounts_sql import ACCOUNT_LATEST_SQL, COUNCILLOR_LATEST_SQL, PATIENT_LATEST_SQL
from skein.plans.feeds_sql import APPOINTMENT_PARSE_SQL

# The last landed record of each appointment id.
_CURRENT = (
    "SELECT * EXCLUDE (rn) FROM (SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY f.fetched_at DESC, a.landing_id DESC) AS rn "
    f"FROM ({APPOINTMENT_PARSE_SQL}) a JOIN schedule_feed f USING (landing_id) WHERE a.id IS NOT NULL) WHERE rn = 1"
)
_KEPT = (
    f"SELECT *, try_cast(start AS TIMESTAMPTZ) AS begins FROM ({_CURRENT}) WHERE status IS DISTINCT FROM 'cancelled' "
    "AND councillor_id IS NOT NULL AND try_cast(start AS TIMESTAMPTZ) IS NOT NULL "
    r"AND regexp_full_match(start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')"
)

APPOINTMENT_LOCATIONS_SQL = (
    "SELECT s.id AS appointment_id, s.start, s.status, s.patient_id, pa.latitude AS patients_latitude, "
    "pa.longitude AS patients_longitude, pa.region AS patients_region, s.councillor_id, ca.latitude AS councilors_latitude, "
    f"ca.longitude AS councilors_longitude, ca.region AS councilors_region FROM ({_CURRENT}) s "
    f"LEFT JOIN ({PATIENT_LATEST_SQL}) p ON s.patient_id = p.id LEFT JOIN ({ACCOUNT_LATEST_SQL}) pa ON p.user_id = pa.account_id "
    f"LEFT JOIN ({COUNCILLOR_LATEST_SQL}) c ON s.councillor_id = c.id LEFT JOIN ({ACCOUNT_LATEST_SQL}) ca ON c.user_id = ca.account_id"
)

COUNCILLOR_LOAD_SQL = (
    "SELECT councillor_id, CAST(begins AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS appointments, "
    f"CAST(sum(coalesce(duration_min, 0)) AS BIGINT) AS scheduled_minutes FROM ({_KEPT}) GROUP BY 1, 2"
)

APPOINTMENT_DOUBLE_BOOKINGS_SQL = (
    f"WITH k AS (SELECT id, councillor_id, epoch_us(begins) AS a, epoch_us(begins) + duration_min * 60000000 AS b FROM ({_KEPT}) "
    "WHERE duration_min > 0) SELECT x.id AS first_id, y.id AS second_id, x.councillor_id, "
    "(least(x.b, y.b) - greatest(x.a, y.a)) / 60000000 AS overlap_minutes "
    "FROM k x JOIN k y ON x.councillor_id = y.councillor_id AND x.id < y.id AND x.a < y.b AND y.a < x.b"
)
