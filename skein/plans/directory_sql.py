"""DuckDB statements that state what the directory publishing jobs return."""

from __future__ import annotations

from skein.plans.care_sql import COUNCILLOR_LOCATIONS_SQL, PATIENT_LOCATIONS_SQL
from skein.plans.routes_sql import CURRENT_CACHE_SQL

CARE_DIRECTORY_ETL_SQL = (
    "SELECT 'patient_data' AS directory, id, patients_latitude AS latitude, patients_longitude AS longitude, "
    "patients_region AS region, patients_id AS role_id, patients_user_id AS role_user_id "
    f"FROM ({PATIENT_LOCATIONS_SQL}) UNION ALL "
    "SELECT 'councilor_data' AS directory, id, latitude, longitude, region, councilors_id AS role_id, "
    f"councilors_user_id AS role_user_id FROM ({COUNCILLOR_LOCATIONS_SQL})"
)

# Rows numbered from 0 within each region chunk, nulls first in sort order.
SNAPSHOT_DECODE_SQL = (
    "SELECT patients_region AS chunk, row_number() OVER (PARTITION BY patients_region ORDER BY "
    "patients_id NULLS FIRST, id NULLS FIRST, patients_user_id NULLS FIRST, ward NULLS FIRST) - 1 AS row_number, "
    "id, patients_latitude, patients_longitude, patients_region, patients_id, patients_user_id, ward "
    f"FROM ({PATIENT_LOCATIONS_SQL})"
)

# The store after publishing: every current cache entry with a value.
KV_PUBLISH_SQL = f"SELECT key, value FROM ({CURRENT_CACHE_SQL}) WHERE value IS NOT NULL"
