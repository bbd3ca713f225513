"""DuckDB statements that state what the schedule parsers return."""

from __future__ import annotations


def _int(path: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(j, '$.{path}') AS BIGINT) END")


def _text(path: str) -> str:
    return f"CASE WHEN json_type(j, '$.{path}') = 'VARCHAR' THEN json_extract_string(j, '$.{path}') END"


_RECORDS = ("SELECT landing_id, try_cast(body AS JSON) AS j FROM schedule_feed WHERE feed = '{feed}' "
            "AND json_type(try_cast(body AS JSON)) = 'OBJECT'")

APPOINTMENT_PARSE_SQL = (
    f"SELECT landing_id, {_int('id')} AS id, {_int('patient_id')} AS patient_id, "
    f"{_int('councillor_id')} AS councillor_id, {_text('start')} AS start, "
    f"{_int('duration_min')} AS duration_min, {_text('status')} AS status, {_text('notes')} AS notes "
    f"FROM ({_RECORDS.format(feed='appointment')})"
)

# Availability without its slots; the slot lists are checked separately.
AVAILABILITY_HEADER_SQL = (
    f"SELECT landing_id, {_int('id')} AS id, {_int('councillor_id')} AS councillor_id, {_text('day')} AS day "
    f"FROM ({_RECORDS.format(feed='availability')})"
)
