"""DuckDB statements that state what the intake checks return."""

from __future__ import annotations

# Type from the leading bytes: PNG, JPEG and PDF signatures, else unknown.
_MIME = ("CASE WHEN content IS NULL THEN NULL "
         "WHEN starts_with(hex(content), '89504E470D0A1A0A') THEN 'image/png' "
         "WHEN starts_with(hex(content), 'FFD8FF') THEN 'image/jpeg' "
         "WHEN starts_with(hex(content), '255044462D') THEN 'application/pdf' "
         "ELSE 'application/octet-stream' END")
_EXT = ("CASE mime WHEN 'image/png' THEN 'png' WHEN 'image/jpeg' THEN 'jpg' "
        "WHEN 'application/pdf' THEN 'pdf' END")
_PRESENT = "(content IS NOT NULL AND file_name IS NOT NULL AND file_name <> '')"
_SIZE_OK = "coalesce(octet_length(content) BETWEEN 1 AND 1048576, false)"
_TYPE_OK = "coalesce(mime IN ('image/png', 'image/jpeg', 'application/pdf'), false)"

UPLOAD_PRESENCE_CHECK_SQL = f"SELECT upload_id, {_PRESENT} AS passed FROM uploads"

UPLOAD_SIZE_CHECK_SQL = (
    f"SELECT upload_id, CAST(octet_length(content) AS BIGINT) AS size_bytes, {_SIZE_OK} AS passed FROM uploads"
)

UPLOAD_MIME_SNIFF_SQL = f"SELECT upload_id, {_MIME} AS mime FROM uploads"

UPLOAD_TYPE_CHECK_SQL = (
    f"SELECT upload_id, mime, {_TYPE_OK} AS passed FROM (SELECT upload_id, {_MIME} AS mime FROM uploads)"
)

UPLOAD_EXTENSION_SQL = (
    f"SELECT upload_id, mime, {_EXT} AS extension FROM (SELECT upload_id, {_MIME} AS mime FROM uploads)"
)

# Verdict per upload; the object key's exact text is open, so it is left out.
UPLOAD_VERDICTS_SQL = (
    "SELECT upload_id, reason IS NULL AS accepted, reason, mime, octet_length(content) AS size_bytes FROM ("
    f"SELECT *, CASE WHEN NOT {_PRESENT} THEN 'missing' WHEN NOT {_SIZE_OK} THEN 'size' "
    f"WHEN NOT {_TYPE_OK} THEN 'type' END AS reason "
    f"FROM (SELECT *, {_MIME} AS mime FROM uploads))"
)

UPLOAD_REJECT_SUMMARY_SQL = (
    "SELECT CASE WHEN accepted THEN 'accepted' ELSE reason END AS outcome, mime, "
    "count(*) AS uploads, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes "
    f"FROM ({UPLOAD_VERDICTS_SQL}) GROUP BY 1, 2"
)
