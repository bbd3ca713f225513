"""Outcome of an HTTP fetch as a column, so failures become rows.

A fetch is a 'transport_error' when no reply came back (null status), an
'http_error' when the status is outside 200-299, a 'shape_error' when the
reply body lacks the expected shape, and 'ok' otherwise. The checks form one
``CASE WHEN`` chain, so the cheap status tests run before any body parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTCOMES = ("ok", "transport_error", "http_error", "shape_error")


def fetch_outcome(status: Column, shape_ok: Column) -> Column:
    """The outcome of a fetch from its status and whether its body had the
    expected shape."""
    return (F.when(status.isNull(), F.lit("transport_error"))
            .when(~status.between(200, 299), F.lit("http_error"))
            .when(~F.coalesce(shape_ok, F.lit(False)), F.lit("shape_error"))
            .otherwise(F.lit("ok")))


def fetch_error_text(outcome: Column, error: Column, body: Column) -> Column:
    """The transport error text, the reply body for other failures, null when ok."""
    return (F.when(outcome == "transport_error", error)
            .when(outcome != "ok", body))
