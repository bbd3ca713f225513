"""Column-shaping steps: drop, prefix, flatten, allow-list."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns; names the frame does not have are ignored."""
    return df.drop(*names)


def prefix_columns(df: DataFrame, prefix: str, names: Iterable[str]) -> DataFrame:
    """Rename each named column to ``prefix + name``."""
    return df.withColumnsRenamed({n: f"{prefix}{n}" for n in names if n in df.columns})


def flatten_nested(df: DataFrame, paths: Mapping[str, str], drop: Iterable[str] = ()) -> DataFrame:
    """Lift nested fields to top-level columns, e.g. ``{'latitude':
    'address.location.lat'}``. A null parent gives null and keeps the row."""
    out = df.withColumns({name: F.col(path) for name, path in paths.items()})
    return out.drop(*drop)


def keep_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Allow-list projection: only the named columns survive."""
    return df.select(*names)
