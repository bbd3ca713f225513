"""Publishing rows to an external key-value store through an injected client.

``kv_publish`` runs inside tasks: each task builds its own client from a
picklable factory and sends its rows in batches, so writes never funnel
through one machine. Setting a key again replaces its value, so a retried
task or a rerun changes nothing.

A client is any object with ``set_many(items)`` taking (key, bytes) pairs and
``get_many(keys)`` returning (key, found, bytes) triples; a Redis pipeline,
an HTTP bulk API or ``FileKeyValueStore`` below all fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from skein.session import ship_package
from skein.sinks.blobs import FileBlobStore

PUBLISHED_SCHEMA = "key string, size_bytes bigint"
READ_SCHEMA = "key string, found boolean, value binary"


class FileKeyValueStore(FileBlobStore):
    """A key-value store kept as one file per key (see ``FileBlobStore``)."""

    def set_many(self, items):
        return self.put_many(items)


def _publish(batches: Iterator[pd.DataFrame], factory: Callable, batch_size: int) -> Iterator[pd.DataFrame]:
    client = factory()
    for pdf in batches:
        for start in range(0, len(pdf), batch_size):
            part = pdf.iloc[start:start + batch_size]
            items = list(zip(part["key"], part["value"]))
            client.set_many(items)
            yield pd.DataFrame([(k, len(v)) for k, v in items], columns=["key", "size_bytes"])


def _read(batches: Iterator[pd.DataFrame], factory: Callable) -> Iterator[pd.DataFrame]:
    client = factory()
    for pdf in batches:
        yield pd.DataFrame(client.get_many(list(pdf["key"])), columns=["key", "found", "value"])


def kv_publish(entries: DataFrame, client_factory: Callable, batch_size: int = 500) -> DataFrame:
    """Set every (key, value) row in the store; returns (key, size_bytes) per
    published entry. Lazy: an action sends the writes."""
    ship_package(entries.sparkSession)
    return entries.select("key", "value").mapInPandas(
        lambda b: _publish(b, client_factory, batch_size), PUBLISHED_SCHEMA)


def kv_read(keys: DataFrame, client_factory: Callable) -> DataFrame:
    """(key, found, value) for each requested key, read from the store."""
    ship_package(keys.sparkSession)
    return keys.select("key").mapInPandas(lambda b: _read(b, client_factory), READ_SCHEMA)
