"""Route lengths served live: from the key-value cache, else from the service.

A run looks all its keys up first and keeps what it found as a table, then
fetches only the keys without a usable entry, keeps the replies, and stores the
good ones. Each step starts from the written result of the one before, so a
task that runs again can't mistake its own earlier write for a cache hit, and
however often the result is read, no route is fetched twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.bytes import decode_long
from skein.plans.routes import classify_requests
from skein.session import work_dir
from skein.sinks.files import stage
from skein.sinks.kv import kv_publish, kv_read
from skein.sources.rest import DEFAULT_TIMEOUT, fetch_rows, http_get


def serve_routes(keys: DataFrame, cache: Callable, url: Column, transport: Callable = http_get, timeout: float = DEFAULT_TIMEOUT,
                 tasks: int = 16, concurrency: int = 8) -> DataFrame:
    """Serve every distinct ``route_key`` of ``keys``.

    ``cache`` makes a store client inside a task (see ``skein.sinks.kv``), and
    ``url`` is the address of a key's route, built from ``route_key``. Returns
    route_key, distance_m, source ('cache' or 'fetch') and outcome. An entry
    that doesn't decode to a length counts as missing. Lengths of good replies
    are stored as decimal text, where they replace such an entry; failures are
    returned as outcomes and never stored. At most ``tasks`` x ``concurrency``
    requests are under way at once. A null key is served nothing.
    """
    out = work_dir(keys.sparkSession, "live-routes")
    wanted = keys.where(F.col("route_key").isNotNull()).select(F.col("route_key").alias("key")).distinct()
    entries = stage(kv_read(wanted, cache).select(F.col("key").alias("route_key"), decode_long(F.col("value")).alias("distance_m")), f"{out}/entries")
    missing = entries.where(F.col("distance_m").isNull()).select("route_key")
    fetched = classify_requests(fetch_rows(missing, url, tasks, timeout, concurrency, transport))
    replies = stage(fetched.select("route_key", F.col("length_m").alias("distance_m"), F.lit("fetch").alias("source"), "outcome"), f"{out}/replies")
    new = replies.where(F.col("outcome") == "ok").select(
        F.col("route_key").alias("key"), F.col("distance_m").cast("string").cast("binary").alias("value"))
    stage(kv_publish(new, cache), f"{out}/stored")
    hits = entries.where(F.col("distance_m").isNotNull())
    return hits.withColumns({"source": F.lit("cache"), "outcome": F.lit("ok")}).unionByName(replies)
