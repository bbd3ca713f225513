"""Route distances: the request log, the key-value cache and enrichment.

``route_requests`` logs each request for a route key with the routing
service's reply; ``cache_writes`` logs writes to the key-value cache of route
lengths. The jobs classify replies, fold the write log into the current
cache, serve requests from the cache, and warm it for keys it lacks.

Scale notes: one route key holds about a tenth of all requests. Nothing here
sends a key's rows to one task: per-key results are aggregates (``count``,
``min``/``max`` over structs) that Spark combines map-side, and joins of
requests to per-key tables are equi-joins that adaptive execution splits
when a key's partition is skewed, or broadcasts once the per-key side's
measured size is small. Re-delivered requests are removed with a distinct
on ``request_id``, whose values are nearly unique, so that shuffle is even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from skein.functions.bytes import decode_long, utf8_text
from skein.functions.fetch import fetch_outcome
from skein.functions.json import json_integer
from skein.operators.dedup import latest_per_key
from skein.operators.joins import hot_key_join
from skein.session import work_dir
from skein.sinks.files import parquet_overwrite, read_side, stage, write_apart
from skein.sinks.versions import upsert_version
from skein.sources.tables import read_table

LENGTH_PATH = "$.routes[0].summary.lengthInMeters"
REQUEST_COLUMNS = ["request_id", "requested_at", "route_key", "status", "body", "error"]
CLASSIFIED_COLUMNS = ["request_id", "route_key", "status", "outcome", "length_m"]
CLASSIFIED_SCHEMA = "request_id bigint, route_key string, status int, outcome string, length_m bigint"


# ---------------------------------------------------------------- operators

def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed route request log."""
    return read_table(spark, tables_dir, "route_requests")


def load_cache_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed write log of the route cache."""
    return read_table(spark, tables_dir, "cache_writes")


def reply_length(body) -> F.Column:
    """routes[0].summary.lengthInMeters when written as a JSON integer; the
    first route is taken, not the shortest."""
    return json_integer(body, LENGTH_PATH)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id. Re-delivered copies of a request are identical
    rows, so a plain ``distinct`` removes them: it runs as a hash aggregate
    combined map-side, where dropping duplicates by one column would sort
    the whole log to pick a first row per id."""
    return requests.distinct()


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``length_m`` (null unless ok) to each request."""
    length = reply_length(F.col("body"))
    return (requests.withColumn("_len", F.when(F.col("status").between(200, 299), length))
            .withColumn("outcome", fetch_outcome(F.col("status"), F.col("_len").isNotNull()))
            .withColumn("length_m", F.when(F.col("outcome") == "ok", F.col("_len")))
            .drop("_len"))


def distinct_outcomes(requests: DataFrame) -> DataFrame:
    """One classified row per request_id, without its reply: bodies are read
    where they lie, and only short rows are shuffled to find the copies."""
    return classify_requests(requests).select("request_id", "requested_at", "route_key", "status", "outcome", "length_m").distinct()


def current_cache(writes: DataFrame) -> DataFrame:
    """The cache as of the write log: per key the write with the greatest
    version; ties go to the greatest value in unsigned byte order (null
    lowest), then the latest written_at."""
    return latest_per_key(writes.select("key", "value", "version", "written_at"),
                          ["key"], ["version", "value", "written_at"])


def decoded_cache(writes: DataFrame) -> DataFrame:
    """Current entries whose value decodes to an integer: (key, distance_m)."""
    cur = current_cache(writes)
    return (cur.select("key", decode_long(F.col("value")).alias("distance_m"))
            .where(F.col("distance_m").isNotNull()))


# ---------------------------------------------------------------- jobs

def route_fetch_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request classified; ok rows and rejects are written
    apart and returned together (ok plus rejected equal the requests)."""
    c = distinct_outcomes(load_requests(spark, tables_dir)).select(*CLASSIFIED_COLUMNS)
    out = work_dir(spark, "route-fetches")
    write_apart(c, out, F.col("outcome") == "ok", ("ok", "rejects"))
    return read_side(spark, out, "ok", CLASSIFIED_SCHEMA).unionByName(
        read_side(spark, out, "rejects", CLASSIFIED_SCHEMA))


def route_length_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first route's length of every logged reply (status not consulted)."""
    return load_requests(spark, tables_dir).select(
        "request_id", "route_key", reply_length(F.col("body")).alias("length_m"))


def route_request_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log without re-delivered copies."""
    return distinct_requests(load_requests(spark, tables_dir)).select(*REQUEST_COLUMNS)


def requests_per_key(requests: DataFrame) -> DataFrame:
    """(route_key, requests): distinct request ids per key. The distinct is
    on request_id (even), the count is combined map-side (skew-safe)."""
    return (requests.select("request_id", "route_key").distinct()
            .groupBy("route_key").agg(F.count(F.lit(1)).alias("requests")))


def route_top_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested route keys, ranked; ties by key text."""
    counts = requests_per_key(load_requests(spark, tables_dir))
    top = counts.orderBy(F.desc("requests"), F.asc("route_key")).limit(k)
    # The window runs over the k rows left after the top-k step.
    w = Window.orderBy(F.desc("requests"), F.asc("route_key"))
    return top.select(F.row_number().over(w).alias("rank"), "route_key", "requests")


def route_distinct_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct route keys per UTC day, estimated with HyperLogLog++.

    Copies of a request share its day and key, so they cannot change a
    day's key set and no dedup shuffle is needed; each day's sketch is
    merged map-side. ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    r = load_requests(spark, tables_dir)
    # The UTC calendar day from epoch seconds, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("requested_at")) / 86400).cast("int"))
    return (r.groupBy(day.alias("day"))
            .agg(F.approx_count_distinct("route_key", rsd).cast("double").alias("approx_routes")))


def route_length_quantiles_approx(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 100_000) -> DataFrame:
    """Per route key with ok replies: the exact reply count and approximate
    median and 95th percentile of the length, from mergeable quantile
    sketches (a hot key never gathers its values in one buffer)."""
    ok = distinct_outcomes(load_requests(spark, tables_dir)).where(F.col("outcome") == "ok")
    q = F.percentile_approx("length_m", [0.5, 0.95], accuracy)
    return (ok.groupBy("route_key")
            .agg(F.count(F.lit(1)).alias("replies"), q.alias("_q"))
            .select("route_key", "replies", F.col("_q")[0].cast("double").alias("median_m"),
                    F.col("_q")[1].cast("double").alias("p95_m")))


def route_heavy_hitters_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Route keys taking at least ``share`` of all distinct requests, with
    their share. Counts are combined map-side; the total is one scalar."""
    counts = stage(requests_per_key(load_requests(spark, tables_dir)), f"{work_dir(spark, 'key-counts')}/counts")
    total = counts.agg(F.sum("requests")).first()[0] or 0
    return (counts.where(F.col("requests") >= F.lit(share * total))
            .select("route_key", (F.col("requests") / F.lit(max(total, 1))).alias("approx_share")))


def cache_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Fold the write log into the current cache table (last write wins per
    key), upserting into the stored cache and returning it."""
    writes = load_cache_writes(spark, tables_dir).select("key", "value", "version", "written_at")
    root = table_root or work_dir(spark, "cache")
    return upsert_version(writes, root, ["key"], ["version", "value", "written_at"])


def outdated_entries(cache: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Entries of ``cache`` whose route the service has answered since with
    another length, each with its newest good reply. An entry without a
    readable length differs from every reply."""
    ok = outcomes.where(F.col("outcome") == "ok").select("route_key", "requested_at", "request_id", "length_m")
    newest = latest_per_key(ok, ["route_key"], ["requested_at", "request_id"])  # if this one isn't later than the entry, none is
    return cache.join(newest, F.col("key") == F.col("route_key")).withColumn("cached_m", decode_long(F.col("value"))) \
        .where((F.col("requested_at") > F.col("written_at")) & ~F.col("cached_m").eqNullSafe(F.col("length_m")))


def cache_revalidate(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Replace cached lengths that the routing service has since answered
    differently, and return what was replaced.

    The write log is folded into the stored cache under ``table_root`` first.
    A new entry is one version above the old one and as old as its reply, so
    another run finds nothing to replace.
    """
    root = table_root or work_dir(spark, "cache")
    cache = cache_upsert(spark, tables_dir, root)
    outdated = stage(outdated_entries(cache, distinct_outcomes(load_requests(spark, tables_dir))), f"{work_dir(spark, 'outdated')}/entries")
    upsert_version(outdated.select("key", F.encode(F.col("length_m").cast("string"), "UTF-8").alias("value"),
                                   (F.col("version") + 1).alias("version"), F.col("requested_at").alias("written_at")),
                   root, ["key"], ["version", "value", "written_at"])
    return outdated.select("route_key", "cached_m", "length_m", F.col("requested_at").alias("replied_at"))


def cache_value_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cache write's bytes as text and as an integer distance, null
    where they do not decode; bad bytes never fail the job."""
    w = load_cache_writes(spark, tables_dir)
    return w.select("key", "version", utf8_text(F.col("value")).alias("value_text"),
                    decode_long(F.col("value")).alias("value_long"))


def route_cache_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose key is in the cache, with the current stored entry."""
    cur = current_cache(load_cache_writes(spark, tables_dir)).select("key", "value", "version")
    requests = load_requests(spark, tables_dir).select("request_id", "route_key")
    return hot_key_join(requests, cur, "route_key", "key").select("request_id", "route_key", "value", "version")


def route_cache_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested keys the cache does not hold, with their request counts."""
    keys = load_cache_writes(spark, tables_dir).select(F.col("key").alias("route_key")).distinct()
    return requests_per_key(load_requests(spark, tables_dir)).join(keys, "route_key", "left_anti")


def first_successes(classified: DataFrame, hits: DataFrame, order: list[str]) -> DataFrame:
    """For each requested key without a hit, its first ok reply in ``order``:
    when it came (``_first_at``) and its length (``_fill``)."""
    seq = F.struct(*[F.col(o) for o in order])
    return (classified.where(F.col("outcome") == "ok")
            .groupBy("route_key")
            .agg(F.min(F.struct(seq.alias("_at"), F.col("length_m").alias("_len"))).alias("_f"))
            .select("route_key", F.col("_f._at").alias("_first_at"), F.col("_f._len").alias("_fill"))
            .join(hits.select("route_key"), "route_key", "left_anti"))


def serve_requests(classified: DataFrame, hits: DataFrame, order: list[str], *keep: str,
                   first_ok: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Serve classified, distinct requests given the cache ``hits``
    (route_key, distance_m) that decode.

    Hit keys are served from the cache. For the rest, requests are fetched
    in ``order`` until the first ok reply, whose length then fills the cache
    and serves every later request of that key. Returns the served requests
    (with the columns ``keep``) and the new cache entries (one per newly filled key).
    Both are made from the ``first_successes``; a caller that has kept them
    gives them as ``first_ok``.
    """
    c = classified
    seq = F.struct(*[F.col(o) for o in order])
    if first_ok is None:
        first_ok = first_successes(c, hits, order)
    hits = hits.select("route_key", F.col("distance_m").alias("_hit"))
    # One row per key (cache hit or first success), joined once to the
    # requests; a key holding a large share of requests is split over tasks.
    per_key = hits.join(first_ok, "route_key", "full_outer").withColumnRenamed("route_key", "_key")
    j = hot_key_join(c, per_key, "route_key", "_key", "left").drop("_key")
    after_fill = F.col("_first_at").isNotNull() & (seq > F.col("_first_at"))
    from_cache = F.col("_hit").isNotNull() | after_fill
    served = j.select(
        "request_id", "route_key",
        F.when(F.col("_hit").isNotNull(), F.col("_hit"))
         .when(after_fill, F.col("_fill"))
         .otherwise(F.col("length_m")).alias("distance_m"),
        F.when(from_cache, "cache").otherwise("fetch").alias("source"),
        F.when(from_cache, "ok").otherwise(F.col("outcome")).alias("outcome"), *keep,
    )
    fills = first_ok.select(F.col("route_key").alias("key"), F.col("_fill").alias("distance_m"))
    return served, fills


def enrich_requests(requests: DataFrame, writes: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Serve each distinct request's route length from the cache as of the
    write log (see ``serve_requests``)."""
    hits = decoded_cache(writes).select(F.col("key").alias("route_key"), "distance_m")
    return serve_requests(distinct_outcomes(requests), hits, order)


def new_cache_writes(fills: DataFrame, writes: DataFrame) -> DataFrame:
    """Cache writes for newly filled keys: the distance as text bytes, with
    the next version of the key."""
    versions = writes.groupBy("key").agg(F.max("version").alias("_v"))
    return (fills.join(versions, "key", "left")
            .select("key", F.col("distance_m").cast("string").cast("binary").alias("value"),
                    (F.coalesce(F.col("_v"), F.lit(0)) + 1).alias("version"),
                    F.current_timestamp().alias("written_at")))


def enriched_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served request log of ``route_distance_enrich``, with requested_at."""
    writes = load_cache_writes(spark, tables_dir)
    out = work_dir(spark, "route-enrich")
    # Replies are parsed once; both the per-key first success and the
    # per-request service read the staged table.
    classified = stage(distinct_outcomes(load_requests(spark, tables_dir)).drop("status"), f"{out}/requests")
    hits = decoded_cache(writes).select(F.col("key").alias("route_key"), "distance_m")
    served, fills = serve_requests(classified, hits, ["requested_at", "request_id"], "requested_at")
    parquet_overwrite(new_cache_writes(fills, writes), f"{out}/cache_writes")
    parquet_overwrite(served, f"{out}/served")
    return spark.read.parquet(f"{out}/served")


def route_distance_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole route-distance job: requests in order of requested_at, then
    request_id, served from the cache or fetched until the first success,
    which is cached (failures never are). New entries are written as cache
    writes with the next version of their key."""
    return enriched_log(spark, tables_dir).drop("requested_at")


def cache_refresh_passes(spark: SparkSession, tables_dir: str, passes: int = 3) -> DataFrame:
    """Warm the cache for requested keys it lacks, in passes.

    Keys needing warm-up are requested keys whose current entry is absent or
    does not decode. Pass i tries, for every unresolved key, its next reply
    in order of requested_at, then request_id (one grouped ``min`` per pass,
    combined map-side); a key resolves at its first ok reply. Each pass
    writes its resolved keys to the cache folder and stages the keys it tried
    as a table (cutting the lineage), and the loop stops early when none is
    left.
    """
    writes = load_cache_writes(spark, tables_dir)
    requests = distinct_outcomes(load_requests(spark, tables_dir))
    good = decoded_cache(writes).select(F.col("key").alias("route_key"))
    wanted = requests.select("route_key").distinct().join(good, "route_key", "left_anti")
    out = work_dir(spark, "cache-refresh")
    wanted = stage(wanted, f"{out}/wanted")
    replies = stage(requests.join(wanted, "route_key", "left_semi")
                    .select("route_key", F.struct("requested_at", "request_id").alias("_at"),
                            "outcome", "length_m"), f"{out}/replies")
    schema = "route_key string, resolved_pass int, distance_m bigint"
    parquet_overwrite(spark.createDataFrame([], schema), f"{out}/resolved")
    pending = wanted.select("route_key", F.lit(None).cast(replies.schema["_at"].dataType).alias("_last"))
    for i in range(1, passes + 1):
        nxt = (hot_key_join(replies, pending.withColumnRenamed("route_key", "_key"), "route_key", "_key")
               .where(F.col("_last").isNull() | (F.col("_at") > F.col("_last")))
               .groupBy("route_key")
               .agg(F.min(F.struct("_at", "outcome", "length_m")).alias("_r"))
               .select("route_key", "_r._at", "_r.outcome", "_r.length_m"))
        tried = stage(nxt, f"{out}/tried-{i}")
        resolved_now = tried.where(F.col("outcome") == "ok").select(
            "route_key", F.lit(i).alias("resolved_pass"), F.col("length_m").alias("distance_m"))
        resolved_now.write.mode("append").parquet(f"{out}/resolved")
        # The pass's successes become cache writes right away.
        fills = resolved_now.select(F.col("route_key").alias("key"), "distance_m")
        new_cache_writes(fills, writes).write.mode("append").parquet(f"{out}/cache_writes")
        pending = tried.where(F.col("outcome") != "ok").select("route_key", F.col("_at").alias("_last"))
        if pending.isEmpty():
            break
    resolved = spark.read.schema(schema).parquet(f"{out}/resolved")
    return wanted.join(resolved, "route_key", "left").select(
        "route_key", F.col("resolved_pass").cast("int"), "distance_m")
