"""REST sources: fetch URLs on the workers, turning failures into rows.

``rest_json_scan`` is a Python data source with one input partition per URL,
so each URL is fetched by its own task; ``fetch_rows`` fetches a URL built
from each row of a DataFrame inside ``mapInPandas`` tasks, with a bounded
number of concurrent requests per task. Every fetch has a timeout, and a
failed request becomes a row with a null status and the error text rather
than a failed job. HTTP error replies keep their status and body.
"""

from __future__ import annotations

import codecs
import json
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from skein.functions.json import is_json_array
from skein.session import ship_package, work_dir
from skein.sinks.files import stage

FETCH_SCHEMA = "url string, status int, body string, error string"
DEFAULT_TIMEOUT = 10.0
#: Characters of a long JSON array that are handed on at once.
PIECE_CHARS = 1 << 20
_SPACE = re.compile(r"[ \t\r\n]*")
_OPENING = re.compile(r"[ \t\r\n]*\[")
_COMMA = re.compile(r"[ \t\r\n]*,[ \t\r\n]*(?=[^ \t\r\n\]])")


def http_get(url: str, timeout: float = DEFAULT_TIMEOUT) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) of one GET. ``file:`` URLs read the file (status
    200). Transport failures give (None, None, error text)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            status = getattr(r, "status", None) or 200
            return status, r.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace"), None
    except Exception as e:  # any transport failure is reported as a row
        return None, None, f"{type(e).__name__}: {e}"


class RestPartition(InputPartition):
    """One URL to fetch; each partition is read by its own task."""

    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class RestReader(DataSourceReader):
    """Plans one partition per URL and fetches it with a timeout."""

    def __init__(self, options: dict):
        self.urls = json.loads(options["urls"])
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT))

    def partitions(self):
        return [RestPartition(u) for u in self.urls]

    def read(self, partition):
        status, body, error = http_get(partition.url, self.timeout)
        yield (partition.url, status, body, error)


class RestSource(DataSource):
    """``spark.read.format("rest").option("urls", json_list).load()``: one
    row (url, status, body, error) per URL, one task per URL."""

    @classmethod
    def name(cls):
        return "rest"

    def schema(self):
        return FETCH_SCHEMA

    def reader(self, schema):
        return RestReader(self.options)


def read_urls(spark: SparkSession, urls: list[str], timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Fetch each URL in its own task: (url, status, body, error)."""
    ship_package(spark)
    spark.dataSource.register(RestSource)
    return (spark.read.format("rest").option("urls", json.dumps(list(urls)))
            .option("timeout", str(timeout)).load())


def array_pieces(read: Callable[[int], str], most: int = PIECE_CHARS) -> Iterator[str]:
    """The JSON array that ``read`` gives bit by bit, as arrays of about ``most``
    characters with some of its elements each. All of them are valid only if
    the whole text is; what follows a fault is one piece."""
    decode = json.JSONDecoder(strict=False, parse_int=str, parse_float=str).raw_decode
    text = read(most)
    opening = _OPENING.match(text)
    first = at = opening.end() if opening else 0
    while True:
        comma = None
        if opening:
            try:
                end = decode(text, _SPACE.match(text, at).end())[1]
                comma = _COMMA.match(text, end)
            except (ValueError, RecursionError):  # a fault, or the element goes on
                pass
        if comma:
            at = comma.end()
            if end - first >= most:
                yield f"[{text[first:end]}]"
                first = at
            continue
        more = read(max(most, len(text) - first))  # twice as much each time for a long element
        if not more:
            break
        text, at, first = text[first:] + more, at - first, 0
    yield "[" * bool(opening) + text[first:]


class RestArrayReader(RestReader):
    """Like ``RestReader``, but a JSON array comes in pieces."""

    def read(self, partition):
        def row(status, body, error):
            return pa.RecordBatch.from_arrays([pa.array([partition.url]), pa.array([status], pa.int32()), pa.array([body], pa.string()),
                                               pa.array([error], pa.string())], ["url", "status", "body", "error"])

        try:
            with urllib.request.urlopen(partition.url, timeout=self.timeout) as reply:
                decoder = codecs.getincrementaldecoder("utf-8")("replace")

                def characters(n: int) -> str:
                    while True:
                        data = reply.read(n)
                        text = decoder.decode(data, final=not data)
                        if text or not data:
                            return text

                for piece in array_pieces(characters):
                    yield row(getattr(reply, "status", None) or 200, piece, None)
        except urllib.error.HTTPError as e:
            yield row(e.code, e.read().decode("utf-8", errors="replace"), None)
        except Exception as e:  # any transport failure is reported as a row
            yield row(None, None, f"{type(e).__name__}: {e}")


class RestArraySource(RestSource):
    """``RestSource`` for long JSON arrays: one row or more for each URL."""

    @classmethod
    def name(cls):
        return "rest_array"

    def reader(self, schema):
        return RestArrayReader(self.options)


def read_arrays(spark: SparkSession, urls: list[str], timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Like ``read_urls``, but a long JSON array gives several rows, each with an
    array of some of its elements, so no row holds a whole feed. A reply is
    good only if all of its rows are."""
    ship_package(spark)
    spark.dataSource.register(RestArraySource)
    return spark.read.format("rest_array").option("urls", json.dumps(list(urls))).option("timeout", str(timeout)).load()


def fetch_once(spark: SparkSession, urls: list[str], timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """``read_urls`` with the replies written first, so that whatever reads the
    result, and however often, sees one reply for each URL."""
    return stage(read_urls(spark, urls, timeout), f"{work_dir(spark, 'replies')}/replies")


def is_array_reply() -> Column:
    """True for a successful reply whose whole body is one JSON array."""
    return F.coalesce(F.col("status").between(200, 299) & is_json_array(F.col("body")), F.lit(False))


def array_elements(fetched: DataFrame) -> DataFrame:
    """One row per element of each reply's JSON array, as text in ``record``
    with ``failed`` false. A failed fetch, or a reply that is no JSON array,
    gives one row with ``failed`` true and the error or reply."""
    kept = [c for c in fetched.columns if c not in ("status", "error", "body")]
    elements = F.when(is_array_reply(), F.from_json("body", "array<string>"))
    replies = fetched.select(*kept, F.coalesce("error", "body").alias("_text"), elements.alias("_elements")) \
        .select(*kept, F.col("_elements").isNull().alias("failed"), F.coalesce("_elements", F.array("_text")).alias("_records"))
    return replies.select(*kept, "failed", F.posexplode_outer("_records").alias("_at", "record")) \
        .where(F.col("_at").isNotNull()).drop("_at")  # a reply isn't copied to its elements


def _fetch_batches(batches: Iterator[pd.DataFrame], transport: Callable, timeout: float,
                   concurrency: int) -> Iterator[pd.DataFrame]:
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        for pdf in batches:
            results = list(pool.map(lambda u: transport(u, timeout) if u is not None else (None, None, "no url"),
                                    pdf["_url"]))
            yield pdf.assign(status=[r[0] for r in results], body=[r[1] for r in results],
                             error=[r[2] for r in results])


def fetch_rows(df: DataFrame, url: Column, partitions: int | None = None, timeout: float = DEFAULT_TIMEOUT,
               concurrency: int = 8, transport: Callable = http_get) -> DataFrame:
    """Fetch ``url`` (built from each row) on the workers; adds ``_url``,
    ``status``, ``body`` and ``error``. ``partitions`` bounds how many tasks
    (and so connections: partitions x concurrency) hit the service at once.
    The transport is injectable (a picklable callable (url, timeout))."""
    ship_package(df.sparkSession)
    with_url = df.withColumn("_url", url)
    if partitions:
        with_url = with_url.repartition(partitions)
    schema = T.StructType(with_url.schema.fields + [
        T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType())])
    return with_url.mapInPandas(lambda b: _fetch_batches(b, transport, timeout, concurrency), schema)


def _passing(status: int | None) -> bool:
    """True for an outcome that a later attempt may mend."""
    return status is None or status == 429 or 500 <= status <= 599


def _retried_batches(batches: Iterator[pd.DataFrame], transport: Callable, sleep: Callable, waits: tuple, timeout: float) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        replies = {i: transport(u, timeout) if u is not None else (None, None, "no url") for i, u in enumerate(pdf["_url"])}
        attempts, waited = [int(u is not None) for u in pdf["_url"]], [0] * len(pdf)
        for n, wait in enumerate(waits, 1):
            again = [i for i, r in replies.items() if attempts[i] == n and _passing(r[0])]
            if not again:
                break
            sleep(wait)
            for i in again:
                replies[i], attempts[i], waited[i] = transport(pdf["_url"].iloc[i], timeout), attempts[i] + 1, waited[i] + wait
        yield pdf.assign(attempts=attempts, waited_s=waited, status=pd.array([replies[i][0] for i in range(len(pdf))], dtype="Int32"),
                         body=[replies[i][1] for i in range(len(pdf))], error=[replies[i][2] for i in range(len(pdf))])


def fetch_with_retry(df: DataFrame, url: Column, transport: Callable = http_get, sleep: Callable = time.sleep, waits: tuple[int, ...] = (1, 2, 4),
                     host_requests: int = 4, timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Fetch ``url`` of each row, and again after growing ``waits`` while the
    fault may pass: no reply, status 429 or 500 to 599.

    Adds ``_url``, ``attempts``, ``waited_s`` (the row's waits in all) and
    ``status``, ``body`` and ``error`` of the last attempt. The URLs of a host
    are dealt to ``host_requests`` lanes, each of which sends one request after
    another in one task, so no host ever has more at once, over all workers
    (as long as Spark doesn't run copies of slow tasks). Rows of a batch wait
    together. ``transport`` and ``sleep`` can be replaced.
    """
    ship_package(df.sparkSession)
    host = F.regexp_extract("_url", r"^[^:/?#]+://([^/?#]*)", 1)
    dealt = df.withColumn("_url", url).repartition(host, F.pmod(F.xxhash64("_url"), F.lit(host_requests)))
    schema = T.StructType(dealt.schema.fields + [
        T.StructField("attempts", T.IntegerType()), T.StructField("waited_s", T.IntegerType()), T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()), T.StructField("error", T.StringType())])
    return dealt.mapInPandas(lambda b: _retried_batches(b, transport, sleep, waits, timeout), schema)


def fill_template(template: Column, placeholder: str, value: Column) -> Column:
    """Replace ``{placeholder}`` in a URL template with a URL-quoted value."""
    return F.replace(template, F.lit("{" + placeholder + "}"), F.url_encode(value))


def multi_feed_scan(spark: SparkSession, feeds: dict[str, str], timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Fetch several JSON-array feeds (name -> URL), one task per URL, into
    (feed, url, failed, record) rows: one row per array element, kept as its
    JSON text, plus one failed row per feed whose fetch or parse failed."""
    names = spark.createDataFrame(list(feeds.items()), "feed string, url string")
    fetched = fetch_once(spark, sorted(set(feeds.values())), timeout)
    return array_elements(fetched).join(names, "url").select("feed", "url", "failed", "record")


POLL_SCHEMA = "url string, tick bigint, status int, body string, error string"


class RestPollStreamReader:
    """Stream offsets are clock ticks (``interval`` seconds since the epoch),
    so a restart resumes from the checkpointed tick instead of a counter
    that would start from zero. Each micro-batch polls every URL once, for
    the newest tick only: a 'latest' endpoint cannot be replayed for ticks
    missed while the query was down."""

    def __init__(self, options: dict):
        self.urls = json.loads(options["urls"])
        self.interval = float(options.get("interval", 60))
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT))

    def _now(self) -> int:
        import time

        return int(time.time() // self.interval)

    def initialOffset(self):
        return {"tick": self._now() - 1}

    def latestOffset(self):
        return {"tick": self._now()}

    def partitions(self, start, end):
        if end["tick"] <= start["tick"]:
            return []
        return [RestPartition(json.dumps([u, end["tick"]])) for u in self.urls]

    def read(self, partition):
        url, tick = json.loads(partition.url)
        status, body, error = http_get(url, self.timeout)
        yield (url, tick, status, body, error)

    def commit(self, end):
        return None


class RestPollSource(DataSource):
    """``spark.readStream.format("rest_poll").option("urls", json_list)
    .option("interval", seconds).load()``: one poll of every URL per tick."""

    @classmethod
    def name(cls):
        return "rest_poll"

    def schema(self):
        return POLL_SCHEMA

    def streamReader(self, schema):
        from pyspark.sql.datasource import DataSourceStreamReader

        reader = type("RestPollReader", (RestPollStreamReader, DataSourceStreamReader), {})
        return reader(self.options)


def poll_urls(spark: SparkSession, urls: list[str], interval_seconds: float = 60,
              timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """A stream of (url, tick, status, body, error): every URL polled once
    per ``interval_seconds`` tick, each fetch in its own task."""
    ship_package(spark)
    spark.dataSource.register(RestPollSource)
    return (spark.readStream.format("rest_poll").option("urls", json.dumps(list(urls)))
            .option("interval", str(interval_seconds)).option("timeout", str(timeout)).load())
