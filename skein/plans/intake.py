"""File intake: validate uploads, store accepted files, fetch them by key.

An upload is checked for presence (content and a non-empty file name), size
(1 byte to 1 MiB) and type, where the type is sniffed from the leading
bytes only. The first failing check is the reject reason. Accepted files are
stored under a key that is UUID-shaped, derived from the upload id (so a
rerun reuses it) and ends in the type's extension.

Scale notes: all checks are column expressions in one projection (the size
test runs before any sniffing); storing and fetching are batched writes and
point reads inside tasks, so bytes never pass through the driver and a rerun
rewrites the same objects instead of adding copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.bytes import ACCEPTED_MIME, mime_extension, sniff_mime, uuid_shaped
from skein.session import work_dir
from skein.sinks.blobs import blob_get, blob_put
from skein.sinks.files import parquet_overwrite
from skein.sources.files import binary_folder_scan
from skein.sources.tables import read_table

MAX_UPLOAD_BYTES = 1_048_576
JUDGED_COLUMNS = ["upload_id", "accepted", "reason", "mime", "object_key"]


# ---------------------------------------------------------------- operators

def presence_ok(content, file_name) -> F.Column:
    """A file came with content and a non-empty name (empty content and
    blank names pass here; the size check rejects empty files)."""
    return content.isNotNull() & file_name.isNotNull() & (file_name != "")


def size_ok(content, max_bytes: int = MAX_UPLOAD_BYTES) -> F.Column:
    """Content of 1 to ``max_bytes`` bytes; null content fails."""
    return F.coalesce(F.octet_length(content).between(1, max_bytes), F.lit(False))


def type_ok(mime, allowed: Sequence[str] = ACCEPTED_MIME) -> F.Column:
    """The sniffed type is in the allow-list; a null type fails."""
    return F.coalesce(mime.isin(*allowed), F.lit(False))


def upload_key(upload_id, extension) -> F.Column:
    """'<uuid-shaped>.<ext>' from the upload id: unique per upload, the same
    on every run, independent of the file's name or bytes."""
    return F.concat(uuid_shaped(F.concat(F.lit("upload:"), upload_id.cast("string"))), F.lit("."), extension)


def judge_uploads(uploads: DataFrame, allowed: Sequence[str] = ACCEPTED_MIME,
                  max_bytes: int = MAX_UPLOAD_BYTES, keep: Sequence[str] = ()) -> DataFrame:
    """upload_id, accepted, reason, mime, object_key plus content, size_bytes
    and the columns ``keep``; the first failing check ('missing', 'size',
    'type') wins."""
    content, name = F.col("content"), F.col("file_name")
    mime = sniff_mime(content)
    reason = (F.when(~presence_ok(content, name), "missing")
              .when(~size_ok(content, max_bytes), "size")
              .when(~type_ok(mime, allowed), "type"))
    return (uploads.select("upload_id", *keep, "content", mime.alias("mime"), reason.alias("reason"),
                           F.octet_length(content).cast("bigint").alias("size_bytes"))
            .withColumn("accepted", F.col("reason").isNull())
            .withColumn("object_key", F.when(F.col("accepted"),
                                             upload_key(F.col("upload_id"), mime_extension(F.col("mime"))))))


def ingest(judged: DataFrame, store_root: str, out_dir: str) -> DataFrame:
    """Store accepted bytes under their keys and write the manifest of stored
    keys and the rejects with their reasons. Returns the judged table."""
    objects = judged.where("accepted").select(F.col("object_key").alias("key"), "content")
    parquet_overwrite(blob_put(objects, store_root), f"{out_dir}/manifest")
    parquet_overwrite(judged.where(~F.col("accepted")).select("upload_id", "reason", "mime"),
                      f"{out_dir}/rejects")
    return judged.select(*JUDGED_COLUMNS)


def fetch_objects(requests: DataFrame, store_root: str) -> DataFrame:
    """(upload_id, key) requests to (upload_id, found, content); missing keys
    give found = false."""
    got = blob_get(requests.select("key").distinct(), store_root)
    return requests.join(got, "key", "left").select(
        "upload_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"), "content")


def path_names() -> list[F.Column]:
    """upload_id and base_name of the column ``path``, <folder>/<upload_id>/<file_name>."""
    parts = F.split("path", "/")
    return [F.element_at(parts, -2).try_cast("bigint").alias("upload_id"), F.element_at(parts, -1).alias("base_name")]


def folder_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of a tree laid out as <folder>/<upload_id>/<file_name>, with
    upload_id and base_name taken from the path."""
    return binary_folder_scan(spark, root).select("path", *path_names(), "size_bytes", "content")


def folder_ingest_files(spark: SparkSession, root: str, store_root: str, out_dir: str) -> DataFrame:
    """Store every file of the tree, unvalidated, under '<uuid-shaped>-<base
    name>' (the prefix derived from the file's path, so equal names in
    different folders get different keys and reruns reuse them). Each file is
    read once; the tables of files and of stored keys come from what was stored."""
    key = F.concat(uuid_shaped(F.concat(F.lit("file:"), F.col("path"))), F.lit("-"), F.col("base_name"))
    stored = blob_put(folder_files(spark, root).select(key.alias("key"), "content", "path"), store_root, keep=["path"])
    parquet_overwrite(stored.select("path", *path_names(), "size_bytes", F.col("key").alias("object_key")), f"{out_dir}/files")
    listed = spark.read.parquet(f"{out_dir}/files")
    parquet_overwrite(listed.select(F.col("object_key").alias("key"), "size_bytes"), f"{out_dir}/manifest")
    return listed.select("upload_id", "base_name", "size_bytes", "object_key")


# ---------------------------------------------------------------- jobs

def load_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed uploads."""
    return read_table(spark, tables_dir, "uploads")


def upload_presence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads without content or without a (non-empty) file name fail."""
    u = load_uploads(spark, tables_dir)
    return u.select("upload_id", presence_ok(F.col("content"), F.col("file_name")).alias("passed"))


def upload_size_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads of 1 byte to 1 MiB pass; empty, oversized and null fail."""
    u = load_uploads(spark, tables_dir)
    return u.select("upload_id", F.octet_length("content").cast("bigint").alias("size_bytes"),
                    size_ok(F.col("content")).alias("passed"))


def upload_mime_sniff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload's type from its leading bytes, never its name or claim."""
    u = load_uploads(spark, tables_dir)
    return u.select("upload_id", sniff_mime(F.col("content")).alias("mime"))


def upload_type_check(spark: SparkSession, tables_dir: str,
                      allowed: Sequence[str] = ACCEPTED_MIME) -> DataFrame:
    """Only PNG, JPEG and PDF (by sniffed type) pass by default."""
    u = load_uploads(spark, tables_dir).select("upload_id", sniff_mime(F.col("content")).alias("mime"))
    return u.select("upload_id", "mime", type_ok(F.col("mime"), allowed).alias("passed"))


def upload_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored-object extension of each upload's sniffed type."""
    u = load_uploads(spark, tables_dir).select("upload_id", sniff_mime(F.col("content")).alias("mime"))
    return u.select("upload_id", "mime", mime_extension(F.col("mime")).alias("extension"))


def upload_object_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique, repeatable object key for each upload of a storable type."""
    ext = mime_extension(sniff_mime(F.col("content")))
    u = load_uploads(spark, tables_dir).select("upload_id", ext.alias("ext")).where(F.col("ext").isNotNull())
    return u.select("upload_id", upload_key(F.col("upload_id"), F.col("ext")).alias("object_key"))


def blob_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole intake job: validate, store accepted files, write the manifest
    and the rejects; one row per upload with its verdict and key."""
    out = work_dir(spark, "intake")
    judged = judge_uploads(load_uploads(spark, tables_dir))
    return ingest(judged, f"{out}/store", out)


def upload_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads and bytes by outcome ('accepted' or the reject reason) and
    sniffed type; null content counts 0 bytes."""
    judged = judge_uploads(load_uploads(spark, tables_dir))
    outcome = F.when(F.col("accepted"), "accepted").otherwise(F.col("reason"))
    return (judged.groupBy(outcome.alias("outcome"), "mime")
            .agg(F.count(F.lit(1)).alias("uploads"),
                 F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes")))


def blob_put_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the accepted uploads twice and read the store back by key: one
    object per accepted upload, byte-identical."""
    store = work_dir(spark, "blob-store")
    judged = judge_uploads(load_uploads(spark, tables_dir)).where("accepted")
    objects = judged.select(F.col("object_key").alias("key"), "content")
    for _ in range(2):
        blob_put(objects, store).write.format("noop").mode("overwrite").save()
    keys = judged.select("upload_id", F.col("object_key").alias("key"))
    got = fetch_objects(keys, store)
    return keys.join(got, "upload_id").select("upload_id", F.col("key").alias("object_key"), "content")
