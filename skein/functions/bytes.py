"""Byte-level column functions: UTF-8 decoding, content sniffing, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skein.functions.ids import decimal_long

# Leading-byte signatures of the accepted file types (hex), with their MIME
# type and the extension used for stored objects.
SIGNATURES = [
    ("89504E470D0A1A0A", "image/png", "png"),
    ("FFD8FF", "image/jpeg", "jpg"),
    ("255044462D", "application/pdf", "pdf"),
]
UNKNOWN_MIME = "application/octet-stream"
ACCEPTED_MIME = [mime for _, mime, _ in SIGNATURES]
EXTENSIONS = {mime: ext for _, mime, ext in SIGNATURES}


def utf8_text(b: Column) -> Column:
    """Bytes as UTF-8 text; null for invalid UTF-8 or null bytes."""
    return F.try_validate_utf8(b.cast("string"))


def decode_long(b: Column) -> Column:
    """Stored bytes to a 64-bit integer: valid UTF-8 whose trimmed text is an
    optional sign and digits in range ('120.0', 'n/a' and '' give null)."""
    return decimal_long(utf8_text(b))


def sniff_mime(content: Column) -> Column:
    """MIME type from the first bytes only; never from a name or a claim.
    Unknown (and empty) content is 'application/octet-stream'; null stays null."""
    head = F.hex(F.substring(content, 1, 8))
    expr = F.when(content.isNull(), F.lit(None).cast("string"))
    for sig, mime, _ in SIGNATURES:
        expr = expr.when(head.startswith(sig), F.lit(mime))
    return expr.otherwise(F.lit(UNKNOWN_MIME))


def mime_extension(mime: Column) -> Column:
    """Extension for an accepted MIME type, else null."""
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in EXTENSIONS.items() for x in kv]), mime)


def uuid_shaped(seed: Column) -> Column:
    """A repeatable UUID-shaped text (8-4-4-4-12 lower-case hex) from a seed:
    the same seed always gives the same key, different seeds differ."""
    h = F.sha2(seed.cast("string"), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
