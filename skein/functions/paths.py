"""File-system access from inside tasks, for paths given as URIs.

Spark's own file sources read Parquet, CSV, JSON and whole binary files, but
hide names that begin with '_' or '.'. The helpers here open any file-system
URI that PyArrow supports (local and mounted paths, HDFS, S3, GCS) so tasks
can list, read and write individual files themselves.

File systems take names of 255 bytes at most. ``stored_path`` cuts longer ones
into nested folders, ``whole_path`` joins them again.
"""

from __future__ import annotations

import re

from pyarrow import fs as pafs

NAME_BYTES = 255
#: Between two pieces of a cut name, which are a folder and what is in it.
CUT = "\x1f/\x1f"


def filesystem(uri: str):
    """(filesystem, path) for a URI; ``file:`` URIs and bare paths are local,
    and Hadoop's ``s3a://`` is read as ``s3://``."""
    if uri.startswith("file:") or "://" not in uri:
        return pafs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    return pafs.FileSystem.from_uri(uri)



def _cut(name: str) -> str:
    pieces, rest = [], name.encode("utf-8")
    while len(rest) > NAME_BYTES - bool(pieces):
        pieces.append(rest[:NAME_BYTES - 2].decode("utf-8", errors="ignore"))  # up to a whole character
        rest = rest[len(pieces[-1].encode("utf-8")):]
    return CUT.join([*pieces, rest.decode("utf-8")])


def stored_path(path: str) -> str:
    """``path`` with every name of more than ``NAME_BYTES`` bytes cut into folders."""
    return "/".join(map(_cut, path.split("/")))


def whole_path(path: str) -> str:
    """The path that ``stored_path`` cut. Short names next to a ``CUT`` stay apart."""
    return re.sub(f"(?<=[^/]{{{NAME_BYTES // 4 - 1}}}){CUT}", "", path)
