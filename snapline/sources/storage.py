"""Filesystem access for executors: one resolver from a root URI to a pyarrow filesystem.

Local paths, ``file://``, ``hdfs://`` and ``s3://`` URIs resolve through ``pyarrow.fs``; only local
paths can be exercised in this repository's tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyarrow import fs as pafs
from pyspark.sql import SparkSession


def resolve(root: str) -> tuple[pafs.FileSystem, str]:
    """(filesystem, path) for a root URI or local path, without a trailing slash.

    Hadoop's forms are understood too: ``s3a://`` and ``s3n://`` name the same store as ``s3://``,
    and ``file:/path`` is a local path.
    """
    scheme, colon, rest = root.partition(":")
    if colon and scheme == "file":
        filesystem, path = pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    elif colon and rest.startswith("//"):
        filesystem, path = pafs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else root)
    else:
        filesystem, path = pafs.LocalFileSystem(), root
    return filesystem, path.rstrip("/")


def spark_path(root: str, *parts: str) -> str:
    """A path under ``root`` in the form Spark's readers accept; S3 is reached as ``s3a://``."""
    base = root.rstrip("/")
    scheme, colon, rest = base.partition("://")
    if colon and scheme in ("s3", "s3n"):
        base = f"s3a://{rest}"
    return "/".join([base, *parts]) if parts else base


def utc_wall(mtime: dt.datetime | None) -> dt.datetime | None:
    """Modification time as a naive UTC wall time (the listing's timestamp type has no zone)."""
    if mtime is None:
        return None
    if mtime.tzinfo is not None:
        mtime = mtime.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return mtime


#: Option, and capability of a path, to create a file only if there is none when it is closed.
CREATE_IF_ABSENT = "fs.option.create.conditional.overwrite"

#: File systems whose rename fails if the target exists.
RENAME_NEVER_REPLACES = frozenset(["hdfs", "viewfs", "webhdfs", "swebhdfs", "abfs", "abfss"])


def create_once(spark: SparkSession, path: str, content: str) -> bool:
    """Create a small file unless it exists, and say whether this call did it.

    Readers see all of the content or no file, and of several callers exactly one wins.
    """
    filesystem, target = resolve(path)
    if isinstance(filesystem, pafs.LocalFileSystem):
        draft = f"{target}.{uuid.uuid4().hex}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(draft, "w", encoding="utf-8") as file:
            file.write(content)
        try:
            os.link(draft, target)
            return True
        except FileExistsError:
            return False
        finally:
            os.remove(draft)
    hadoop = spark._jvm.org.apache.hadoop.fs
    place, draft = hadoop.Path(spark_path(path)), hadoop.Path(f"{spark_path(path)}.{uuid.uuid4().hex}")
    return create_on_store(place.getFileSystem(spark._jsc.hadoopConfiguration()), place, draft, content.encode())


def create_on_store(store, place, draft, content: bytes) -> bool:
    """:func:`create_once` on a Hadoop ``FileSystem``; contents of different callers must differ.

    Object stores show a file once it is closed, and can refuse that if there is one by then. Their rename
    would replace it, so it is only used where it can't: there the content is written aside and moved.
    """
    if store.hasPathCapability(place, CREATE_IF_ABSENT):
        try:
            stream = store.createFile(place).create().recursive().must(CREATE_IF_ABSENT, "true").build()
            stream.write(bytearray(content))
            stream.close()
            return True
        except Exception:
            if not store.exists(place):
                raise
            # A repeated request is refused because of the first one's file, if only its answer was lost.
            return _content(store, place, len(content) + 1) == content
    if store.getScheme() not in RENAME_NEVER_REPLACES:
        raise NotImplementedError(f"{store.getScheme()} can't create a file only if there is none; S3 needs the client of Hadoop 3.4.2 or later")
    stream = store.create(draft, False)
    stream.write(bytearray(content))
    stream.close()
    if not store.exists(place) and store.rename(draft, place):
        return True
    store.delete(draft, False)
    if not store.exists(place):
        raise OSError(f"could not move a file to {place}")
    return False


def _content(store, place, most: int) -> bytes:
    """The first bytes of a file."""
    stream, found = store.open(place), bytearray()
    try:
        while len(found) < most and (byte := stream.read()) >= 0:
            found.append(byte)
    finally:
        stream.close()
    return bytes(found)
