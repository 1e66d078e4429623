"""Listing, reading, writing and moving many small files through Arrow's file systems.

A study has a file per export and an entry per person.  These functions cost little
per file, on the driver and inside tasks alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs as pafs
from pyspark.sql import SparkSession

from .._shipping import ship_by_value

ship_by_value(__name__)

#: Checksums that Hadoop's local file system keeps beside its files.
CHECKSUM = re.compile(r"\..*\.crc", re.DOTALL)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, as Spark would resolve it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def open_fs(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a qualified path, and the path within it."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].strip("/")
    uri = re.sub("^s3[an]://", "s3://", uri)
    return pafs.FileSystem.from_uri(quote(uri, safe=":/@"))


def children(fs: pafs.FileSystem, folder: str) -> Iterator[pafs.FileInfo]:
    """Files and folders directly in ``folder``; none if it is absent."""
    for info in fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True)):
        if not CHECKSUM.fullmatch(info.base_name):
            yield info


def exists(fs: pafs.FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def glob_pattern(glob: str) -> str:
    """The regular expression of a glob made of text, escaped text, '*' and '?'."""
    return re.sub(
        r"\\(.)|(\*)|(\?)|(.)", lambda m: ".*" if m[2] else "." if m[3] else re.escape(m[1] or m[4]), glob, flags=re.DOTALL
    )
