"""Files that tasks read and write themselves, by the URIs that Spark uses."""

from __future__ import annotations

import re

from pyarrow import fs

#: Hadoop's names of stores, and the names that Arrow's file systems have for them.
SCHEMES = {r"file:/(?!/)": "file:///", r"s3[an]:": "s3:", r"wasb(s?):": r"abfs\1:"}


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` (local, HDFS, S3, Google or Azure storage) and the path in it."""
    for hadoop, arrow in SCHEMES.items():
        uri = re.sub(f"^{hadoop}", arrow, uri)
    return fs.FileSystem.from_uri(uri)
