"""Stored tables and models as complete versions that are never overwritten.

A version is a folder ``v-<time>-<id>-<tag>`` whose tag tells what it was made from. It counts only
once its ``_COMPLETE`` marker exists (written after the data commit), so a writer that dies midway
leaves nothing a reader would use, and two concurrent writers each finish a whole version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from candlekit.session import touch

MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def folders(spark: SparkSession, root: str) -> list[str]:
    """Paths of the folders right under ``root``, in order of their names; none if it doesn't exist."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory())


def complete_version(spark: SparkSession, root: str, newest: bool = False, tag: str = "") -> str | None:
    """A complete version folder under ``root`` (the first, or with ``newest`` the latest by
    name, which starts with its creation time) whose name ends with ``tag``, if any."""
    versions = [v for v in folders(spark, root) if v.rsplit("/", 1)[1].startswith("v-") and v.endswith(tag)]
    for v in reversed(versions) if newest else versions:
        vpath, fs = _fs(spark, f"{v}/{MARKER}")
        if fs.exists(vpath):
            return v
    return None


def new_version(root: str, tag: str = "") -> str:
    """A fresh version folder name under ``root``; names sort by creation time."""
    name = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/{name}-{tag}" if tag else f"{root.rstrip('/')}/{name}"


def mark_complete(spark: SparkSession, version: str) -> None:
    touch(spark, f"{version}/{MARKER}")
