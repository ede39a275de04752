"""Sets of tables that readers see whole or not at all.

Each publication is written to a folder of its own, ``<dest>/versions/<name>``.
An empty file of the same name in ``<dest>/published``, created last, makes it
the current one. A stop at any point before that leaves the earlier set current,
and a report that is reading an earlier set can finish on it. Old versions stay
until the owner of ``dest`` removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _marks(spark: SparkSession, dest: str):
    """The folder of marks, and its file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{dest.rstrip('/')}/published")
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, dest: str) -> str | None:
    """The folder of the newest complete set in ``dest``; None before the first."""
    folder, files = _marks(spark, dest)
    if not files.exists(folder):
        return None
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return f"{dest.rstrip('/')}/versions/{max(names)}" if names else None


def publish(spark: SparkSession, dest: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, make it the current version and return it."""
    last = current_version(spark, dest)
    number = int(last.rsplit("/", 1)[1].split("-")[0]) + 1 if last else 1
    name = f"{number:010d}-{uuid.uuid4().hex[:8]}"
    version = f"{dest.rstrip('/')}/versions/{name}"
    write(version)
    folder, files = _marks(spark, dest)
    files.create(spark._jvm.org.apache.hadoop.fs.Path(folder, name), False).close()
    return version
