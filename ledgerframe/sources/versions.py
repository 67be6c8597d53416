"""Folders that a job writes anew each time and that readers see only once they are complete.

``<path>/<time>-<id>`` is one version of what ``path`` holds. Its last file is an
empty ``_FINISHED``; readers take the newest version that has it. So a job that
stops midway changes nothing, and nothing is ever deleted or written over.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

MARK = "_FINISHED"


def _on(spark: SparkSession, path: str):
    """A path and its file system, as Spark sees them."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions below ``path``, oldest first."""
    at, fs = _on(spark, path)
    names = sorted(s.getPath().getName() for s in fs.listStatus(at)) if fs.exists(at) else []
    return [f"{path}/{n}" for n in names if fs.exists(_on(spark, f"{path}/{n}/{MARK}")[0])]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version below ``path``; None without one."""
    return next(reversed(complete_versions(spark, path)), None)


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder below ``path`` and mark it complete."""
    target = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write(target)
    mark, fs = _on(spark, f"{target}/{MARK}")
    fs.create(mark).close()
    return target


def written_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """The newest complete version below ``path``, written now if there is none."""
    return latest_version(spark, path) or write_version(spark, path, write)
