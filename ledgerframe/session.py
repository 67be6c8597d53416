"""Session settings and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes (a side is broadcast only once its measured size is under the
# threshold, otherwise the sort-merge plan stays), splits skewed shuffle
# partitions and coalesces small ones; scans of a few large files split into
# a task per core; timestamps have no time zone.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session, leaving any value already set."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep stream progress or stage intermediate tables
    write below it, so that every executor sees the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path below the checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/ledgerframe/{purpose}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a table that the calling job wrote below its own ``scratch_path`` and reads no more."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs that run Python on executors (page parsing) need the package there.
    When the checkpoint folder is on a file system this process can write
    (``file:`` or a plain path), the package is zipped into it and added with
    ``addPyFile``; on other file systems the package is expected to be
    installed on the executors or passed with ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else (None if "://" in root else root)
    if local is not None:
        import zipfile
        from pathlib import Path

        pkg = Path(__file__).resolve().parent
        folder = Path(local) / "ledgerframe-code"
        folder.mkdir(parents=True, exist_ok=True)
        target = folder / f"ledgerframe-{uuid.uuid4().hex}.zip"
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
            for f in sorted(pkg.rglob("*")):
                if f.suffix in (".py", ".sql") and "__pycache__" not in f.parts:
                    z.write(f, f.relative_to(pkg.parent).as_posix())
        sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
