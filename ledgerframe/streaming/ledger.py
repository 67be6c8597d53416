"""What earlier micro-batches delivered, found without reading the store they filled.

A ledger keeps, for every delivered group of rows (a fact file, a block of
pages), the ranges of row numbers it holds, in a folder of the group's own. A
micro-batch looks up the folders of its own groups by name, so its work does
not grow with the store, nor with the ledger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.streaming.common import path_exists


def load_name(spark: SparkSession, checkpoint: str, epoch_id: int) -> str:
    """A name for one micro-batch of one stream, the same whenever it is replayed.

    A stream's id is in its checkpoint, so a new checkpoint never reuses a name.
    """
    stream = spark.read.text(f"{checkpoint}/metadata").select(F.get_json_object("value", "$.id")).first()[0]
    return f"{stream}-{epoch_id}"


def _ranges(rows: DataFrame, number: str) -> DataFrame:
    """The unbroken ranges of row numbers of each group."""
    numbers = rows.select("file_key", F.col(number).alias("_n")).distinct()
    run = F.col("_n") - F.row_number().over(Window.partitionBy("file_key").orderBy("_n"))
    return numbers.withColumn("_run", run).groupBy("file_key", "_run").agg(F.min("_n").alias("first"), F.max("_n").alias("last")).drop("_run")


def deliver_new(rows: DataFrame, group, number: str, ledger: str, load: str, write: Callable[[DataFrame], None]) -> None:
    """Let ``write`` store the rows that no earlier load delivered, then note them in the ledger.

    Rows are one by ``group`` (a text expression) and ``number``. ``write``
    must replace what the same load wrote before: a replay, after a stop
    between the two steps or after both, then ends with the same rows.
    """
    spark = rows.sparkSession
    # Read for its groups, its rows and its ranges; recomputed from the delivered files if an executor is lost.
    # Dealt out before copies are dropped, or each task would first sort all that it reads of the files.
    keyed = rows.withColumn("file_key", F.sha1(group.cast("binary"))).repartition("file_key", number)
    rows = keyed.dropDuplicates(["file_key", number]).persist()
    try:
        # As many names as the micro-batch has files, which its trigger bounds.
        groups = [r[0] for r in rows.select("file_key").distinct().collect()]
        folders = [f for f in (f"{ledger}/file_key={g}" for g in groups) if path_exists(spark, f)]
        new = rows
        if folders:
            noted = spark.read.option("basePath", ledger).schema("first long, last long, file_key string, load string").parquet(*folders)
            held = noted.filter(F.col("load") != load).select(F.col("file_key").alias("_held"), "first", "last")
            inside = (F.col("file_key") == F.col("_held")) & F.col(number).between(F.col("first"), F.col("last"))
            new = rows.join(held, inside, "left_anti")
        write(new.drop("file_key"))
        noted = _ranges(new, number).withColumn("load", F.lit(load))
        noted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_key", "load").parquet(ledger)
    finally:
        rows.unpersist()


def write_load(rows: DataFrame, store: str, load: str) -> None:
    """Write a load's rows to partitions of its own below their statement type, replacing them on a replay."""
    out = rows.withColumn("load", F.lit(load))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("statement", "load").parquet(store)


def ledger_of(store: str) -> str:
    """The ledger of a store, in a folder of it that readers skip."""
    return f"{store}/_delivered"
