"""Shared pieces of the streaming jobs: file sources, idempotent sinks, upsert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int) -> DataFrame:
    """A stream of the Parquet files landing in ``source``, at most ``max_files_per_trigger`` per batch.

    ``maxFileAge`` is set far out so that a file landing late, whatever its
    modification time, is still taken.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .parquet(source)
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_epoch(batch: DataFrame, target: str, epoch_id: int) -> None:
    """Write a micro-batch's rows to its own ``epoch`` partition, replacing it on replay."""
    out = batch.withColumn("epoch", F.lit(epoch_id).cast("long"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(target)


def read_upserts(spark: SparkSession, target: str, key: list[str], schema: T.StructType) -> DataFrame:
    """Current rows of an upsert table: per key, the row of the highest epoch."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(target)
    w = Window.partitionBy(*key).orderBy(F.col("epoch").desc())
    latest = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return latest.select(*schema.fieldNames())
