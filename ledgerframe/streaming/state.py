"""Running aggregates kept up to date as deliveries arrive: coverage, failure reasons, attempt counts.

Each is a streaming aggregation in update mode whose changed rows are upserted
(see ``common.write_epoch``). Copies in the input (a file delivered twice, a
re-logged attempt, a replayed line) are dropped by a streaming deduplication
first, so they change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions import failure_code, failure_reason, has_colon, normalize_code
from ledgerframe.operators.facts import known_file, with_statement
from ledgerframe.schema import ATTEMPTS, ERROR, EXCEEDED, FAILURE_LINES, STATEMENT_ROWS
from ledgerframe.streaming.common import file_stream, read_upserts, run_to_end, write_epoch

COVERAGE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("statements", T.ArrayType(T.StringType())),
    T.StructField("n_types", T.IntegerType()),
    T.StructField("n_files", T.LongType()),
])
LAST_REASON = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("n_lines", T.LongType()),
])
ATTEMPT_WINDOWS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("n_attempts", T.LongType()),
])

OUTCOMES = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("decided_at", T.IntegerType()),
    T.StructField("settled_at", T.TimestampNTZType()),
])


def _upsert(target: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, target, epoch_id)

    return write


def _start(agg: DataFrame, target: str, checkpoint: str) -> None:
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def coverage_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int = 16) -> None:
    """Per-code statement coverage of the fact rows landing in ``source``, upserted into ``target``."""
    rows = file_stream(spark, source, STATEMENT_ROWS, max_files_per_trigger)
    hits = (
        with_statement(rows.filter(known_file()))
        .select(normalize_code("code").alias("code"), "statement", "file_name")
        .filter(F.col("code").isNotNull())
        .dropDuplicates(["code", "statement", "file_name"])
    )
    agg = hits.groupBy("code").agg(
        F.sort_array(F.collect_set("statement")).alias("statements"), F.count(F.lit(1)).alias("n_files")
    ).select("code", "statements", F.size("statements").cast("int").alias("n_types"), "n_files")
    _start(agg, target, checkpoint)


def read_coverage(spark: SparkSession, target: str) -> DataFrame:
    return read_upserts(spark, target, ["code"], COVERAGE)


def failure_log_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int = 16) -> None:
    """Each code's latest failure reason (by line order, not arrival) and its line count, upserted."""
    lines = file_stream(spark, source, FAILURE_LINES, max_files_per_trigger).dropDuplicates(["line_id"])
    parsed = lines.filter(has_colon("line")).select(
        "line_id", failure_code("line").alias("code"), failure_reason("line").alias("reason")
    )
    agg = parsed.groupBy("code").agg(
        F.max(F.struct("line_id", "reason")).alias("_last"), F.count(F.lit(1)).alias("n_lines")
    ).select("code", F.col("_last.reason").alias("reason"), "n_lines")
    _start(agg, target, checkpoint)


def read_last_reasons(spark: SparkSession, target: str) -> DataFrame:
    return read_upserts(spark, target, ["code"], LAST_REASON)


def attempt_monitor_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int = 16) -> None:
    """Attempts per one-hour window of ``started_at`` and outcome, each attempt id counted once.

    No watermark is set, as every attempt counts however late it arrives; the
    deduplication state is keyed by attempt id.
    """
    attempts = file_stream(spark, source, ATTEMPTS, max_files_per_trigger).dropDuplicates(["attempt_id"])
    agg = (
        attempts.withColumn("outcome", F.coalesce(F.col("outcome"), F.lit("unknown")))
        .groupBy(F.window("started_at", "1 hour").alias("w"), "outcome")
        .agg(F.count(F.lit(1)).alias("n_attempts"))
        .select(F.col("w.start").alias("window_start"), "outcome", "n_attempts")
    )
    _start(agg, target, checkpoint)


def read_attempt_windows(spark: SparkSession, target: str) -> DataFrame:
    return read_upserts(spark, target, ["window_start", "outcome"], ATTEMPT_WINDOWS)


def attempt_outcome_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, n: int = 5, max_files_per_trigger: int = 16
) -> None:
    """The outcome of each code of a collection batch, upserted as soon as its attempts decide it.

    The first ``n`` attempts with an outcome count: the first that is no error
    decides, else the last of ``n`` errors. The state of a code is the set of its
    attempts in the batch, so copies and replays change nothing, and an attempt
    that arrives late corrects an outcome already given.
    """
    attempts = file_stream(spark, source, ATTEMPTS, max_files_per_trigger).filter("outcome is not null")
    tried = attempts.groupBy("batch_id", "code").agg(
        F.collect_set(F.struct("attempt_no", "attempt_id", "outcome", "started_at")).alias("tried")
    )
    counted = tried.withColumn("tried", F.slice(F.array_sort("tried"), 1, n))
    success = F.get(F.filter("tried", lambda a: a["outcome"] != ERROR), F.lit(0))
    decided = counted.withColumn("by", F.coalesce(success, F.get("tried", F.lit(n - 1)))).filter("by is not null")
    outcome = F.when(F.col("by.outcome") == ERROR, F.lit(EXCEEDED)).otherwise(F.col("by.outcome"))
    agg = decided.select(
        "batch_id", "code", outcome.alias("outcome"), F.col("by.attempt_no").alias("decided_at"), F.col("by.started_at").alias("settled_at")
    )
    _start(agg, target, checkpoint)


def read_attempt_outcomes(spark: SparkSession, target: str) -> DataFrame:
    return read_upserts(spark, target, ["batch_id", "code"], OUTCOMES)
