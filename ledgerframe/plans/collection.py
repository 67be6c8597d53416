"""Settling a collection batch: outcomes, facts of loaded pages and the failure log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators import attempts as att
from ledgerframe.operators import pages
from ledgerframe.schema import OK
from ledgerframe.sources.files import append_lines, append_store, read_lines
from ledgerframe.streaming.common import path_exists


def latest_batch(attempts: DataFrame) -> DataFrame:
    """A one-row frame naming the batch whose attempts started last."""
    return attempts.agg(F.max(F.struct("started_at", "batch_id")).alias("_b")).select(F.col("_b.batch_id").alias("batch_id"))


def deciding_pages(outcomes: DataFrame, captures: DataFrame) -> DataFrame:
    """The captures of the attempts that settled a code as loaded; ``outcomes`` names those attempts."""
    deciding = outcomes.filter(F.col("outcome") == OK).select(F.col("decided_id").alias("attempt_id"))
    return captures.join(deciding, "attempt_id", "left_semi")


def settle_batch(attempts: DataFrame, captures: DataFrame, batch: str | None = None, n: int = 5) -> DataFrame:
    """Per code of one batch: its outcome, counted attempts and the facts its deciding page yields.

    Without ``batch`` the batch whose attempts started last is settled. Only deciding pages are parsed.
    """
    if batch is None:
        chosen = attempts.join(F.broadcast(latest_batch(attempts)), "batch_id")
    else:
        chosen = attempts.filter(F.col("batch_id") == batch)
    o = att.attempt_outcomes(chosen, n, with_attempt=True)
    loaded = deciding_pages(o, captures)
    yields = pages.page_yield(loaded).join(loaded.select("capture_id", "attempt_id"), "capture_id").groupBy(
        "attempt_id"
    ).agg(F.sum("n_facts").alias("_facts"))
    ok = o.join(yields, (F.col("outcome") == OK) & (F.col("decided_id") == F.col("attempt_id")), "left")
    return ok.select(
        "code", "outcome", F.col("n_attempts").alias("attempts"),
        F.coalesce(F.col("_facts"), F.lit(0)).cast("long").alias("n_facts"),
    )


def run_collection_batch(
    attempts: DataFrame,
    captures: DataFrame,
    store_path: str,
    failure_log_path: str,
    batch: str | None = None,
    n: int = 5,
) -> DataFrame:
    """Write what one batch has settled since it was last written, and report where it stands.

    Facts of the deciding ``ok`` pages are appended to the store by statement
    type and batch; ``code: reason`` lines of fund, not-found and exhausted codes
    are appended to the failure log. Pages and lines that an earlier run of the
    batch wrote are left out, so a stopped or repeated run adds nothing twice.

    Returns one row: codes loaded, failed and left, the last settled code
    (``checkpoint_code``), after which a resumed run starts, and the pending codes.
    """
    spark = attempts.sparkSession
    if batch is None:
        batch = latest_batch(attempts).first()["batch_id"]
    chosen = attempts.filter(F.col("batch_id") == batch)
    loaded = deciding_pages(att.attempt_outcomes(chosen, n, with_attempt=True), captures)
    if path_exists(spark, store_path):
        store = spark.read.schema("capture_id long, statement string, batch_id string").parquet(store_path)
        loaded = loaded.join(store.filter(F.col("batch_id") == batch).select("capture_id"), "capture_id", "left_anti")
    facts = pages.pages_to_facts(loaded).withColumn("batch_id", F.lit(batch))
    append_store(facts, store_path, by=("statement", "batch_id"))

    lines = att.failure_log_lines(chosen, n)
    if path_exists(spark, failure_log_path):
        lines = lines.join(read_lines(spark, failure_log_path, batch).select("line"), "line", "left_anti")
    append_lines(lines.orderBy("seq"), failure_log_path, batch=batch)

    counts = att.run_summary(chosen, n).select("batch_id", "n_ok", "n_failed", "n_pending")
    return counts.join(att.resume_point(chosen, n).select("batch_id", "checkpoint_code", "pending_codes"), "batch_id")
