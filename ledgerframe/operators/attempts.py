"""The collection log: outcomes of attempts per security and batch, run summaries, proxies.

An attempt re-logged after a restart appears twice with the same id; such
copies are dropped first. Attempts whose outcome is null (a run stopped
mid-way) are not counted. Per (batch, code) the counted attempts are numbered
by ``attempt_no`` and only the first ``n`` decide: the first non-error outcome
settles the code, ``n`` errors exhaust it, fewer leave it pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.operators.numbering import number_rows
from ledgerframe.schema import ERROR, EXCEEDED, FUND_PAGE, NOT_FOUND, OK, PENDING

LOADED = (OK, FUND_PAGE, NOT_FOUND)


def unique_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt id (rows sharing an id are copies of one attempt)."""
    return attempts.dropDuplicates(["attempt_id"])


def ranked_attempts(attempts: DataFrame) -> DataFrame:
    """Unique attempts with ``counted`` (outcome not null) and ``rn``, the rank among counted ones."""
    a = unique_attempts(attempts).withColumn("counted", F.col("outcome").isNotNull())
    w = Window.partitionBy("batch_id", "code").orderBy(
        F.col("counted").desc(), F.col("attempt_no").asc(), F.col("attempt_id").asc()
    )
    return a.withColumn("rn", F.row_number().over(w))


def attempt_outcomes(attempts: DataFrame, n: int = 5, with_attempt: bool = False) -> DataFrame:
    """Per (batch, code): the outcome, the ``attempt_no`` deciding it, and the counted attempts.

    With ``with_attempt`` the id and start time of the deciding attempt are kept
    as ``decided_id`` and ``decided_started``.
    """
    r = ranked_attempts(attempts)
    considered = F.col("counted") & (F.col("rn") <= n)
    decisive = considered & (F.col("outcome") != ERROR)
    nth_error = considered & (F.col("rn") == n) & (F.col("outcome") == ERROR)
    agg = r.groupBy("batch_id", "code").agg(
        F.min(F.when(decisive, F.struct("rn", "attempt_no", "outcome", "attempt_id", "started_at"))).alias("_d"),
        F.max(F.when(nth_error, F.struct("attempt_no", "attempt_id", "started_at"))).alias("_x"),
        F.count_if(F.col("counted")).alias("n_attempts"),
    )
    outcome = (
        F.when(F.col("_d").isNotNull(), F.col("_d.outcome"))
        .when(F.col("_x").isNotNull(), F.lit(EXCEEDED))
        .otherwise(F.lit(PENDING))
    )
    decided_at = F.coalesce(F.col("_d.attempt_no"), F.col("_x.attempt_no"))
    cols = [
        "batch_id", "code", outcome.alias("outcome"), decided_at.cast("int").alias("decided_at"),
        F.col("n_attempts").cast("long"),
    ]
    if with_attempt:
        cols += [
            F.coalesce(F.col("_d.attempt_id"), F.col("_x.attempt_id")).alias("decided_id"),
            F.coalesce(F.col("_d.started_at"), F.col("_x.started_at")).alias("decided_started"),
        ]
    return agg.select(*cols)


def run_summary(attempts: DataFrame, n: int = 5) -> DataFrame:
    """Per batch: codes settled by each outcome, codes left, attempts made and the time span."""
    o = attempt_outcomes(attempts, n)
    per_batch = o.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_codes"),
        F.count_if(F.col("outcome") == OK).alias("n_ok"),
        F.count_if(F.col("outcome") == FUND_PAGE).alias("n_fund"),
        F.count_if(F.col("outcome") == NOT_FOUND).alias("n_not_found"),
        F.count_if(F.col("outcome") == EXCEEDED).alias("n_exceeded"),
        F.count_if(F.col("outcome") == PENDING).alias("n_pending"),
    )
    spans = unique_attempts(attempts).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.min("started_at").alias("started"),
        F.max("started_at").alias("ended"),
    )
    out = per_batch.join(spans, "batch_id")
    return out.select(
        "batch_id", "n_codes", "n_ok", "n_fund", "n_not_found", "n_exceeded", "n_pending",
        (F.col("n_fund") + F.col("n_not_found") + F.col("n_exceeded")).alias("n_failed"),
        "n_attempts", "started", "ended",
    )


def attempts_per_security(attempts: DataFrame, n: int = 5) -> DataFrame:
    """How many (batch, code) pairs needed how many counted attempts, by final outcome."""
    o = attempt_outcomes(attempts, n)
    return o.groupBy("outcome", F.col("n_attempts").cast("int").alias("attempts")).agg(
        F.count(F.lit(1)).alias("n_codes")
    )


def resume_point(attempts: DataFrame, n: int = 5) -> DataFrame:
    """Per batch: the last settled code (by its deciding attempt's start), and the codes still pending."""
    o = attempt_outcomes(attempts, n, with_attempt=True)
    settled = F.col("outcome") != PENDING
    out = o.groupBy("batch_id").agg(
        F.max(F.when(settled, F.struct("decided_started", "code"))).alias("_last"),
        F.count_if(settled).alias("n_settled"),
        F.count_if(~settled).alias("n_pending"),
        F.sort_array(F.collect_list(F.when(~settled, F.col("code")))).alias("pending_codes"),
    )
    return out.select(
        "batch_id",
        F.col("_last.code").alias("checkpoint_code"),
        F.col("_last.decided_started").alias("settled_at"),
        "n_settled",
        "n_pending",
        "pending_codes",
    )


def given_up(attempts: DataFrame, n: int = 5) -> DataFrame:
    """(batch, code, reason, decided_started) of codes given up as fund, not-found or exhausted."""
    o = attempt_outcomes(attempts, n, with_attempt=True)
    return o.filter(F.col("outcome").isin(FUND_PAGE, NOT_FOUND, EXCEEDED)).select(
        "batch_id", "code", F.col("outcome").alias("reason"), "decided_started"
    )


def failure_log_lines(attempts: DataFrame, n: int = 5) -> DataFrame:
    """``code: reason`` lines of given-up codes, numbered by the start of the deciding attempt."""
    g = given_up(attempts, n)
    lines = g.select("decided_started", "batch_id", "code", F.concat_ws(": ", F.col("code"), F.col("reason")).alias("line"))
    return number_rows(lines, "decided_started", ties=("batch_id", "code"), name="seq").select("seq", "line")


def proxy_attempt_stats(attempts: DataFrame) -> DataFrame:
    """Per proxy: attempts, errors, loaded pages, unknown outcomes, error rate and the time span."""
    a = unique_attempts(attempts)
    out = a.groupBy("proxy").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("outcome") == ERROR).alias("n_error"),
        F.count_if(F.col("outcome").isin(*LOADED)).alias("n_loaded"),
        F.count_if(F.col("outcome").isNull()).alias("n_unknown"),
        F.min("started_at").alias("first_used"),
        F.max("started_at").alias("last_used"),
    )
    tried = F.col("n_error") + F.col("n_loaded")
    rate = F.when(tried > 0, F.col("n_error") / tried)
    return out.select(
        "proxy", "n_attempts", "n_error", "n_loaded", "n_unknown", rate.alias("error_rate"), "first_used", "last_used"
    )


def proxy_health(probes: DataFrame) -> DataFrame:
    """Per check run and proxy: good if any probe succeeded (second pass included)."""
    order = F.struct("pass_no", "probed_at", "probe_id")
    out = probes.groupBy("run_id", "proxy").agg(
        F.max(F.col("ok")).alias("good"),
        F.count(F.lit(1)).alias("n_probes"),
        F.min(F.when(F.col("ok"), F.struct(order.alias("o"), F.col("latency_s").alias("v")))).alias("_first_ok"),
        F.max(F.struct(order.alias("o"), F.col("status").alias("v"))).alias("_last"),
    )
    return out.select(
        "run_id", "proxy", F.coalesce(F.col("good"), F.lit(False)).alias("good"), "n_probes",
        F.col("_first_ok.v").alias("latency_s"), F.col("_last.v").cast("int").alias("last_status"),
    )
