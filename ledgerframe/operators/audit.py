"""Completeness audit: statement coverage per security, the failure log and the retry decision."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import failure_code, failure_reason, has_colon, normalize_code
from ledgerframe.operators.facts import typed_rows, with_dates
from ledgerframe.operators.pages import pages_to_facts, usable_pages
from ledgerframe.operators.report import first_listed_names, fiscal_calendar, report_rows
from ledgerframe.schema import EXCEEDED, STATEMENTS

def _all_types():
    return F.array(*[F.lit(s) for s in sorted(STATEMENTS)])


def statement_coverage(rows: DataFrame) -> DataFrame:
    """Per code: its sorted distinct statement types, their number and the files of known type holding it."""
    hits = typed_rows(rows, drop_null_codes=True).select("code", "statement", "file_name").distinct()
    out = hits.groupBy("code").agg(
        F.sort_array(F.collect_set("statement")).alias("statements"),
        F.count(F.lit(1)).alias("n_files"),
    )
    return out.select("code", "statements", F.size("statements").cast("int").alias("n_types"), "n_files")


def incomplete_securities(rows: DataFrame, listings: DataFrame | None = None, with_list: bool = False) -> DataFrame:
    """Codes lacking at least one statement type; with ``with_list``, also listed codes with no facts."""
    cov = statement_coverage(rows)
    out = cov.filter(F.col("n_types") < len(STATEMENTS)).select(
        "code", F.array_except(_all_types(), F.col("statements")).alias("missing"), "n_types"
    )
    if with_list:
        if listings is None:
            raise ValueError("with_list needs the security list")
        listed = listings.select(normalize_code("code").alias("code")).filter(F.col("code").isNotNull()).distinct()
        absent = listed.join(cov.select("code"), "code", "left_anti").select(
            "code", _all_types().alias("missing"), F.lit(0).alias("n_types")
        )
        out = out.unionByName(absent)
    return out


def scan_failure_log(lines: DataFrame) -> DataFrame:
    """``code: reason`` lines as (seq, code, reason); lines without an ASCII colon are skipped."""
    kept = lines.filter(has_colon("line"))
    return kept.select(
        F.col("line_id").alias("seq"), failure_code("line").alias("code"), failure_reason("line").alias("reason")
    )


def last_failure_reason(lines: DataFrame, normalize: bool = False) -> DataFrame:
    """Per code: the reason of its line with the greatest ``line_id`` and its number of lines."""
    log = scan_failure_log(lines)
    if normalize:
        log = log.withColumn("code", normalize_code("code"))
    out = log.groupBy("code").agg(
        F.max(F.struct("seq", "reason")).alias("_last"), F.count(F.lit(1)).alias("n_lines")
    )
    return out.select("code", F.col("_last.reason").alias("reason"), "n_lines")


def failure_reason_counts(lines: DataFrame) -> DataFrame:
    """Per reason: its lines, the codes logging it, and the codes whose last reason it is."""
    log = scan_failure_log(lines)
    per_reason = log.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("code").alias("n_codes")
    )
    last = last_failure_reason(lines).groupBy("reason").agg(F.count(F.lit(1)).alias("n_last"))
    out = per_reason.join(last, per_reason["reason"].eqNullSafe(last["reason"]), "left").select(
        per_reason["reason"], "n_lines", "n_codes", F.coalesce(F.col("n_last"), F.lit(0)).cast("long").alias("n_last")
    )
    return out


def _retry_flag(reason):
    return reason.isNull() | (reason == EXCEEDED)


def completeness_audit(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Incomplete codes with types found, file hits, missing types, last logged failure and a retry flag."""
    cov = statement_coverage(rows).filter(F.col("n_types") < len(STATEMENTS))
    last = last_failure_reason(lines, normalize=True).select("code", F.col("reason").alias("last_reason"))
    out = cov.join(last, "code", "left")
    return out.select(
        "code",
        "statements",
        F.array_except(_all_types(), F.col("statements")).alias("missing"),
        "n_files",
        "last_reason",
        _retry_flag(F.col("last_reason")).alias("retry"),
    )


def retry_candidates(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Incomplete codes never logged as failed or last logged as exhausting their retries."""
    audit = completeness_audit(rows, lines)
    return audit.filter("retry").select("code", F.size("statements").cast("int").alias("n_types"))


# How far a security's data came, from the collection log to the report.
STAGES = ("list", "attempt", "page", "table", "store", "report")


def trace_securities(listings: DataFrame, attempts: DataFrame, captures: DataFrame, rows: DataFrame) -> DataFrame:
    """The last stage that each listed security and statement type reached, with its last attempt's outcome.

    Attempts and pages are per security, so all its types reach them together.
    """
    typed = with_dates(typed_rows(rows, drop_null_codes=True))
    shown = report_rows(typed, fiscal_calendar(rows)).filter("is_annual = 1 or is_latest = 1")
    by_type = [
        held.select("code", "statement").distinct().withColumn("_stage", F.lit(STAGES.index(stage)))
        for stage, held in (("report", shown), ("store", typed), ("table", pages_to_facts(captures)))
    ]
    by_type = reduce(DataFrame.unionAll, by_type).groupBy("code", "statement").agg(F.max("_stage").alias("_of_type"))
    last = attempts.withColumn("code", normalize_code("code")).groupBy("code").agg(
        F.max(F.struct("started_at", "attempt_id", "outcome")).alias("_last")
    )
    paged = usable_pages(captures).select(normalize_code("code").alias("code")).distinct().withColumn("_paged", F.lit(STAGES.index("page")))
    each = first_listed_names(listings).withColumn("statement", F.explode(F.array(*map(F.lit, STATEMENTS))))
    traced = each.join(by_type, ["code", "statement"], "left").join(paged, "code", "left").join(last, "code", "left")
    tried = F.when(F.col("_last").isNotNull(), F.lit(STAGES.index("attempt")))
    reached = F.get(F.array(*map(F.lit, STAGES)), F.greatest("_of_type", "_paged", tried, F.lit(0)))
    return traced.select("code", "name", "statement", reached.alias("reached"), F.col("_last.outcome").alias("last_outcome"))
