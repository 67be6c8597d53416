"""Published reports: writing them, reading them back, and the whole run from stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions import normalize_code
from ledgerframe.operators import listing, pages, report
from ledgerframe.schema import CALENDAR_HEADERS, LIST_HEADERS, REPORT_HEADERS, STATEMENTS
from ledgerframe.sources.files import append_lines, read_csv, write_csv
from ledgerframe.sources.versions import latest_version, write_version, written_once
from ledgerframe.streaming.common import path_exists

_TYPES = {
    "period_end": "date", "latest_period_end": "date", "fy_end_month": "int", "is_annual": "int", "is_latest": "int",
    "value": "double", "order_index": "int",
}
PUBLISHED_COLUMNS = ["report", "line_no", *[c for c, _ in REPORT_HEADERS]]


def publish(rows: DataFrame, listings: DataFrame, out: str) -> str:
    """Write the statement reports and the fiscal calendar as CSV; returns the folder of this edition.

    ``report/statement=<type>`` holds each type's report, sorted as a whole from
    file to file, and ``calendar`` the calendar, all with header rows. Readers
    see the newest complete edition below ``out``.
    """
    return write_version(rows.sparkSession, out, lambda to: _write_reports(rows, listings, to))


def _write_reports(rows: DataFrame, listings: DataFrame, to: str) -> None:
    published = report.statement_report(rows, listings)
    write_csv(published, f"{to}/report", REPORT_HEADERS, by=("statement",))
    for statement in STATEMENTS:
        if not path_exists(rows.sparkSession, f"{to}/report/statement={statement}"):
            write_csv(published.limit(0), f"{to}/report/statement={statement}", REPORT_HEADERS)
    write_csv(report.fiscal_calendar(rows), f"{to}/calendar", CALENDAR_HEADERS)


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """Every record of the newest edition below ``out`` with its position in its report.

    ``report`` is the statement type, or ``calendar``, whose records fill
    ``code``, ``period_end`` (the latest period) and ``fy_end_month`` only.
    """
    edition = latest_version(spark, out)
    if edition is None:
        raise FileNotFoundError(f"no reports are published at {out}")
    reports = read_csv(spark, f"{edition}/report", REPORT_HEADERS, _TYPES, by=("statement",)).withColumnRenamed("statement", "report")
    calendar = read_csv(spark, f"{edition}/calendar", CALENDAR_HEADERS, _TYPES).withColumnRenamed("latest_period_end", "period_end")
    return reports.unionByName(calendar.withColumn("report", F.lit("calendar")), allowMissingColumns=True).select(*PUBLISHED_COLUMNS)


def page_statement_rows(captures: DataFrame) -> DataFrame:
    """Facts of stored pages as fact rows: those of one type and collection batch are one file.

    The place in the file is a struct that sorts by when the page was fetched,
    then by page and table cell.
    """
    facts = pages.placed_facts(captures).join(captures.select("capture_id", "batch_id", "fetched_at"), "capture_id")
    return facts.select(
        "statement", F.concat_ws("_", "statement", "batch_id").alias("file_name"),
        F.struct("fetched_at", "capture_id", "row_no", "col_no").alias("line_no"), F.col("fetched_at").alias("landed_at"),
        "period_raw", "fy_end_raw", "value_raw", "metric_group", "metric_name", "code", "currency",
    )


def newest_names(listing_pages: DataFrame) -> DataFrame:
    """Every code that the exchange ever listed, with the name of its newest listing row."""
    rows = listing.security_list_from_pages(listing_pages).withColumn("code", normalize_code("code")).filter("code is not null")
    newest = rows.groupBy("code").agg(F.max(F.struct("fetched_at", "list_pos", "name")).alias("_row"))
    return newest.select("code", "_row.name")


def reports_from_pages(captures: DataFrame, listing_pages: DataFrame, work: str) -> DataFrame:
    """From stored pages to published reports, in stages below ``work`` that a restart does not repeat.

    The stages write the facts by statement type, the security list, the failure
    lines of fund and not-found pages, and the reports with their calendar.
    Returns the reports as a reader finds them.
    """
    spark = captures.sparkSession

    def write_facts(to: str) -> None:
        page_statement_rows(captures).write.partitionBy("statement").parquet(to)

    def write_failures(to: str) -> None:
        append_lines(pages.failure_lines(captures), to)

    facts = written_once(spark, f"{work}/facts", write_facts)
    names = written_once(spark, f"{work}/list", lambda to: write_csv(newest_names(listing_pages), f"{to}/csv", LIST_HEADERS))
    written_once(spark, f"{work}/failures", write_failures)
    rows = spark.read.schema(page_statement_rows(captures).schema).parquet(facts).drop("statement")
    listed = read_csv(spark, f"{names}/csv", LIST_HEADERS, {})
    written_once(spark, f"{work}/published", lambda to: _write_reports(rows, listed, to))
    published = read_published(spark, f"{work}/published").filter("report != 'calendar'")
    return published.select(F.col("report").alias("statement"), *report.REPORT_COLUMNS[1:])
