"""Every query as a function of (session, folder of stored tables) returning a DataFrame.

The folder holds one Parquet dataset per stored table (``statement_rows``,
``captures``, ``attempts``, ``failure_lines``, ``listings``, ``listing_pages``,
``proxy_probes``). Nothing is collected; the caller decides what to do with
the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import attempts as att
from ledgerframe.operators import audit, changes, facts, history, interims, listing, pages, ratios, repair, report
from ledgerframe.plans import loading, publishing
from ledgerframe.session import scratch_path, tune
from ledgerframe.sources import csv_text
from ledgerframe.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    tune(spark)
    return read_table(spark, folder, name)


# Fact store ---------------------------------------------------------------------------

def statement_report(spark, folder):
    return report.statement_report(_t(spark, folder, "statement_rows"), _t(spark, folder, "listings"))


def preview_report(spark, folder):
    r = report.statement_report(_t(spark, folder, "statement_rows"), _t(spark, folder, "listings"), sort=False)
    return report.preview_report(r)


def clean_facts(spark, folder):
    return facts.clean_facts(_t(spark, folder, "statement_rows"))


def fiscal_calendar(spark, folder):
    return report.fiscal_calendar(_t(spark, folder, "statement_rows"))


def dedup_facts(spark, folder):
    return facts.dedup_facts(_t(spark, folder, "statement_rows"))


def compact_facts(spark, folder):
    return facts.compact_facts(_t(spark, folder, "statement_rows"))


def metric_order(spark, folder):
    return facts.metric_order(_t(spark, folder, "statement_rows"))


def order_index_conflicts(spark, folder):
    return facts.order_index_conflicts(_t(spark, folder, "statement_rows"))


def parse_values(spark, folder):
    return facts.parse_values(_t(spark, folder, "statement_rows"))


def parse_periods(spark, folder):
    return facts.parse_periods(_t(spark, folder, "statement_rows"))


def unparsed_values(spark, folder):
    return facts.unparsed_values(_t(spark, folder, "statement_rows"))


def unit_usage(spark, folder):
    return facts.unit_usage(_t(spark, folder, "statement_rows"))


def code_format_audit(spark, folder):
    return facts.code_format_audit(_t(spark, folder, "statement_rows"))


def duplicate_rows_per_file(spark, folder):
    return facts.duplicate_rows_per_file(_t(spark, folder, "statement_rows"))


def store_row_counts(spark, folder):
    return facts.store_row_counts(_t(spark, folder, "statement_rows"))


def late_files(spark, folder):
    # Two columns aggregated per file: no per-row parsing, so no balancing shuffle.
    return facts.late_files(read_table(tune(spark), folder, "statement_rows"))


def metric_catalog(spark, folder):
    return facts.metric_catalog(_t(spark, folder, "statement_rows"))


def distinct_codes(spark, folder):
    return facts.distinct_codes(_t(spark, folder, "statement_rows"), _t(spark, folder, "listings"))


def currency_mix(spark, folder):
    return facts.currency_mix(_t(spark, folder, "statement_rows"))


def currency_switches(spark, folder):
    return facts.currency_switches(_t(spark, folder, "statement_rows"))


def scan_statement_files(spark, folder):
    from ledgerframe.sources.files import statement_files_from_rows

    return statement_files_from_rows(_t(spark, folder, "statement_rows"))


def latest_period_by_type(spark, folder):
    return report.latest_period_by_type(_t(spark, folder, "statement_rows"))


def period_coverage(spark, folder):
    return report.period_coverage(_t(spark, folder, "statement_rows"))


def newer_than_latest(spark, folder):
    return report.newer_than_latest(_t(spark, folder, "statement_rows"))


def fiscal_year_end_changes(spark, folder):
    return report.fiscal_year_end_changes(_t(spark, folder, "statement_rows"))


def missing_annual_years(spark, folder):
    return report.missing_annual_years(_t(spark, folder, "statement_rows"))


def stale_securities(spark, folder):
    return report.stale_securities(_t(spark, folder, "statement_rows"), _t(spark, folder, "listings"))


def unlisted_codes(spark, folder):
    return report.unlisted_codes(_t(spark, folder, "statement_rows"), _t(spark, folder, "listings"))


def latest_facts(spark, folder):
    return history.latest_facts(_t(spark, folder, "statement_rows"))


def annual_history(spark, folder):
    return history.annual_history(_t(spark, folder, "statement_rows"))


def year_over_year_change(spark, folder):
    return history.year_over_year_change(history.annual_history(_t(spark, folder, "statement_rows")))


def restated_facts(spark, folder):
    return history.restated_facts(_t(spark, folder, "statement_rows"))


def statement_pivot(spark, folder):
    return history.statement_pivot(_t(spark, folder, "statement_rows"))


def top_k_by_metric(spark, folder):
    return history.top_k_by_metric(history.annual_history(_t(spark, folder, "statement_rows")))


def approx_value_quantiles(spark, folder):
    return history.approx_value_quantiles(history.annual_history(_t(spark, folder, "statement_rows")))


def approx_distinct_codes_per_metric(spark, folder):
    return history.approx_distinct_codes_per_metric(_t(spark, folder, "statement_rows"))


def approx_top_codes(spark, folder):
    return history.approx_top_codes(_t(spark, folder, "statement_rows"))


def report_changes(spark, folder, since="2026-03-01"):
    return changes.report_changes(_t(spark, folder, "statement_rows"), _t(spark, folder, "listings"), since)


def fact_versions(spark, folder):
    return changes.fact_versions(_t(spark, folder, "statement_rows"))


def trailing_twelve_months(spark, folder):
    return interims.trailing_twelve_months(_t(spark, folder, "statement_rows"))


def interim_figures(spark, folder):
    return interims.interim_figures(_t(spark, folder, "statement_rows"))


def scan_statement_csv(spark, folder):
    return csv_text.scan_statement_csv(_t(spark, folder, "statement_csv"))


def scan_securities(spark, folder):
    return csv_text.scan_securities(_t(spark, folder, "security_list_csv"))


def publish_reports(spark, folder):
    """The reports and the calendar as a reader finds them once they are published."""
    out = scratch_path(spark, "published")
    publishing.publish(_t(spark, folder, "statement_rows"), _t(spark, folder, "listings"), out)
    return publishing.read_published(spark, out)


def recomputed_indicators(spark, folder):
    return ratios.recomputed_indicators(_t(spark, folder, "statement_rows"))


def repair_codes(spark, folder):
    return repair.repair_codes(_t(spark, folder, "statement_rows"))


def load_new_files(spark, folder):
    """What each newer fact file brings when all are loaded into an empty store beside the stored rows."""
    store = scratch_path(spark, "loaded-files")
    return loading.load_new_files(_t(spark, folder, "statement_csv"), _t(spark, folder, "statement_rows"), store)


# Audit and failure log ----------------------------------------------------------------

def statement_coverage(spark, folder):
    return audit.statement_coverage(_t(spark, folder, "statement_rows"))


def incomplete_securities(spark, folder):
    return audit.incomplete_securities(_t(spark, folder, "statement_rows"), _t(spark, folder, "listings"))


def completeness_audit(spark, folder):
    return audit.completeness_audit(_t(spark, folder, "statement_rows"), _t(spark, folder, "failure_lines"))


def retry_candidates(spark, folder):
    return audit.retry_candidates(_t(spark, folder, "statement_rows"), _t(spark, folder, "failure_lines"))


def trace_securities(spark, folder):
    tables = [_t(spark, folder, name) for name in ("listings", "attempts", "captures", "statement_rows")]
    return audit.trace_securities(*tables)


def scan_failure_log(spark, folder):
    return audit.scan_failure_log(_t(spark, folder, "failure_lines"))


def last_failure_reason(spark, folder):
    return audit.last_failure_reason(_t(spark, folder, "failure_lines"))


def failure_reason_counts(spark, folder):
    return audit.failure_reason_counts(_t(spark, folder, "failure_lines"))


# Collection log -----------------------------------------------------------------------

def attempt_outcomes(spark, folder):
    return att.attempt_outcomes(_t(spark, folder, "attempts"))


def run_summary(spark, folder):
    return att.run_summary(_t(spark, folder, "attempts"))


def attempts_per_security(spark, folder):
    return att.attempts_per_security(_t(spark, folder, "attempts"))


def resume_point(spark, folder):
    return att.resume_point(_t(spark, folder, "attempts"))


def write_failure_log(spark, folder):
    return att.failure_log_lines(_t(spark, folder, "attempts"))


def proxy_attempt_stats(spark, folder):
    return att.proxy_attempt_stats(_t(spark, folder, "attempts"))


def proxy_health(spark, folder):
    return att.proxy_health(_t(spark, folder, "proxy_probes"))


def collection_run(spark, folder):
    from ledgerframe.plans.collection import settle_batch

    attempts = _t(spark, folder, "attempts")
    return settle_batch(attempts, _t(spark, folder, "captures"))


# Security list ------------------------------------------------------------------------

def _first_listed_code(listings: DataFrame) -> str:
    """Code of the first list row with a code: the default checkpoint of a fresh run."""
    row = listings.filter(F.col("code").isNotNull()).orderBy("list_pos").select("code").first()
    if row is None:
        raise ValueError("the security list holds no code")
    return row["code"]


def normalize_listing(spark, folder):
    return listing.normalize_listing(_t(spark, folder, "listings"))


def listing_duplicates(spark, folder):
    return listing.listing_duplicates(_t(spark, folder, "listings"))


def next_batch(spark, folder):
    lst = _t(spark, folder, "listings")
    return listing.next_batch(lst, _first_listed_code(lst))


def batch_schedule(spark, folder):
    lst = _t(spark, folder, "listings")
    return listing.batch_schedule(lst, _first_listed_code(lst))


def security_list_from_pages(spark, folder):
    out = listing.security_list_from_pages(_t(spark, folder, "listing_pages"))
    return out.drop("fetched_at")


def listing_changes(spark, folder):
    return listing.listing_changes(_t(spark, folder, "listing_pages"))


def listing_reconcile(spark, folder):
    return listing.listing_reconcile(_t(spark, folder, "listings"), _t(spark, folder, "listing_pages"))


def derive_short_list(spark, folder):
    return listing.derive_short_list(_t(spark, folder, "listing_pages"), _t(spark, folder, "listings"))


def names_over_time(spark, folder):
    return listing.names_over_time(_t(spark, folder, "statement_rows"), _t(spark, folder, "listing_pages"))


# Stored pages -------------------------------------------------------------------------

def classify_pages(spark, folder):
    return pages.classify_pages(_t(spark, folder, "captures"))


def extract_currency(spark, folder):
    return pages.extract_currency(_t(spark, folder, "captures"))


def extract_statement_tables(spark, folder):
    return pages.extract_statement_tables(_t(spark, folder, "captures"))


def propagate_sections(spark, folder):
    return pages.propagate_sections(pages.page_grid(_t(spark, folder, "captures")))


def unpivot_statement(spark, folder):
    return pages.unpivot_statement(_t(spark, folder, "captures"))


def pages_to_facts(spark, folder):
    return pages.pages_to_facts(_t(spark, folder, "captures"))


def missing_tables(spark, folder):
    return pages.missing_tables(_t(spark, folder, "captures"))


def collection_progress(spark, folder):
    return pages.collection_progress(_t(spark, folder, "captures"))


def page_store_diff(spark, folder):
    return pages.page_store_diff(_t(spark, folder, "captures"), _t(spark, folder, "statement_rows"))


def append_facts(spark, folder):
    return pages.append_facts(_t(spark, folder, "statement_rows"), _t(spark, folder, "captures"))


def reports_from_pages(spark, folder):
    work = scratch_path(spark, "reports-from-pages")
    return publishing.reports_from_pages(_t(spark, folder, "captures"), _t(spark, folder, "listing_pages"), work)
