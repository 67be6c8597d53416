"""Jobs that read stored data from given locations and write their results.

Run one from the command line::

    python -m ledgerframe.plans.jobs publish-reports --store S --listings L --out O

Stores and lists are Parquet datasets (a fact store as written by the ingest
or by ``append_store``; a security list with ``list_pos, code, name``), or
CSV when the path ends in ``.csv``. Outputs go to new locations: no job writes
over its input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import attempts as att
from ledgerframe.operators import audit, facts, listing, pages
from ledgerframe.operators.repair import repair_codes
from ledgerframe.plans import publishing
from ledgerframe.plans.loading import load_new_files
from ledgerframe.schema import LIST_HEADERS
from ledgerframe.session import tune
from ledgerframe.sources.csv_text import scan_statement_csv, whole_files
from ledgerframe.sources.files import append_lines, append_store, read_lines, read_security_list, write_csv


def _read_store(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.drop("statement") if "statement" in df.columns else df


def _read_list(spark: SparkSession, path: str) -> DataFrame:
    return read_security_list(spark, path) if path.endswith(".csv") else spark.read.parquet(path)


def publish_reports(spark: SparkSession, store: str, listings: str, out: str) -> None:
    """Write a new edition of the sorted statement reports and the calendar below ``out``."""
    tune(spark)
    publishing.publish(_read_store(spark, store), _read_list(spark, listings), out)


def pages_to_reports(spark: SparkSession, captures: str, listing_pages: str, work: str) -> None:
    """Go from stored pages to published reports below ``work``; run again after a stop, it goes on where it was."""
    tune(spark)
    publishing.reports_from_pages(spark.read.parquet(captures), spark.read.parquet(listing_pages), work)


def extract_pages(spark: SparkSession, captures: str, store: str, failure_log: str) -> None:
    """Append the facts of stored pages to the store, and lines for fund and missing pages to the failure log."""
    tune(spark)
    pages_read = spark.read.parquet(captures)
    append_store(pages.pages_to_facts(pages_read), store)
    append_lines(pages.failure_lines(pages_read), failure_log)


def import_csv(spark: SparkSession, folder: str, out: str) -> None:
    """Read a folder of fact CSV files, whatever their column order, into a new store by statement type."""
    tune(spark)
    scan_statement_csv(whole_files(spark, folder)).write.partitionBy("statement").parquet(out)


def audit_store(spark: SparkSession, store: str, failure_log: str, out: str) -> None:
    """Write the incomplete securities (with types found and missing) and the retry list."""
    tune(spark)
    rows = _read_store(spark, store)
    result = audit.completeness_audit(rows, read_lines(spark, failure_log))
    flat = result.select(
        "code",
        F.array_join("statements", ",").alias("statements"),
        F.array_join("missing", ",").alias("missing"),
        "n_files", "last_reason", "retry",
    )
    write_csv(flat.orderBy("code"), f"{out}/incomplete")
    write_csv(result.filter("retry").select("code").orderBy("code"), f"{out}/retry")


def compact_store(spark: SparkSession, store: str, out: str) -> None:
    """Rewrite the store without rows repeated within a file, one output file per input file, in line order."""
    tune(spark)
    compacted = facts.compact_facts(_read_store(spark, store))
    (
        compacted.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .write.mode("errorifexists")
        .partitionBy("file_name")
        .parquet(out)
    )


def repair_store(spark: SparkSession, store: str, out: str) -> None:
    """Write the store with damaged security codes restored to a new location, one folder per way of repair."""
    tune(spark)
    repair_codes(_read_store(spark, store)).write.partitionBy("repair").parquet(out)


def load_files(spark: SparkSession, folder: str, known: str, store: str, report: str) -> None:
    """Load the fact CSV files of a folder into a store and write what each brought beside the known rows."""
    tune(spark)
    files = whole_files(spark, folder, landed="landed_at")
    write_csv(load_new_files(files, _read_store(spark, known), store), report)


def quarantine_values(spark: SparkSession, store: str, out: str) -> None:
    """Write typed facts under ``out/clean`` and rows whose value does not parse under ``out/quarantine``."""
    tune(spark)
    rows = _read_store(spark, store)
    facts.clean_facts(rows).write.mode("errorifexists").partitionBy("statement").parquet(f"{out}/clean")
    facts.unparsed_values(rows).write.mode("errorifexists").parquet(f"{out}/quarantine")


def normalize_list(spark: SparkSession, listings: str, out: str) -> None:
    """Write the security list with five-digit codes as CSV, in list order."""
    tune(spark)
    normalized = listing.normalize_listing(_read_list(spark, listings)).orderBy("list_pos")
    write_csv(normalized, out, LIST_HEADERS)


def list_from_pages(spark: SparkSession, listing_pages: str, out: str) -> None:
    """Write the security list read from stored exchange listing pages as CSV."""
    tune(spark)
    rows = listing.security_list_from_pages(spark.read.parquet(listing_pages)).orderBy("list_pos")
    write_csv(rows.drop("fetched_at"), out)


def log_failures(spark: SparkSession, attempts: str, failure_log: str, n: int = 5) -> None:
    """Append the ``code: reason`` lines of given-up codes to the failure log, in deciding order."""
    tune(spark)
    append_lines(att.failure_log_lines(spark.read.parquet(attempts), n).orderBy("seq"), failure_log)


def store_resume_point(spark: SparkSession, attempts: str, out: str, n: int = 5) -> None:
    """Write each batch's checkpoint code and pending codes to a new folder, for the next run to start after."""
    tune(spark)
    att.resume_point(spark.read.parquet(attempts), n).write.mode("errorifexists").parquet(out)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="ledgerframe.plans.jobs")
    sub = p.add_subparsers(dest="job", required=True)
    for name, args in {
        "publish-reports": ["store", "listings", "out"],
        "pages-to-reports": ["captures", "listing_pages", "work"],
        "extract-pages": ["captures", "store", "failure_log"],
        "import-csv": ["folder", "out"],
        "audit-store": ["store", "failure_log", "out"],
        "compact-store": ["store", "out"],
        "quarantine-values": ["store", "out"],
        "repair-store": ["store", "out"],
        "load-files": ["folder", "known", "store", "report"],
        "normalize-list": ["listings", "out"],
        "list-from-pages": ["listing_pages", "out"],
        "log-failures": ["attempts", "failure_log"],
        "store-resume-point": ["attempts", "out"],
    }.items():
        sp = sub.add_parser(name)
        for a in args:
            sp.add_argument(f"--{a.replace('_', '-')}", dest=a, required=True)
    ns = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerframe-{ns.job}").getOrCreate()
    job = {
        "publish-reports": lambda: publish_reports(spark, ns.store, ns.listings, ns.out),
        "pages-to-reports": lambda: pages_to_reports(spark, ns.captures, ns.listing_pages, ns.work),
        "extract-pages": lambda: extract_pages(spark, ns.captures, ns.store, ns.failure_log),
        "import-csv": lambda: import_csv(spark, ns.folder, ns.out),
        "audit-store": lambda: audit_store(spark, ns.store, ns.failure_log, ns.out),
        "compact-store": lambda: compact_store(spark, ns.store, ns.out),
        "quarantine-values": lambda: quarantine_values(spark, ns.store, ns.out),
        "repair-store": lambda: repair_store(spark, ns.store, ns.out),
        "load-files": lambda: load_files(spark, ns.folder, ns.known, ns.store, ns.report),
        "normalize-list": lambda: normalize_list(spark, ns.listings, ns.out),
        "list-from-pages": lambda: list_from_pages(spark, ns.listing_pages, ns.out),
        "log-failures": lambda: log_failures(spark, ns.attempts, ns.failure_log),
        "store-resume-point": lambda: store_resume_point(spark, ns.attempts, ns.out),
    }[ns.job]
    job()


if __name__ == "__main__":
    main()
