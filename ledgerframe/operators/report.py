"""Published statement reports, the fiscal calendar and period-level views.

The calendar and the "latest period" come from the income statement (``lrb``)
for all four types: an indicator (``zyzb``) row has no fiscal year end of its
own and takes every month its security's income statements have used, so it
may appear once per month. The calendar is one row per (code, month): small
next to the facts, so adaptive execution broadcasts it once its measured size
allows and otherwise keeps a skew-split sort-merge join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions import (
    annual_flag,
    fiscal_year_end_month,
    latest_flag,
    normalize_code,
    parse_period_end,
    period_month,
    with_value,
)
from ledgerframe.operators.facts import clean_facts, known_file, typed_rows
from ledgerframe.schema import INCOME, INDICATORS

REPORT_COLUMNS = [
    "statement", "code", "name", "period_end", "fy_end_month", "is_annual", "is_latest",
    "metric_group", "metric_name", "currency", "value_raw", "value", "order_index",
]


def _lrb_rows(rows: DataFrame) -> DataFrame:
    """Income-statement rows with normalized code, parsed period and fiscal month."""
    lrb = rows.filter(F.col("file_name").startswith(f"{INCOME}_") | (F.col("file_name") == INCOME))
    return lrb.select(
        normalize_code("code").alias("code"),
        parse_period_end("period_raw").alias("period_end"),
        fiscal_year_end_month("fy_end_raw").alias("fy_end_month"),
    )


def calendar_of(lrb: DataFrame) -> DataFrame:
    """One row per (code, fiscal month) of income-statement rows, with the code's latest period.

    ``lrb`` holds ``code, period_end, fy_end_month``. A null month and a null
    code are groups of their own. The per-code maximum is a window over the
    already aggregated (code, month) rows, so no join is needed.
    """
    per_month = lrb.groupBy("code", "fy_end_month").agg(F.max("period_end").alias("_m"))
    w = Window.partitionBy("code")
    return per_month.select(
        "code", F.max("_m").over(w).alias("latest_period_end"), F.col("fy_end_month").cast("int")
    )


def fiscal_calendar(rows: DataFrame) -> DataFrame:
    """Each security's latest income-statement period and the fiscal year-end months it has used."""
    return calendar_of(_lrb_rows(rows))


def listed_names(listings: DataFrame) -> DataFrame:
    """List rows with normalized codes; null codes dropped (they can match nothing)."""
    return listings.select(normalize_code("code").alias("code"), "name").filter(F.col("code").isNotNull())


def first_listed_names(listings: DataFrame) -> DataFrame:
    """One row per normalized listed code with the name of its first list row (least ``list_pos``)."""
    listed = listings.select(normalize_code("code").alias("code"), "list_pos", "name").filter(
        F.col("code").isNotNull()
    )
    return listed.groupBy("code").agg(F.min(F.struct("list_pos", "name")).alias("_f")).select(
        "code", F.col("_f.name").alias("name")
    )


def report_rows(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts with the fiscal month, latest period and both flags, before filtering.

    ``facts`` are typed facts (``clean_facts``); ``calendar`` is ``calendar_of``.
    """
    latest = calendar.groupBy("code").agg(F.max("latest_period_end").alias("latest_period_end"))
    indicators = (
        facts.filter(F.col("statement") == INDICATORS)
        .drop("fy_end_month")
        .join(calendar, "code", "left")
    )
    others = facts.filter(F.col("statement") != INDICATORS).join(latest, "code", "left")
    both = others.unionByName(indicators)
    return both.withColumn("is_annual", annual_flag("period_month", "fy_end_month")).withColumn(
        "is_latest", latest_flag("period_end", "latest_period_end")
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Report order: statement, code ascending, period descending, display order ascending, nulls last."""
    return report.orderBy(
        F.col("statement"),
        F.col("code").asc_nulls_last(),
        F.col("period_end").desc_nulls_last(),
        F.col("order_index").asc_nulls_last(),
    )


def statement_report(rows: DataFrame, listings: DataFrame, sort: bool = True) -> DataFrame:
    """Per statement type, each listed security's facts for every fiscal year end and its latest period.

    The metric order and the calendar are computed over all facts before the
    annual-or-latest filter and the name join, as the published order depends on it.
    """
    facts = clean_facts(rows, values=False, repeats=True)
    flagged = report_rows(facts, fiscal_calendar(rows)).filter((F.col("is_annual") == 1) | (F.col("is_latest") == 1))
    named = flagged.join(listed_names(listings), "code", "inner")
    # Values are parsed for the published rows only (a value is a function of its text).
    report = with_value(named, unit=None).select(*REPORT_COLUMNS).distinct()
    return sort_report(report) if sort else report


def preview_report(report: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each statement's report in report order, ties broken on the other columns.

    ``row_number() <= n`` plans as a window group limit, so each partition
    keeps only its own top rows before the shuffle.
    """
    w = Window.partitionBy("statement").orderBy(
        F.col("code").asc_nulls_last(),
        F.col("period_end").desc_nulls_last(),
        F.col("order_index").asc_nulls_last(),
        F.col("metric_group").asc_nulls_last(),
        F.col("metric_name").asc_nulls_last(),
        F.col("value_raw").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("fy_end_month").asc_nulls_last(),
    )
    ranked = report.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("statement", "rank", *[c for c in REPORT_COLUMNS if c != "statement"])


def _periods(rows: DataFrame, drop_null_codes: bool) -> DataFrame:
    typed = typed_rows(rows, drop_null_codes=drop_null_codes)
    return typed.withColumn("period_end", parse_period_end("period_raw"))


def latest_period_by_type(rows: DataFrame) -> DataFrame:
    """Greatest period and number of distinct periods per (code, statement); a null code is a group."""
    p = _periods(rows, drop_null_codes=False)
    return p.groupBy("code", "statement").agg(
        F.max("period_end").alias("latest_period_end"),
        F.countDistinct("period_end").alias("n_periods"),
    )


def annual_rows(rows: DataFrame) -> DataFrame:
    """Typed rows (non-null codes) with ``period_end``, ``fy_end_month`` and an ``annual`` flag.

    A row is annual when its period month equals its own fiscal month; an
    indicator row is annual when it equals any fiscal month of its security's
    income statements. The indicator rows are matched against the
    (code, month) calendar on both keys, so no row is multiplied.
    """
    typed = typed_rows(rows, drop_null_codes=True).withColumn("period_end", parse_period_end("period_raw"))
    typed = typed.withColumn("fy_end_month", fiscal_year_end_month("fy_end_raw")).withColumn(
        "_pm", period_month("period_end")
    )
    months = (
        typed.filter((F.col("statement") == INCOME) & F.col("fy_end_month").isNotNull())
        .select("code", F.col("fy_end_month").alias("_pm"))
        .distinct()
        .withColumn("_cal", F.lit(True))
    )
    own = typed.filter(F.col("statement") != INDICATORS).withColumn(
        "annual", F.coalesce(F.col("_pm") == F.col("fy_end_month"), F.lit(False))
    )
    ind = (
        typed.filter(F.col("statement") == INDICATORS)
        .join(months, ["code", "_pm"], "left")
        .withColumn("annual", F.coalesce(F.col("_cal"), F.lit(False)))
        .drop("_cal")
    )
    return own.unionByName(ind).drop("_pm")


def period_coverage(rows: DataFrame) -> DataFrame:
    """Per (code, statement): distinct periods, distinct annual periods, first and last period."""
    a = annual_rows(rows).filter(F.col("period_end").isNotNull())
    return a.groupBy("code", "statement").agg(
        F.countDistinct("period_end").alias("n_periods"),
        F.countDistinct(F.when(F.col("annual"), F.col("period_end"))).alias("n_annual"),
        F.min("period_end").alias("first_period"),
        F.max("period_end").alias("last_period"),
    )


def newer_than_latest(rows: DataFrame) -> DataFrame:
    """Balance-sheet, cash-flow and indicator periods newer than the latest income-statement period."""
    p = _periods(rows, drop_null_codes=True)
    latest = (
        p.filter(F.col("statement") == INCOME)
        .groupBy("code")
        .agg(F.max("period_end").alias("latest_period_end"))
        .filter(F.col("latest_period_end").isNotNull())
    )
    counted = (
        p.filter((F.col("statement") != INCOME) & F.col("period_end").isNotNull())
        .groupBy("code", "statement", "period_end")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    out = counted.join(latest, "code").filter(F.col("period_end") > F.col("latest_period_end"))
    return out.select("code", "statement", "period_end", "latest_period_end", "n_rows")


def fiscal_year_end_changes(rows: DataFrame) -> DataFrame:
    """Securities whose income statements use two or more fiscal months, with the periods under each."""
    lrb = _lrb_rows(rows).filter(F.col("code").isNotNull() & F.col("fy_end_month").isNotNull())
    per_month = lrb.groupBy("code", "fy_end_month").agg(
        F.min("period_end").alias("first_period"),
        F.max("period_end").alias("last_period"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    w = Window.partitionBy("code")
    return (
        per_month.withColumn("_n", F.count(F.lit(1)).over(w))
        .filter(F.col("_n") >= 2)
        .select("code", F.col("fy_end_month").cast("int"), "first_period", "last_period", "n_rows")
    )


def missing_annual_years(rows: DataFrame) -> DataFrame:
    """Years with no annual income statement strictly between a security's first and last annual year."""
    lrb = _lrb_rows(rows).filter(F.col("code").isNotNull())
    years = (
        lrb.filter(F.month("period_end") == F.col("fy_end_month"))
        .select("code", F.year("period_end").alias("y"))
        .distinct()
    )
    span = years.groupBy("code").agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    candidates = span.filter(F.col("hi") - F.col("lo") >= 2).select(
        "code", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("y")
    )
    missing = candidates.join(years, ["code", "y"], "left_anti")
    return missing.select("code", F.col("y").cast("int").alias("missing_year"))


def stale_securities(rows: DataFrame, listings: DataFrame, cutoff: _dt.date | str = "2025-06-30") -> DataFrame:
    """Listed securities whose latest income statement is before ``cutoff``, or that have none."""
    cut = F.lit(str(cutoff)).cast("date")
    latest = (
        _lrb_rows(rows).filter(F.col("code").isNotNull()).groupBy("code").agg(
            F.max("period_end").alias("latest_period_end")
        )
    )
    first = first_listed_names(listings)
    out = first.join(latest, "code", "left")
    return out.filter(F.col("latest_period_end").isNull() | (F.col("latest_period_end") < cut)).select(
        "code", "name", "latest_period_end"
    )


def unlisted_codes(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Codes with facts of known type that match no listed code, so the report drops them."""
    typed = typed_rows(rows, drop_null_codes=True)
    per_type = typed.groupBy("code", "statement").agg(F.count(F.lit(1)).alias("n"))
    listed = listed_names(listings).select("code").distinct()
    out = per_type.join(listed, "code", "left_anti").groupBy("code").agg(
        F.sort_array(F.collect_list("statement")).alias("statements"),
        F.sum("n").cast("long").alias("n_rows"),
    )
    return out
