"""Period ends, fiscal year-end months and the annual and latest flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerframe.functions.codes import _col

# Period text as written on pages and in files: two-digit year, then month and
# day of one or two digits.
_PERIOD = r"^[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_period_end(c: Column | str) -> Column:
    """Date of a ``yy-M-d`` period; the century is always 20. Anything else, or an invalid date, is null."""
    p = _col(c)
    return F.when(p.rlike(_PERIOD), F.concat(F.lit("20"), p).try_cast("date"))


def period_month(period_end: Column | str) -> Column:
    return F.month(_col(period_end)).cast("int")


def fiscal_year_end_month(c: Column | str) -> Column:
    """The integer before the first ``-`` of a fiscal year-end text such as ``12-31``; null otherwise."""
    return F.substring_index(_col(c), "-", 1).try_cast("int")


def annual_flag(month: Column | str, fy_end_month: Column | str) -> Column:
    """1 when the period's month equals the fiscal year-end month (the day is ignored), else 0."""
    return F.when(_col(month) == _col(fy_end_month), F.lit(1)).otherwise(F.lit(0))


def latest_flag(period_end: Column | str, latest_period_end: Column | str) -> Column:
    """1 when the period is the security's latest income-statement period, else 0."""
    return F.when(_col(period_end) == _col(latest_period_end), F.lit(1)).otherwise(F.lit(0))
