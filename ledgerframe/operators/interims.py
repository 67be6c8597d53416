"""Income-statement figures, which cumulate over a fiscal year, for other stretches of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions import fiscal_year_end_month, parse_period_end, with_value
from ledgerframe.operators.facts import typed_rows
from ledgerframe.operators.history import year_before
from ledgerframe.schema import INCOME

METRIC = ["code", "metric_group", "metric_name"]
# As a struct, the greatest of these is the newest row.
NEWEST = ["landed_at", "file_name", "line_no", "value_raw", "currency", "fy_end_month"]


def _income(rows: DataFrame) -> DataFrame:
    """Income-statement rows with a code and a period, and their fiscal year-end month."""
    income = typed_rows(rows.filter(F.col("file_name").startswith(INCOME)), drop_null_codes=True).filter(F.col("statement") == INCOME)
    return income.select(
        *METRIC, parse_period_end("period_raw").alias("period_end"), fiscal_year_end_month("fy_end_raw").alias("fy_end_month"),
        "landed_at", "file_name", "line_no", "value_raw", "currency",
    ).filter("period_end is not null")


def trailing_twelve_months(rows: DataFrame) -> DataFrame:
    """Each income figure for the twelve months up to its security's latest period P.

    At a fiscal year end that is the reported figure. Otherwise the last annual
    figure (A) is carried forward: P's figure plus A's less that of one year
    before P (Q), if A lies after Q. The value is null where a figure is
    missing or null, or where the rows used disagree in currency or fiscal
    month. Only rows of the three periods reach the aggregation by metric.
    """
    income = _income(rows)
    annual = F.when(F.month("period_end") == F.col("fy_end_month"), F.col("period_end"))
    ends = income.groupBy("code").agg(F.max("period_end").alias("_p"), F.max(annual).alias("_a")).withColumn("_q", year_before(F.col("_p")))
    used = income.join(ends, "code").filter(F.col("period_end").isin(F.col("_p"), F.col("_a"), F.col("_q")))
    row = F.struct(*NEWEST)
    picked = used.groupBy(*METRIC, "_p", "_a", "_q").agg(
        *[F.max(F.when(F.col("period_end") == F.col(end), row)).alias(f"{end}_row") for end in ("_p", "_a", "_q")]
    ).filter("_p_row is not null")
    for end in ("_p", "_a", "_q"):
        picked = with_value(picked.withColumn("_text", F.col(f"{end}_row.value_raw")), "_text", f"{end}_value", unit=None)

    def agree(field: str):
        """No two of the rows used have different values of a field; nulls agree with all."""
        values = F.array(*[F.col(f"{end}_row.{field}") for end in ("_p", "_a", "_q")])
        return F.size(F.array_distinct(F.array_compact(values))) <= 1

    combined = F.when(
        (F.col("_a") > F.col("_q")) & agree("currency") & agree("fy_end_month"),
        F.col("_p_value") + F.col("_a_value") - F.col("_q_value"),
    )
    return picked.select(
        *METRIC, F.col("_p").alias("period_end"), F.col("_a").alias("annual_end"),
        F.when(F.col("_p") == F.col("_a"), F.col("_p_value")).otherwise(combined).alias("value"),
    )


def interim_figures(rows: DataFrame) -> DataFrame:
    """Each income figure less the one before it in its fiscal year, such as the second half-year alone.

    ``year_end`` is the end of the fiscal year that the period belongs to and
    ``previous_end`` the period whose figure is taken off (null for a year's
    first). The value is null where a figure is null or the currencies differ.
    """
    income = _income(rows).filter(F.col("fy_end_month").between(1, 12))
    newest = income.groupBy(*METRIC, "period_end").agg(
        F.max(F.struct(*NEWEST)).alias("_row")
    )
    figures = with_value(newest.select(*METRIC, "period_end", "_row.value_raw", "_row.currency", "_row.fy_end_month"), unit=None)
    ahead = F.pmod(F.col("fy_end_month") - F.month("period_end"), F.lit(12))
    figures = figures.withColumn("year_end", F.last_day(F.add_months("period_end", ahead)))
    in_year = Window.partitionBy(*METRIC, "year_end").orderBy("period_end")
    before = F.lag(F.struct("period_end", "value", "currency")).over(in_year)
    same = F.coalesce(F.col("currency") == F.col("_before.currency"), F.lit(True))
    return figures.withColumn("_before", before).select(
        *METRIC, "period_end", "year_end", F.col("_before.period_end").alias("previous_end"),
        F.when(F.col("_before").isNull(), F.col("value")).when(same, F.col("value") - F.col("_before.value")).alias("value"),
    )
