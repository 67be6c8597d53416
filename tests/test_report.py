"""The published report: calendar, flags, fan-out of indicator rows and the name join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerframe.operators.report import fiscal_calendar, preview_report, statement_report
from tests.report_rows import EXPECTED, report_inputs

D = dt.date


def _inputs(spark):
    return report_inputs(spark)


def test_calendar(spark):
    rows, _ = _inputs(spark)
    got = sorted(tuple(r) for r in fiscal_calendar(rows).collect())
    assert got == [
        ("00001", D(2024, 6, 30), 12), ("00002", D(2024, 3, 31), 3),
        ("00002", D(2024, 3, 31), 12), ("00009", D(2023, 12, 31), 12),
    ]


def test_report_rows(spark):
    rows, lst = _inputs(spark)
    got = [
        (r.statement, r.code, r.period_end, r.fy_end_month, r.is_annual, r.is_latest, r.metric_name, r.value, r.order_index)
        for r in statement_report(rows, lst).collect()
    ]
    assert sorted(got, key=repr) == sorted(EXPECTED, key=repr)


def test_report_order(spark):
    rows, lst = _inputs(spark)
    got = [(r.statement, r.code, r.period_end, r.order_index) for r in statement_report(rows, lst).collect()]
    key = [(s, c, -p.toordinal(), o) for s, c, p, o in got]
    assert key == sorted(key)


def test_preview_takes_first_rows_per_statement(spark):
    rows, lst = _inputs(spark)
    report = statement_report(rows, lst, sort=False)
    got = [(r.statement, r.rank, r.code, r.period_end) for r in preview_report(report, n=2).orderBy("statement", "rank").collect()]
    assert got == [
        ("lrb", 1, "00001", D(2024, 6, 30)), ("lrb", 2, "00001", D(2023, 12, 31)),
        ("zyzb", 1, "00001", D(2024, 6, 30)), ("zyzb", 2, "00002", D(2024, 3, 31)),
    ]


def test_late_files_against_stamps(spark):
    from ledgerframe.operators.facts import late_files

    day = dt.datetime(2025, 5, 1)
    # Made-up store rows: one file 10 days late, one 3 days late, one without a stamp,
    # a backup copy of the late file, and a file whose stamp is not a date.
    rows = [
        ("lrb_data_20250501_000000.csv", 1, day + dt.timedelta(days=10)),
        ("lrb_data_20250501_000000.csv", 2, day + dt.timedelta(days=10)),
        ("zyzb_data_20250501_000000.csv", 1, day + dt.timedelta(days=3)),
        ("xjllb.csv", 1, day + dt.timedelta(days=300)),
        ("backup_lrb_data_20250501_000000.csv", 1, day + dt.timedelta(days=10, hours=12)),
        ("zcfzb_data_20251345_000000.csv", 1, day + dt.timedelta(days=300)),
        ("zcfzb_data_20250401_000000.csv", 1, None),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, landed_at timestamp_ntz")
    got = {r.file_name: (r.statement, r.stamped_at, r.lag_days, r.n_rows) for r in late_files(df).collect()}
    assert got == {
        "lrb_data_20250501_000000.csv": ("lrb", day, 10.0, 2),
        "backup_lrb_data_20250501_000000.csv": ("backup", day, 10.5, 1),
    }


def test_currency_switches_follow_file_arrival(spark):
    from ledgerframe.operators.facts import currency_switches

    t = dt.datetime(2025, 1, 1)
    # Made-up store rows of one security over four runs: HKD, no currency, CNY, CNY; a backup
    # copy in USD (unknown prefix, ignored) and a second security that stays in HKD.
    rows = [
        ("lrb_data_1.csv", 1, t, "00001", "港元"),
        ("lrb_data_2.csv", 1, t + dt.timedelta(days=30), "1", None),
        ("lrb_data_3.csv", 1, t + dt.timedelta(days=60), "00001", "人民币"),
        ("lrb_data_3.csv", 2, t + dt.timedelta(days=60), "00001", None),
        ("lrb_data_4.csv", 1, t + dt.timedelta(days=90), " 1", "人民币"),
        ("backup_lrb_data_4.csv", 1, t + dt.timedelta(days=91), "00001", "美元"),
        ("lrb_data_1.csv", 2, t, "00002", "港元"),
        ("lrb_data_4.csv", 2, t + dt.timedelta(days=90), "00002", "港元"),
    ]
    schema = "file_name string, line_no long, landed_at timestamp_ntz, code string, currency string"
    df = spark.createDataFrame(rows, schema)
    for c in ("period_raw", "fy_end_raw", "value_raw", "metric_group", "metric_name"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = [(r.code, r.file_name, r.currencies, r.previous_currencies) for r in currency_switches(df).collect()]
    assert got == [("00001", "lrb_data_3.csv", ["人民币"], ["港元"])]
