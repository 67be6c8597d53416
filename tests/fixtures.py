"""Small stored tables built by the tests. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerframe.schema import ATTEMPTS, FAILURE_LINES, LISTINGS, STATEMENT_ROWS

LANDED = dt.datetime(2025, 1, 1, 8, 0, 0)


def statement_rows(spark, rows):
    """Rows of (file_name, line_no, code, period_raw, fy_end_raw, group, name, value_raw[, currency, landed_at])."""
    data = []
    for r in rows:
        file_name, line_no, code, period, fy, group, name, value = r[:8]
        currency = r[8] if len(r) > 8 else "港元"
        landed = r[9] if len(r) > 9 else LANDED
        data.append((file_name, line_no, landed, period, fy, value, group, name, code, currency))
    return spark.createDataFrame(data, STATEMENT_ROWS)


def listings(spark, codes, names=None):
    names = names or [f"公司{i}" for i in range(len(codes))]
    return spark.createDataFrame([(i + 1, c, n) for i, (c, n) in enumerate(zip(codes, names))], LISTINGS)


def failure_lines(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], FAILURE_LINES)


def attempts(spark, rows, batch="B1"):
    """Rows of (code, attempt_no, outcome); ids and start times follow the order given."""
    start = dt.datetime(2026, 1, 1, 9, 0, 0)
    data = [
        (i + 1, batch, code, no, "192.0.2.1:80", start + dt.timedelta(minutes=i), outcome, None)
        for i, (code, no, outcome) in enumerate(rows)
    ]
    return spark.createDataFrame(data, ATTEMPTS)
