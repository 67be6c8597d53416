"""Scalar expressions: codes, periods, fiscal months, units, values and labels."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerframe.functions import (
    extract_unit,
    fiscal_year_end_month,
    normalize_code,
    parse_period_end,
    parse_value,
    statement_of,
)


def _eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_code(spark):
    values = ["700", " 5 ", "123456", "AB1", "700.0", None, "\t42\r", "　12", "00700", "0", "1234567"]
    assert _eval(spark, values, normalize_code) == [
        "00700", "00005", "123456", "AB1", "700.0", None, "00042", "00012", "00700", "00000", "1234567",
    ]


def test_normalize_code_is_idempotent(spark):
    rng = random.Random(7)
    alphabet = "0123456789 \t.A　"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(normalize_code("v").alias("a"))
    twice = once.select("a", normalize_code("a").alias("b"))
    assert twice.filter(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_statement_of(spark):
    assert _eval(spark, ["lrb_data_1.csv", "backup_lrb_x", "zyzb", "LRB_x"], statement_of) == ["lrb", "backup", "zyzb", "LRB"]


def test_parse_period_end(spark):
    values = ["24-12-31", "24-6-30", "99-12-31", "24-02-30", "2024-12-31", "--", None, "24-2-29"]
    assert _eval(spark, values, parse_period_end) == [
        dt.date(2024, 12, 31), dt.date(2024, 6, 30), dt.date(2099, 12, 31), None, None, None, None, dt.date(2024, 2, 29),
    ]


def test_fiscal_year_end_month(spark):
    assert _eval(spark, ["12-31", "03-31", "--", None, "x-1"], fiscal_year_end_month) == [12, 3, None, None, None]


def test_extract_unit(spark):
    assert _eval(spark, ["1.5万亿", "1亿2万", "7", None, "5万元"], extract_unit) == ["万亿", "亿万", "", None, "万元"]


def test_parse_value(spark):
    values = ["1.5万亿", "3亿", "-4万", "7", "5万元", "1亿2万", "12.5%", "--", "1,234.5万", "1d", None, "inf", "NaN", " 2.5 ", ".5", "1e3万"]
    got = _eval(spark, values, parse_value)
    want = [1.5e12, 3e8, -40000.0, 7.0, 5.0, 12.0, None, None, None, None, None, None, None, 2.5, 0.5, 1e7]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or abs(g - w) <= 1e-9 * abs(w)


def test_periods_are_read_without_a_date_format(spark):
    texts = ["24-6-30", "24-02-29", "23-02-29", "24-13-01", "24-06-30\n", " 24-06-30", "2024-06-30", None]
    out = spark.createDataFrame([(t,) for t in texts], "p string").select(parse_period_end("p").alias("d"))
    assert [r.d and str(r.d) for r in out.collect()] == ["2024-06-30", "2024-02-29", *[None] * 6]
    # A format would be looked up and applied for every row, at twice the time.
    assert "gettimestamp" not in out._jdf.queryExecution().optimizedPlan().toString()
