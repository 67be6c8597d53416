"""Jobs that rewrite every stored fact row send it through as few shuffles as they need."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F
from ledgerframe.operators.facts import compact_facts
from ledgerframe.operators.numbering import number_rows
from ledgerframe.operators.repair import repair_codes
from ledgerframe.schema import STATEMENT_ROWS


def _rows(spark, tmp_path):
    day = dt.datetime(2025, 1, 1)
    values = {"file_name": "lrb_a.csv", "landed_at": day, "period_raw": "2024-12-31", "fy_end_raw": "12-31",
              "metric_group": "g", "metric_name": "m", "currency": "HKD"}
    rows = [{**values, "line_no": n, "code": "700" if n % 3 else None, "value_raw": str(n)} for n in range(1, 30)]
    names = STATEMENT_ROWS.fieldNames()
    spark.createDataFrame([tuple(r[c] for c in names) for r in rows], STATEMENT_ROWS).write.parquet(f"{tmp_path}/rows")
    return spark.read.parquet(f"{tmp_path}/rows")


def _shuffles_of_rows(df) -> int:
    """Shuffles between the result and the first scan of its plan, the path that whole rows take."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[: plan.index("FileScan")].count("Exchange ")


def _sorts_before_first_shuffle(df) -> bool:
    """Whether the rows' way from their first scan to the next shuffle has an aggregation that sorts them."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    scanned = plan[: plan.index("FileScan")]
    return re.search("(Sort|ObjectHash)Aggregate", scanned[scanned.rindex("Exchange ") :]) is not None


def _annual(spark, tmp_path):
    """Two values of one figure from two files, and the figure of a year before as zero of either sign."""
    rows = _rows(spark, tmp_path).filter("line_no <= 2").withColumns({"metric_name": F.lit("m"), "code": F.lit("700")})
    now = rows.withColumns({"period_raw": F.lit("24-12-31"), "file_name": F.concat(F.lit("lrb_"), "line_no")})
    before = now.withColumns({"period_raw": F.lit("23-12-31"), "value_raw": F.when(F.col("line_no") == 1, "-0").otherwise("0")})
    now.unionByName(before).write.parquet(f"{tmp_path}/annual")
    return spark.read.parquet(f"{tmp_path}/annual")


def test_compacting_shuffles_rows_twice(spark, tmp_path):
    out = compact_facts(_rows(spark, tmp_path))
    assert _shuffles_of_rows(out) == 2  # to find repeated rows, and to number the kept ones
    assert sorted(r.line_no for r in out.collect()) == list(range(1, 30))


def test_repairing_codes_shuffles_rows_once(spark, tmp_path):
    out = repair_codes(_rows(spark, tmp_path))
    assert _shuffles_of_rows(out) == 1
    assert [tuple(r) for r in out.groupBy("code").count().collect()] == [("00700", 29)]


def test_numbering_restarts_in_each_group_and_in_the_one_without_a_name(spark):
    df = spark.range(40).select(F.when(F.col("id") % 2 == 0, F.lit("a")).alias("g"), F.col("id").alias("k"))
    got = number_rows(df, "k", name="n", by=("g",), width=8).collect()
    assert all(r.n == r.k // 2 + 1 for r in got) and len(got) == 40
    ranged = number_rows(df, "k", name="n", by=("g",)).collect()
    assert sorted(map(tuple, ranged), key=str) == sorted(map(tuple, got), key=str)
