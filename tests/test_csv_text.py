"""Rows of CSV files stored whole, beside what Python's csv module reads."""

from __future__ import annotations

import csv
import io
import os

import pytest

from ledgerframe.schema import CSV_COLUMNS
from ledgerframe.sources.csv_text import scan_securities, scan_statement_csv, whole_files

FACT_COLUMNS = ["period_raw", "fy_end_raw", "value_raw", "metric_group", "metric_name", "code", "currency"]


def _files(spark, *texts):
    return spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(texts, 1)], "file_id long, file_name string, content string")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_fact_files_equal_the_csv_module(spark, folder):
    files = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "statement_csv.parquet"))
    want = []
    for f in files.collect():
        statement = f.file_name.split("_")[0]
        header, *rows = [r for r in csv.reader(io.StringIO(f.content.lstrip("\ufeff"), newline="")) if r]
        if statement in ("lrb", "xjllb", "zcfzb", "zyzb"):
            names = [CSV_COLUMNS[h] for h in header]
            for seq, row in enumerate(rows, 1):
                fields = dict(zip(names, row))
                want.append((f.file_id, statement, f.file_name, seq, *[fields.get(c) or None for c in FACT_COLUMNS]))
    got = [tuple(r) for r in scan_statement_csv(files).orderBy("file_id", "seq").collect()]
    assert len(want) > 1000 and got == sorted(want, key=lambda r: (r[0], r[3]))


def test_quotes_line_breaks_and_column_order(spark):
    """The fields are made up to hold every character that CSV treats specially."""
    names = ["年结日", "股票代码", "指标名称", "报表截止日", "数值", "币种", "指标组", "备注"]
    rows = [
        ["12-31", "00700", 'a "b", c\\', "24-12-31", " -- ", "", "two\nlines", "x"],
        ["12-31", "7", '"', "24-12-31", "1,000", "港元", "two\r\nlines", ""],
        ["12-31", "7", '"', "24-12-31", "1,000", "港元", "two\r\nlines", ""],
    ]
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator="\r\n").writerows([names, rows[0], [], *rows[1:]])
    got = scan_statement_csv(_files(spark, ("lrb_1.csv", "\ufeff" + text.getvalue()), ("backup_lrb_1.csv", "x"))).orderBy("seq").collect()
    assert [r.seq for r in got] == [1, 2, 3]
    assert [[r.fy_end_raw, r.code, r.metric_name, r.period_raw, r.value_raw, r.currency, r.metric_group] for r in got] == [[x or None for x in r[:7]] for r in rows]


def test_a_missing_column_fails_even_a_count(spark):
    header = "截止日期,数值,指标组,指标名称,股票代码,币种\n"
    assert scan_statement_csv(_files(spark, ("zyzb_1.csv", header))).count() == 0
    for name, text in (("zcfzb_1.csv", header), ("zyzb_1.csv", ""), ("zyzb_2.csv", header.replace("数值", "值"))):
        with pytest.raises(Exception, match=f"{name} has no column"):
            scan_statement_csv(_files(spark, (name, text))).count()


def test_security_lists_keep_codes_and_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\ufeff股份簡稱,每手買賣單位,股份代號\r\n"甲, 乙","1,000",00700\r\n　丙 ,5,700\r\n,,\r\n', encoding="utf-8", newline="")
    got = scan_securities(whole_files(spark, str(tmp_path))).orderBy("list_pos").drop("file_id").collect()
    assert [tuple(r) for r in got] == [(1, "00700", "甲, 乙"), (2, "700", "　丙 "), (3, None, None)]
    with pytest.raises(Exception, match="has no column 股份簡稱"):
        scan_securities(_files(spark, ("list.csv", "股份代號\n1"))).count()
