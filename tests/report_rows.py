"""Fact rows and list of the report cases, with the expected report. Invented for the tests."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import listings, statement_rows

D = dt.date
ROWS = [
    ("lrb_b", 1, "1", "24-06-30", "12-31", "收入", "营业额", "1.5亿"),
    ("lrb_b", 2, "1", "23-12-31", "12-31", "收入", "营业额", "3亿"),
    ("lrb_b", 3, "1", "23-06-30", "12-31", "收入", "营业额", "9000万"),
    ("lrb_b", 4, "1", "23-12-31", "12-31", "毛利", "毛利", "--"),
    ("lrb_b", 5, "1", "23-12-31", "12-31", "收入", "营业额", "3亿"),
    ("lrb_b", 6, "2", "24-03-31", "03-31", "收入", "营业额", "2万"),
    ("lrb_b", 7, "2", "22-12-31", "12-31", "收入", "营业额", "-4万"),
    ("lrb_b", 8, "9", "23-12-31", "12-31", "收入", "营业额", "7"),
    ("zyzb_b", 1, "1", "24-06-30", None, "每股指标", "每股收益", "0.5"),
    ("zyzb_b", 2, "1", "24-09-30", None, "每股指标", "每股收益", "0.8"),
    ("zyzb_b", 3, "2", "24-03-31", None, "每股指标", "每股收益", "1.25"),
    ("zyzb_b", 4, "2", "23-12-31", None, "盈利能力", "毛利率", "12.5%"),
    ("other_b", 1, "1", "24-06-30", "12-31", "收入", "营业额", "1"),
]
EXPECTED = [
    ("lrb", "00001", D(2024, 6, 30), 12, 0, 1, "营业额", 150000000.0, 0),
    ("lrb", "00001", D(2023, 12, 31), 12, 1, 0, "营业额", 300000000.0, 0),
    ("lrb", "00001", D(2023, 12, 31), 12, 1, 0, "毛利", None, 1),
    ("lrb", "00002", D(2024, 3, 31), 3, 1, 1, "营业额", 20000.0, 0),
    ("lrb", "00002", D(2022, 12, 31), 12, 1, 0, "营业额", -40000.0, 0),
    ("zyzb", "00001", D(2024, 6, 30), 12, 0, 1, "每股收益", 0.5, 0),
    ("zyzb", "00002", D(2024, 3, 31), 3, 1, 1, "每股收益", 1.25, 0),
    ("zyzb", "00002", D(2024, 3, 31), 12, 0, 1, "每股收益", 1.25, 0),
    ("zyzb", "00002", D(2023, 12, 31), 12, 1, 0, "毛利率", None, 1),
]


def report_inputs(spark):
    return statement_rows(spark, ROWS), listings(spark, ["00001", "00002", "00003", "00004", "00005"])
