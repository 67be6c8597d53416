"""Stored pages: classification, table cells, currency and facts."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from ledgerframe.schema import CAPTURES
from ledgerframe.sources.html import parse_class_table, parse_statement_page

# A made-up statement page: one balance sheet with a section and a hidden cell.
PAGE = """<html><body><span>单位：元 币种：港元</span>
<div class="content content_zcfzb"><table class="commonTable">
  <thead>
    <tr><th>截止日期</th><th>24-06-30</th><th>23-12-31</th></tr>
    <tr><th>年结日</th><th>12-31</th><th>12-31</th></tr>
  </thead>
  <tbody>
    <tr><td colspan="3">流动资产</td></tr>
    <tr><td>现金</td><td><b>1.5亿</b></td><td>1,234.5</td><td style="display:none">0</td></tr>
  </tbody>
</table></div></body></html>"""
LRB_TABLE = """<div class="content content_lrb"><table class="commonTable"><thead>
<tr><th colspan="3">利润表</th></tr><tr><th>报表截止日</th><th>24-12-31</th><th>23-12-31</th></tr></thead>
<tbody><tr><td>年结日</td><td>12-31</td><td>12-31</td></tr><tr><td>营业额</td><td> N/A </td><td>&nbsp;</td></tr>
<tr><td>毛利</td><td rowspan="2">5</td><td>6</td></tr><tr><td>净利</td><td>7</td></tr></tbody></table></div>"""


def _captures(spark, pages):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i + 1, i + 1, "B1", code, t + dt.timedelta(hours=i), html) for i, (code, html) in enumerate(pages)], CAPTURES
    )


def test_statement_page_cells():
    marked, tables = parse_statement_page(PAGE + LRB_TABLE, ["lrb", "zcfzb"], "币种：")
    assert marked == "单位：元 币种：港元"
    header_rows, rows = tables["zcfzb"]
    assert header_rows == 2
    assert rows[2] == ["流动资产", "流动资产", "流动资产"]
    assert rows[3] == ["现金", "1.5亿", "1234.5"]
    header_rows, rows = tables["lrb"]
    assert header_rows == 2
    assert rows[3] == ["营业额", None, None]
    assert rows[4] == ["毛利", "5", "6"] and rows[5] == ["净利", "5", "7"]


def test_table_without_body_rows_is_absent():
    empty = '<div class="content content_zyzb"><table class="commonTable"><thead><tr><th>截止日期</th></tr></thead><tbody></tbody></table></div>'
    _, tables = parse_statement_page(empty, ["zyzb"], None)
    assert tables == {}


def test_header_order_of_listing_table():
    html = "<table class='table-stocklist'><tr><th>類別</th><th>股份代號</th></tr><tr><td>股本</td><td>&nbsp;00700&nbsp;</td></tr></table>"
    assert parse_class_table(html, "table-stocklist") == (1, [["類別", "股份代號"], ["股本", "00700"]])


def test_wide_cells_keep_every_repetition():
    wide = LRB_TABLE.replace('colspan="3"', 'colspan="1500"')
    _, tables = parse_statement_page(wide + "</table></div>" if "</table>" not in wide else wide, ["lrb"])
    assert "1500" in wide and str(tables).count("利润表") == 1500


# Made-up tables whose rows stand in unusual parts.
UNTITLED = """<div class="content content_lrb"><table class="commonTable"><tr><th>报表截止日</th><th>24-12-31</th></tr>
<tr><td>年结日</td><td>12-31</td></tr><tr><td>毛利</td><td>5</td></tr></table></div>"""
TITLE_ONLY_HEAD = """<div class="content content_lrb"><table class="commonTable"><thead><tr><th colspan="2">利润表</th></tr></thead>
<tbody><tr><td>报表截止日</td><td>24-12-31</td></tr><tr><td>毛利</td><td>5</td></tr></tbody></table></div>"""
NO_PERIODS = """<div class="content content_lrb"><table class="commonTable"><tr><td>毛利</td><td>5</td></tr></table></div>"""
HEAD_AND_FOOT = """<div class="content content_zcfzb"><table class="commonTable"><thead><tr><th>截止日期</th></tr></thead>
<tfoot><tr><td>合计</td></tr></tfoot></table></div>"""


def test_a_boundless_span_does_not_stop_the_job():
    table = UNTITLED.replace("<td>毛利</td>", '<td colspan="99999999999">毛利</td>')
    assert parse_statement_page(table, ["lrb"])[1]["lrb"][1][2] == ["毛利", "5"]
