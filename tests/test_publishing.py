"""Published CSV reports come back value for value; runs from stored pages go on after a stop."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerframe.operators import report
from ledgerframe.plans import jobs, publishing, stored
from ledgerframe.schema import CAPTURES, LISTING_PAGES
from ledgerframe.sources.files import read_csv, read_lines, write_csv
from ledgerframe.sources.versions import latest_version, write_version
from tests.fixtures import attempts, statement_rows
from tests.report_rows import report_inputs
from tests.sqlcheck import normalized


def test_csv_keeps_every_text_apart(spark, tmp_path):
    """The texts are made up of what CSV treats specially."""
    texts = [None, "", " ", " a ", '"', '""', 'a "b", c\\', "\\", "\\N", "a\nb", "a\r\nb", "a\rb", "00700", ",", "#x", "null", "　x　", "'", "\t"]
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    df = spark.createDataFrame(rows, "i int, a string, b string").repartition(3).sortWithinPartitions("i")
    headers = [("i", "数"), ("a", "甲"), ("b", "乙")]
    write_csv(df, str(tmp_path / "x"), headers)
    got = read_csv(spark, str(tmp_path / "x"), headers, {"i": "int"})
    assert sorted(tuple(r)[1:] for r in got.collect()) == rows
    assert sorted(r.line_no for r in got.collect()) == list(range(1, len(rows) + 1))


def test_published_reports_come_back_in_order(spark, sf001):
    rows, lst = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("statement_rows", "listings"))
    got = stored.publish_reports(spark, sf001).collect()
    want = [r for r in report.statement_report(rows, lst, sort=False).collect()]
    assert normalized([r[:1] + r[2:] for r in got if r.report != "calendar"]) == normalized(want)
    calendar = [(r.code, r.period_end, r.fy_end_month) for r in got if r.report == "calendar"]
    assert normalized(calendar) == normalized(report.fiscal_calendar(rows).collect())
    last = dt.date(9999, 1, 1)
    for name, n in Counter(r.report for r in got).items():
        lines = sorted((r for r in got if r.report == name), key=lambda r: r.line_no)
        assert [r.line_no for r in lines] == list(range(1, n + 1))
        if name != "calendar":
            keys = [(r.code, last - (r.period_end or dt.date(1, 1, 1)), r.order_index) for r in lines]
            assert keys == sorted(keys)


def test_publishing_again_shows_the_new_edition(spark, tmp_path):
    rows, lst = report_inputs(spark)
    store, names, out = (str(tmp_path / x) for x in ("store", "list", "out"))
    rows.write.parquet(store)
    lst.write.parquet(names)
    jobs.publish_reports(spark, store, names, out)
    first = normalized(publishing.read_published(spark, out).collect())
    jobs.publish_reports(spark, store, names, out)
    assert normalized(publishing.read_published(spark, out).collect()) == first and len(os.listdir(out)) == 2
    edition = latest_version(spark, out)
    heads = {s: open(next(p for p in (tmp_path / "out" / edition.rsplit("/")[-1] / "report" / f"statement={s}").glob("*.csv")), encoding="utf-8").readline() for s in ("lrb", "xjllb")}
    assert heads["lrb"] == heads["xjllb"] and heads["lrb"].startswith("股票代码,")


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    path = str(tmp_path / "v")
    assert latest_version(spark, path) is None
    first = write_version(spark, path, lambda to: spark.range(3).write.parquet(f"{to}/x"))

    def stopped(to):
        spark.range(5).write.parquet(f"{to}/x")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        write_version(spark, path, stopped)
    assert latest_version(spark, path) == first


# Made-up pages: two captures of one security, a fund page and a listing that renames the security.
TABLE = '<div class="content content_lrb"><table class="commonTable"><thead><tr><th>报表截止日</th><th>25-06-30</th><th>24-12-31</th></tr></thead><tbody><tr><td>年结日</td><td>12-31</td><td>12-31</td></tr>{}</tbody></table></div>'
FUND = "<p>基金概况 基金代码</p>"


def _pages(spark):
    at = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    first = TABLE.format("<tr><td>营业额</td><td>3</td><td>5万</td></tr><tr><td>毛利</td><td>1</td><td>2</td></tr>")
    second = TABLE.format("<tr><td>毛利</td><td>1</td><td>2</td></tr><tr><td>税项</td><td>1</td><td>9</td></tr>")
    html = [(1, "B1", "7", second, 3), (2, "B1", "7", first, 2), (3, "B1", "7", first, 2), (4, "B1", "9", FUND, 4), (5, "B2", "8", first, 1)]
    captures = spark.createDataFrame([(i, i, b, c, at[d], h) for i, b, c, h, d in html], CAPTURES)
    listed = '<table class="table-stocklist"><tr><th>股份簡稱</th><th>股份代號</th></tr>{}<tfoot><tr><td>total</td><td>8</td></tr></tfoot></table>'
    names = [(1, at[0], 1, listed.format("<tr><td>old</td><td>7</td></tr>")), (2, at[1], 1, listed.format("<tr><td>a, b</td><td>00007</td></tr>"))]
    return captures, spark.createDataFrame(names, LISTING_PAGES)


def test_from_pages_to_reports(spark, tmp_path):
    captures, names = _pages(spark)
    work = str(tmp_path / "work")
    got = publishing.reports_from_pages(captures, names, work)
    half, year = dt.date(2025, 6, 30), dt.date(2024, 12, 31)
    want = [("lrb", "00007", "a, b", end, 12, int(end == year), int(end == half), m, m, None, v, x, i)
            for m, i, values in [("营业额", 0, ("3", "5万")), ("毛利", 1, "12"), ("税项", 2, "19")]
            for end, v, x in [(half, values[0], float(values[0])), (year, values[1], 50000.0 if "万" in values[1] else float(values[1]))]]
    assert normalized(got.collect()) == normalized(want)
    lines = read_lines(spark, latest_version(spark, f"{work}/failures")).collect()
    assert [r.line for r in lines] == ["00009: Fund page"]
    # A second run finds every stage done and does not read its input again.
    broken = captures.withColumn("code", F.raise_error(F.lit("read again")).cast("string"))
    assert normalized(publishing.reports_from_pages(broken, names, work).collect()) == normalized(want)


def test_list_and_failure_jobs_write_what_they_read(spark, tmp_path):
    _, names = _pages(spark)
    names.write.parquet(str(tmp_path / "pages"))
    jobs.list_from_pages(spark, str(tmp_path / "pages"), str(tmp_path / "list"))
    listed = spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "list")).collect()
    assert sorted((r.list_pos, r.code, r.name) for r in listed) == [("1", "7", "old"), ("2", "00007", "a, b")]
    attempts(spark, [("7", 1, "Fund page"), ("8", 1, "ok"), ("9", 1, "error"), ("5", 1, "Page not found")]).write.parquet(str(tmp_path / "attempts"))
    for _ in range(2):
        jobs.log_failures(spark, str(tmp_path / "attempts"), str(tmp_path / "log"))
    lines = read_lines(spark, str(tmp_path / "log")).orderBy("line_id").collect()
    assert [r.line for r in lines] == 2 * ["7: Fund page", "5: Page not found"]
